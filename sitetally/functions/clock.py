"""Local time conversions and time labels for reports.

An instant is always in UTC epoch microseconds, as in ``event_timestamp``. Days and buckets are computed
with integer arithmetic, so results do not depend on the Spark session time zone.
"""

from __future__ import annotations

import datetime as dt
import time
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The sites' local time is UTC+9, with no daylight saving time.
UTC_OFFSET = 9 * HOUR

# The first and last instant of the local years 1 to 9999.
MIN_TIMESTAMP = (dt.date.min - dt.date(1970, 1, 1)).days * DAY - UTC_OFFSET
MAX_TIMESTAMP = ((dt.date.max - dt.date(1970, 1, 1)).days + 1) * DAY - UTC_OFFSET - 1

# Korean weekday names, Sunday to Saturday.
WEEKDAY_NAMES = ("일", "월", "화", "수", "목", "금", "토")

SHARD_FORMAT = "%Y%m%d"
SHARD_PATTERN = "[0-9]{8}"

TimestampColumn = Column | str


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def clamp_timestamp(instant: TimestampColumn) -> Column:
    """Clamp a timestamp to the local years 1 to 9999 to prevent arithmetic overflow. Nulls are preserved."""
    instant = _to_column(instant)
    return F.when(
        instant.isNotNull(),
        F.least(F.greatest(instant, F.lit(MIN_TIMESTAMP)), F.lit(MAX_TIMESTAMP)),
    )


def elapsed_micros(start: TimestampColumn, end: TimestampColumn) -> Column:
    """Return the microseconds from ``start`` to ``end``, after applying :func:`clamp_timestamp` to both."""
    return clamp_timestamp(end) - clamp_timestamp(start)


def bucket_start(instant: TimestampColumn, width: int) -> Column:
    """Return the start of the bucket containing the instant. Buckets are aligned to local 1970-01-01 00:00."""
    instant = _to_column(instant)
    return instant - F.pmod(instant + UTC_OFFSET, F.lit(width))


def bucket_number(instant: TimestampColumn, width: int) -> Column:
    """Return the number of whole buckets between local 1970-01-01 00:00 and the instant."""
    return F.call_function(
        "div", bucket_start(instant, width) + UTC_OFFSET, F.lit(width)
    )


def local_time(instant: TimestampColumn) -> Column:
    """Return the local wall-clock time as a ``TIMESTAMP_NTZ``."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * (
        _to_column(instant) + UTC_OFFSET
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def local_day(instant: TimestampColumn) -> Column:
    return F.date_from_unix_date(bucket_number(instant, DAY).cast("int"))


def local_hour(instant: TimestampColumn) -> Column:
    return F.pmod(bucket_number(instant, HOUR), F.lit(24)).cast("int")


def local_minute(instant: TimestampColumn) -> Column:
    return F.pmod(bucket_number(instant, MINUTE), F.lit(60)).cast("int")


def week_start(instant: TimestampColumn) -> Column:
    """Return the Monday on or before the local date."""
    epoch_day = bucket_number(instant, DAY)
    days_since_monday = F.pmod(epoch_day + dt.date(1970, 1, 1).weekday(), F.lit(7))
    return F.date_from_unix_date((epoch_day - days_since_monday).cast("int"))


def weekday_name(instant: TimestampColumn) -> Column:
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(local_day(instant)))


def hour_name(instant: TimestampColumn) -> Column:
    """Format the local hour as '00' to '23'."""
    return F.lpad(local_hour(instant).cast("string"), 2, "0")


def day_label(instant: TimestampColumn) -> Column:
    """Format the local date as yyyyMMdd, matching shard names."""
    return F.translate(local_day(instant).cast("string"), "-", "")


def minute_label(instant: TimestampColumn) -> Column:
    """Format the local time as yyyyMMddHHmm."""
    return F.substring(
        F.translate(local_time(instant).cast("string"), "- :", ""), 1, 12
    )


class Grain(Enum):
    """Granularity of a report's time labels: day or hour."""

    DAY = DAY
    HOUR = HOUR

    def first_minute(self, instant: TimestampColumn) -> Column:
        return minute_label(bucket_start(instant, self.value))

    def last_minute(self, instant: TimestampColumn) -> Column:
        return minute_label(bucket_start(instant, self.value) + (self.value - MINUTE))

    def labels(self, first: TimestampColumn, last: TimestampColumn) -> list[Column]:
        """Return the ``fromTIME`` and ``toTIME`` columns for a row whose events span ``first`` to ``last``."""
        return [
            self.first_minute(first).alias("fromTIME"),
            self.last_minute(last).alias("toTIME"),
        ]


def parse_shard_date(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a yyyyMMdd date, returning null for invalid input."""
    day = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")
    return F.when(
        text.rlike(rf"\A{SHARD_PATTERN}\z") & (F.year(day) >= dt.MINYEAR), day
    )


def is_shard_date(text: Column) -> Column:
    return parse_shard_date(text).isNotNull()


def start_of_day(shard_date: str) -> int:
    """Return the start of a local day, given as yyyyMMdd, in epoch microseconds."""
    epoch_day = (
        dt.datetime.strptime(shard_date, SHARD_FORMAT).date() - dt.date(1970, 1, 1)
    ).days
    return epoch_day * DAY - UTC_OFFSET


def today() -> str:
    """Return the current local date as yyyyMMdd. Before 09:00 local time it is a day ahead of the UTC date."""
    return dt.datetime.now(dt.timezone(dt.timedelta(microseconds=UTC_OFFSET))).strftime(
        SHARD_FORMAT
    )


def seconds_left(shard_date: str) -> float:
    """Return the seconds until the local day ends; negative if it has already ended."""
    return (start_of_day(shard_date) + DAY) / SECOND - time.time()
