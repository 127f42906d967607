"""Period codes: one or more strftime fields, such as ``%F`` or ``%Y%m``, that define a reporting period.

A period is identified only by its field values: ``%H`` groups across days, and the week and month
fields group across years unless combined with ``%Y``. ``%M`` is the minute; the month is ``%m``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitetally.functions import clock
from sitetally.functions.clock import TimestampColumn


class _PeriodField(NamedTuple):
    """A strftime field in a period code.

    ``number`` extracts an integer from a contiguous range of size ``values``. The field is formatted
    with ``pattern`` if set, otherwise as two digits.
    """

    number: Callable[[TimestampColumn], Column]
    values: int
    resolution: int
    pattern: str | None = None


def _make_date_field(
    extract: Callable[[Column], Column], cardinality: int, pattern: str | None = None
) -> _PeriodField:
    return _PeriodField(
        lambda instant: extract(clock.local_day(instant)),
        cardinality,
        clock.DAY,
        pattern,
    )


def _sunday_week(day: Column) -> Column:
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def _day_in_century(day: Column) -> Column:
    return (F.pmod(F.year(day), F.lit(100)) * 13 + F.month(day)) * 32 + F.dayofmonth(
        day
    )


_FIELDS = {
    "%F": _make_date_field(F.unix_date, 2**28, "yyyy-MM-dd"),
    "%D": _make_date_field(_day_in_century, 100 * 13 * 32, "MM/dd/yy"),
    "%Y": _make_date_field(F.year, 2**20, "yyyy"),
    "%m": _make_date_field(F.month, 12),
    "%U": _make_date_field(_sunday_week, 54),
    "%V": _make_date_field(F.weekofyear, 53),
    "%H": _PeriodField(clock.local_hour, 24, clock.HOUR),
    "%M": _PeriodField(clock.local_minute, 60, clock.MINUTE),
}

CODE_PATTERN = f"(?:%[{''.join(name[1] for name in _FIELDS)}])+"


def _fields(code: str) -> list[_PeriodField]:
    if not re.fullmatch(CODE_PATTERN, code):
        raise ValueError(
            f"a period code is one or more of {' '.join(_FIELDS)}, not {code!r}"
        )
    return [_FIELDS[name] for name in re.findall("%.", code)]


def period_number(code: str, instant: TimestampColumn) -> Column:
    """Return an integer key that uniquely identifies the period and is cheaper to group by than its label."""
    fields = dict.fromkeys(_fields(code))
    if _FIELDS["%F"] in fields:
        # The full date determines all other date fields. Dropping them keeps the key within 64 bits for any code.
        fields = [
            _FIELDS["%F"],
            *(field for field in fields if field.resolution < clock.DAY),
        ]
    first, *rest = fields
    period_key = first.number(instant).cast("long")
    for field in rest:
        period_key = period_key * field.values + field.number(instant)
    return period_key


def format_period(code: str, instant: TimestampColumn) -> Column:
    """Format the period as strftime would."""

    def format_field(field: _PeriodField) -> Column:
        if field.pattern:
            return F.date_format(clock.local_day(instant), field.pattern)
        return F.lpad(field.number(instant).cast("string"), 2, "0")

    return F.concat(*map(format_field, _fields(code)))


def resolution(code: str) -> int:
    """Return the largest bucket width (minute, hour or day) that never spans two periods, in microseconds."""
    return min(field.resolution for field in _fields(code))
