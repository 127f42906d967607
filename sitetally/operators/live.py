"""Time-bucketed aggregations for the near-real-time reports.

The aggregations take activity rows with a ``bucket`` column. Both active and inactive users are counted,
because the source only finalises the active flag at the end of the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions import clock, fields
from sitetally.functions.aggregates import mean_seconds
from sitetally.operators.activity import aggregate_activity, started_session


def with_bucket(activity: DataFrame, minutes: int) -> DataFrame:
    return activity.withColumn(
        "bucket", clock.bucket_start("first_us", minutes * clock.MINUTE)
    )


def drop_latest_bucket(counts: DataFrame) -> DataFrame:
    """Drop the latest bucket, which is still incomplete. Materialise ``counts`` first, as it is scanned twice."""
    return counts.filter(F.col("bucket") < counts.select(F.max("bucket")).scalar())


def interval_labels(minutes: int) -> list[Column]:
    """Return a bucket's ``fromTIME`` and ``toTIME`` columns; the end is exclusive."""
    end = F.col("bucket") + minutes * clock.MINUTE
    return [
        clock.minute_label("bucket").alias("fromTIME"),
        clock.minute_label(end).alias("toTIME"),
    ]


def distinct_count_key(measure: str) -> Column:
    """Return the column whose distinct count gives ``AU`` or ``SESSIONS``."""
    return {"AU": F.col("user_pseudo_id"), "SESSIONS": started_session()}[measure]


def count_traffic(
    activity: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the requested measures: users (``AU``), page views (``PAGE_VIEW``) or started sessions (``SESSIONS``)."""
    agg_exprs = [
        (
            F.sum("page_views")
            if name == "PAGE_VIEW"
            else F.count_distinct(distinct_count_key(name))
        )
        for name in measures
    ]
    return activity.groupBy(*keys).agg(*agg_exprs).toDF(*keys, *measures)


def visits(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate activity to one row per group, session and user, as required by :func:`count_visits`."""
    return aggregate_activity(
        activity,
        [*keys, "session_id", "user_pseudo_id"],
        ("first_us", "last_us", "page_views"),
    )


def count_visits(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute users, page views, observed sessions and mean session duration from per-session aggregates.

    A user with two sessions in the same report row is counted twice. Events with a null session ID form
    an extra group, which contributes its users and duration but is not counted as a session.
    """
    sessions = (
        visits(activity, keys)
        .groupBy(*keys, "session_id")
        .agg(
            F.count("user_pseudo_id").alias("users"),
            F.sum("page_views").alias("page_views"),
            (F.max("last_us") - F.min("first_us")).alias("span"),
        )
    )
    return sessions.groupBy(*keys).agg(
        F.sum("users").alias("AU"),
        F.sum("page_views").alias("PAGE_VIEW"),
        F.count("session_id").alias("SESSIONS"),
        mean_seconds(F.col("span"), F.count("session_id")).alias("SESSION_AVG_DUR"),
    )


def if_conversion(name: str) -> Column:
    """Null out a column for non-conversion events, so that they can be deduplicated before the shuffle."""
    return F.when(
        F.col("event_name").isin(*fields.CONVERSIONS.values()), F.col(name)
    ).alias(name)


def count_conversions(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count conversions by type, deduplicated on event name, timestamp and cookie. Requires ``event_name``."""
    dedup_keys = map(if_conversion, ("event_name", "first_us", "user_pseudo_id"))
    agg_exprs = [
        F.count_if(fields.is_event(event)).alias(measure)
        for measure, event in fields.CONVERSIONS.items()
    ]
    return activity.select(*keys, *dedup_keys).distinct().groupBy(*keys).agg(*agg_exprs)
