"""Additive measures per day or hour: page views, started sessions and engaged sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions import clock
from sitetally.functions.aggregates import nulls_last
from sitetally.functions.clock import Grain
from sitetally.operators.activity import aggregate_activity, started_session
from sitetally.operators.groups import global_min

VOLUME_MEASURES = ("PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def aggregate_volumes(
    activity: DataFrame, dims: Sequence[str], grain: Grain, opening_session: bool = True
) -> DataFrame:
    """Aggregate ``VOLUME_MEASURES`` per ``bucket`` and dimension value, including nulls.

    A session counts as started in every row where it has a session_start event. It counts as engaged once,
    in the row of its first engaged event; ties are broken by ascending dimension values, nulls last.

    With ``opening_session``, the earliest non-engaged event overall also marks its session as engaged.
    The total can then exceed the number of engaged sessions by one.

    The window runs over one row per session and report row, so even a heavily skewed session contributes
    no more rows than the report has. Sessions already partitioned by ``part`` are not shuffled.
    """
    bucket = clock.bucket_start("first_us", grain.value).alias("bucket")
    session_keys = [name for name in ("session_id", "part") if name in activity.columns]
    session_buckets = aggregate_activity(activity, [*session_keys, *dims, bucket])

    session_window = Window.partitionBy(*session_keys).orderBy(
        *map(F.asc_nulls_last, ["engaged_us", *dims])
    )
    is_first_engaged = F.col("engaged_us").isNotNull() & (
        F.row_number().over(session_window) == 1
    )
    opening_sort_key = F.struct(
        "unengaged_us", *nulls_last("session_id", *dims), "marked"
    )
    volumes = (
        session_buckets.withColumn("marked", is_first_engaged)
        .groupBy(*dims, "bucket")
        .agg(
            F.sum("page_views").alias("PAGE_VIEW"),
            F.count(started_session()).alias("SESSIONS"),
            F.count_if("marked").alias("ENGAGED_SESSIONS"),
            F.min(F.when(F.col("unengaged_us").isNotNull(), opening_sort_key)).alias(
                "opening"
            ),
        )
    )
    if opening_session:
        is_earliest = F.col("opening").eqNullSafe(global_min(volumes, "opening"))
        should_increment = (
            is_earliest
            & F.col("opening.session_id").isNotNull()
            & ~F.col("opening.marked")
        )
        volumes = volumes.withColumn(
            "ENGAGED_SESSIONS",
            F.col("ENGAGED_SESSIONS") + F.when(should_increment, 1).otherwise(0),
        )
    return volumes.drop("opening")


def aggregate_page_volumes(page_activity: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate ``VOLUME_MEASURES`` per ``bucket`` and page, using the page report's definitions.

    Every session seen on the page is counted, wherever it started. Engaged sessions are deduplicated by
    raw session ID alone, regardless of user, and are counted in every row where they are engaged.
    """
    keys = ["page", "bucket"]
    page_sessions = (
        page_activity.withColumn("bucket", clock.bucket_start("first_us", grain.value))
        .groupingSets(
            [[*keys, "session_id"], [*keys, "engaged_stamp"]],
            *keys,
            "session_id",
            "engaged_stamp",
        )
        .agg(
            F.when(F.grouping("session_id") == 0, F.sum("page_views")).alias(
                "page_views"
            )
        )
    )
    return page_sessions.groupBy(*keys).agg(
        F.sum("page_views").alias("PAGE_VIEW"),
        F.count("session_id").alias("SESSIONS"),
        F.count("engaged_stamp").alias("ENGAGED_SESSIONS"),
    )
