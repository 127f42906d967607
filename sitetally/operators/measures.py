"""Active users, sessions and session duration per group, computed with one scan and one large shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions import clock, periods
from sitetally.functions.aggregates import mean_seconds
from sitetally.functions.clock import Grain
from sitetally.operators.activity import (
    FACT_AGGREGATORS,
    aggregate_activity,
    fact_aggregations,
    started_session,
)

CORE_MEASURES = ("AU", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS", "DURATION")

MEMBER_KEY = ("is_session", "session_id", "active_user", "part")


def aggregate_members(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and member, where a member is a session (``is_session``) or an active user.

    Users and sessions are two grouping sets of a single aggregation. The member is part of the shuffle
    key, so a large group is distributed across the cluster and a large member is combined map-side.

    ``activity`` may also hold member rows at a finer grain; no shuffle is needed if they are partitioned
    by ``part``. All rows of a session or user have the same ``part``. Sessionless events occur in every
    group, so their rows are salted across ``part`` values and only combined in :func:`measures`.
    Inactive users get no user row.
    """
    if "is_session" in activity.columns:
        return aggregate_activity(activity, [*keys, *MEMBER_KEY])
    grouping_sets = [[*keys, "session_id"], [*keys, "active_user"]]
    members = activity.groupingSets(
        grouping_sets, *keys, "session_id", "active_user"
    ).agg((F.grouping("session_id") == 0).alias("is_session"), *fact_aggregations())
    member_id = F.coalesce("session_id", "active_user")
    partition_key = F.when(member_id.isNull(), F.xxhash64("first_us", *keys)).otherwise(
        F.xxhash64(member_id)
    )
    return members.filter(F.col("is_session") | member_id.isNotNull()).withColumn(
        "part", partition_key
    )


def regroup(members: DataFrame, groups: Column, num_partitions: int) -> DataFrame:
    """Roll up the output of :func:`aggregate_members` to coarser groups.

    ``groups`` is an array with one struct of keys for each coarser group that a row belongs to. Rows are
    repartitioned by member before being exploded, so the exploded rows are never shuffled. A member has
    at most one row per input group, regardless of its event count.

    Each task holds its exploded rows in memory. Spark would size the partitions from the unexploded
    input, so the caller passes a ``num_partitions`` that scales with the event count.
    """
    exploded = members.repartition(num_partitions, "part").select(
        *MEMBER_KEY, *FACT_AGGREGATORS, F.inline(groups)
    )
    return aggregate_activity(
        exploded, [name for name in exploded.columns if name not in FACT_AGGREGATORS]
    )


def measures(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`aggregate_members` to one row per group; callers select the measures they need.

    ``AU`` counts active users, ``SESSIONS`` started sessions and ``ENGAGED_SESSIONS`` sessions with an
    engaged event in the group. ``DURATION`` is the mean time in seconds between a session's first and last
    event in the group. ``SESSION_AVG_DUR`` is the variant used by the reports: the time span of the
    sessionless events is added to the total duration without increasing the session count.
    """
    session_id = F.col("session_id")
    duration = F.col("last_us") - F.col("first_us")
    is_sessionless = F.col("is_session") & session_id.isNull()
    sessionless_duration = F.max(F.when(is_sessionless, F.col("last_us"))) - F.min(
        F.when(is_sessionless, F.col("first_us"))
    )
    session_duration = F.when(session_id.isNotNull(), duration)
    return members.groupBy(*keys).agg(
        *fact_aggregations(("first_us", "last_us")),
        F.count("active_user").alias("AU"),
        F.sum(F.when(F.col("is_session"), F.col("page_views"))).alias("PAGE_VIEW"),
        F.count(started_session()).alias("SESSIONS"),
        F.count(F.when(F.col("engaged_us").isNotNull(), session_id)).alias(
            "ENGAGED_SESSIONS"
        ),
        mean_seconds(session_duration, F.count(session_id)).alias("DURATION"),
        mean_seconds(
            session_duration,
            F.count(session_id),
            F.coalesce(sessionless_duration, F.lit(0)),
        ).alias("SESSION_AVG_DUR"),
    )


def compute_measures(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`measures` for each group of activity rows."""
    return measures(aggregate_members(activity, keys), keys)


def compute_users_and_duration(
    activity: DataFrame,
    dims: Sequence[str],
    grain: Grain,
    period_code: str | None = None,
) -> DataFrame:
    """Compute active users and mean session duration per dimension value and period, or over all rows.

    Rows with a null dimension are dropped. ``fromTIME`` and ``toTIME`` reflect each output row's first
    and last event, not the requested range. A session that spans several output rows is measured and
    counted in each.
    """
    period_cols = (
        {"period": periods.period_number(period_code, "first_us")}
        if period_code
        else {}
    )
    for dim in dims:
        activity = activity.filter(F.col(dim).isNotNull())
    aggregated = compute_measures(
        activity.withColumns(period_cols), [*dims, *period_cols]
    )
    if not dims and not period_cols:
        aggregated = aggregated.filter(F.col("first_us").isNotNull())
    return aggregated.select(
        *dims, *grain.labels("first_us", "last_us"), "AU", "SESSION_AVG_DUR"
    )


def average_over_buckets(
    activity: DataFrame,
    grain: Grain,
    label_name: str,
    label_fn: Callable[[str], Column],
    whole_days_only: bool = False,
) -> DataFrame:
    """Compute unweighted means of daily or hourly active users and session duration, grouped by ``label_fn``.

    Buckets without events are excluded rather than counted as zero. ``whole_days_only`` also excludes
    days that lack events in either their first or their last hour.
    """
    buckets = compute_measures(
        activity.withColumn("bucket", clock.bucket_start("first_us", grain.value)),
        ["bucket"],
    )
    if whole_days_only:
        buckets = buckets.filter(
            (clock.local_hour("first_us") == 0) & (clock.local_hour("last_us") == 23)
        )
    return buckets.groupBy(label_fn("bucket").alias(label_name)).agg(
        *grain.labels(F.min("bucket"), F.max("bucket")),
        F.avg("AU").alias("AU"),
        F.avg("SESSION_AVG_DUR").alias("SESSION_AVG_DUR"),
    )
