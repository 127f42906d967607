"""Active users and session duration for many overlapping shard ranges, in a single pass over the events.

Distinct user counts are not additive across shards, but can be decomposed into additive contributions.
Within a range, a user is counted in their first shard: the one whose previous shard for that user
precedes the range. Likewise, a session's start comes from the shard with its earliest event in the range,
and its end from the shard with its latest. Each *contribution* applies to exactly those ranges that
contain its shard and lie between the two nearest superseding shards (``rival_before`` and
``rival_after``), so contributions with the same bounds can be pre-aggregated. The data joined to the
ranges then scales with the number of shards, not the number of users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions.clock import SECOND, Grain
from sitetally.operators.activity import fact_aggregations
from sitetally.operators.measures import aggregate_members

_TIME_BOUND_COLUMNS = ("first_us", "last_us")


def _build_contribution(
    measure: str, amount: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    return F.struct(
        F.lit(measure).alias("measure"),
        amount.cast("decimal(20,0)").alias("amount"),
        lower_bound.alias("rival_before"),
        upper_bound.alias("rival_after"),
    )


def _build_boundary_contribution(boundary_fn: Callable[[Column], Column]) -> Column:
    """Build the contribution of the shard that maximises ``boundary_fn`` for a session; ties go to the earlier shard."""
    boundary = boundary_fn(F.struct(*_TIME_BOUND_COLUMNS))
    shard = F.col("event_date")
    superseding_before = F.filter(
        "shards",
        lambda other: (other["event_date"] < shard) & (boundary_fn(other) >= boundary),
    )
    superseding_after = F.filter(
        "shards",
        lambda other: (other["event_date"] > shard) & (boundary_fn(other) > boundary),
    )
    return _build_contribution(
        "micros",
        boundary,
        F.array_max(superseding_before["event_date"]),
        F.array_min(superseding_after["event_date"]),
    )


def _sum_contributions(activity: DataFrame) -> DataFrame:
    """Sum contributions by shard, measure and bounds. The windows process one row per shard for each user or session."""
    member_window = Window.partitionBy(
        "is_session", "session_id", "active_user"
    ).orderBy("event_date")
    unbounded_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    members = aggregate_members(activity, ["event_date"]).withColumns(
        {
            "previous": F.lag("event_date").over(member_window),
            "shards": F.collect_list(
                F.when(
                    F.col("is_session"), F.struct("event_date", *_TIME_BOUND_COLUMNS)
                )
            ).over(unbounded_window),
        }
    )
    first_shard_bounds = (F.col("previous"), F.lit(None).cast("string"))
    session_contributions = F.array(
        _build_contribution(
            "sessions", F.col("session_id").isNotNull().cast("int"), *first_shard_bounds
        ),
        _build_boundary_contribution(lambda time_bounds: time_bounds["last_us"]),
        _build_boundary_contribution(lambda time_bounds: -time_bounds["first_us"]),
    )
    user_contributions = F.array(
        _build_contribution("users", F.lit(1), *first_shard_bounds)
    )
    return (
        members.select(
            "event_date",
            *_TIME_BOUND_COLUMNS,
            F.inline(
                F.when(F.col("is_session"), session_contributions).otherwise(
                    user_contributions
                )
            ),
        )
        .groupBy("event_date", "measure", "rival_before", "rival_after")
        .agg(F.sum("amount").alias("amount"), *fact_aggregations(_TIME_BOUND_COLUMNS))
    )


def measure_ranges(activity: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the site-wide range report for each distinct ``start`` and ``end`` pair that has events."""
    contributions = storage.stage(_sum_contributions(activity))
    start, end = F.col("start"), F.col("end")
    range_shards = (
        ranges.select("start", "end")
        .distinct()
        .withColumn(
            "shards", contributions.select(F.collect_set("event_date")).scalar()
        )
        .select(
            "start",
            "end",
            F.explode(F.filter("shards", lambda day: day.between(start, end))).alias(
                "event_date"
            ),
        )
    )
    is_superseded = F.coalesce(
        (F.col("rival_before") >= start) | (F.col("rival_after") <= end), F.lit(False)
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(
            F.when((F.col("measure") == measure) & ~is_superseded, F.col("amount"))
        )

    return (
        range_shards.join(contributions, "event_date")
        .groupBy("start", "end")
        .agg(
            *Grain.HOUR.labels(F.min("first_us"), F.max("last_us")),
            F.coalesce(sum_measure("users"), F.lit(0)).cast("long").alias("AU"),
            F.try_divide(
                sum_measure("micros").cast("double") / SECOND, sum_measure("sessions")
            ).alias("SESSION_AVG_DUR"),
        )
    )
