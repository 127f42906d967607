"""Approximate analyses using Spark's mergeable sketches, whose size is bounded regardless of user count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.functions.aggregates import distinct_sketch
from sitetally.operators.activity import to_activity, to_page_activity
from sitetally.operators.sessions import to_session_events, span_micros
from sitetally.sinks.tables import replace_table
from sitetally.sources import tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items bounds the frequent-item count error at 3.5 / 16384 of the total.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_BUCKETS = 256


def page_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact page views and approximate active user and session counts per page and week.

    Low-cardinality sketches stay small, so long-tail pages are cheap to count and nearly exact.
    """
    return (
        to_page_activity(tables.read_daily_events(spark, data_dir))
        .groupBy("page", clock.week_start("first_us").alias("week_start"))
        .agg(
            F.sum("page_views").alias("PAGE_VIEW"),
            F.hll_sketch_estimate(distinct_sketch("active_user")).alias("AU"),
            F.hll_sketch_estimate(distinct_sketch("session_id")).alias("SESSIONS"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of active ``users`` per local day and first-touch channel."""
    return (
        to_activity(
            events.filter(F.col("is_active_user") & F.isnotnull("user_pseudo_id"))
        )
        .groupBy(clock.local_day("first_us").alias("day"), "medium")
        .agg(distinct_sketch("user_pseudo_id").alias("users"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`daily_user_sketches` into daily, weekly, monthly and all-time user estimates."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*grains)), "medium", "users")
        .groupBy("grain", "period_start", "medium")
        .agg(
            F.count("*").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("AU"),
        )
    )


def active_users_rollup_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``daily_user_sketches`` table, then roll it up to every grain without rereading events."""
    sketches = daily_user_sketches(tables.read_daily_events(spark, data_dir))
    return roll_up_sketches(
        replace_table(
            sketches,
            storage.resolve_output_folder(spark, output),
            "daily_user_sketches",
        )
    )


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail session durations in seconds by device category.

    Quantiles are used because a few long sessions dominate the mean. Each value is an observed duration
    with a rank error of at most 0.01% of the session count.
    """
    estimates = F.percentile_approx("seconds", list(QUANTILES.values()), 10_000)
    return (
        to_session_events(tables.read_daily_events(spark, data_dir))
        .groupBy("category", "session_id")
        .agg((span_micros() / clock.SECOND).alias("seconds"))
        .groupBy("category")
        .agg(
            F.count("*").alias("sessions"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find cookies and pages that account for at least ``share`` of the events of their ``kind``, in bounded memory.

    Items at or above ``share`` are always returned, and items below half of it never are. Partial sketches
    are merged in buckets first, so no single task has to merge all of them.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(
            "share must be from 0.001 to 1; the sketch cannot tell smaller ones apart"
        )
    cutoff = 0.75 * share
    items = tables.read_daily_events(spark, data_dir).select(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("lane"),
        F.stack(
            F.lit(2), F.lit("user"), "user_pseudo_id", F.lit("page"), fields.page()
        ).alias("kind", "item"),
    )
    return (
        items.filter(F.col("item").isNotNull())
        .groupBy("kind", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), F.lit(_MAX_TRACKED_ITEMS)
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("kind")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_ITEMS)
            ).alias("sketch"),
            F.sum("total").alias("total"),
        )
        .withColumn(
            "top",
            F.call_function(
                "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
            ),
        )
        .select("kind", F.inline("top").alias("item", "events"), "total")
        .filter(F.col("events") >= cutoff * F.col("total"))
    )
