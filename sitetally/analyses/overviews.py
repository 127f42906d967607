"""Multi-dimensional summaries for dashboards with selectors or drill-downs, each built from one event scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, periods
from sitetally.operators.activity import FACT_AGGREGATORS, to_activity
from sitetally.operators.measures import (
    CORE_MEASURES,
    measures,
    aggregate_members,
    regroup,
)
from sitetally.operators.sizing import (
    session_with_parallelism,
    tasks_for_events,
    tasks_for_members,
)
from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START, validate_date_range
from sitetally.sources import tables

PERIOD_CODES = ("%F", "%F%H", "%D%H", "%H", "%M", "%m", "%Y", "%V", "%U")
SCORECARD_DIMENSIONS = (
    "browser",
    "category",
    "operating_system",
    "country",
    "medium",
    "source",
)
GEO_LEVELS = {"all": (), "country": ("country",), "region": ("country", "region")}


def _read_group_members(
    spark: SparkSession,
    data_dir: str,
    groups: Column,
    keys: Sequence[str],
    facts: Sequence[str],
    *extra: Column,
) -> DataFrame:
    """Pre-aggregate member rows by ``keys``, which may come from ``extra`` columns, then roll them up to ``groups``.

    Scan and aggregation parallelism is based on the event count. Member rows are staged and counted before being
    exploded, since short visits produce far more members per event than long ones. Both counts use Parquet
    metadata and read no columns. Only the requested ``facts`` are computed; the others are null.
    """
    num_tasks = tasks_for_events(
        spark, tables.read_daily_events(spark, data_dir).count()
    )
    events = tables.read_daily_events(
        session_with_parallelism(spark, num_tasks), data_dir
    )
    members = aggregate_members(to_activity(events).select("*", *extra), keys)
    unused_facts = {
        name: F.lit(None).cast(members.schema[name].dataType)
        for name in FACT_AGGREGATORS
        if name not in facts
    }
    members = storage.stage(members.withColumns(unused_facts), reader=spark)
    return regroup(members, groups, max(num_tasks, tasks_for_members(members.count())))


def visitor_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide active users and mean session duration per period for each of the ``PERIOD_CODES``.

    ``%M`` groups by minute of the hour, while all other codes group whole clock hours. Events are
    pre-aggregated into these two kinds of time bucket, which are then rolled up into periods.
    """

    def build_period_array(codes: list[str]) -> Column:
        period_keys = [
            (F.lit(PERIOD_CODES.index(code)), periods.period_number(code, "first_us"))
            for code in codes
        ]
        return F.array(
            *(
                F.struct(code.alias("code"), period.alias("period"))
                for code, period in period_keys
            )
        )

    time_buckets = F.array(
        F.struct(
            F.lit(False).alias("by_minute"),
            clock.bucket_number("first_us", clock.HOUR).alias("slot"),
        ),
        F.struct(
            F.lit(True).alias("by_minute"),
            clock.local_minute("first_us").cast("long").alias("slot"),
        ),
    )
    hour_based_periods = build_period_array(
        [code for code in PERIOD_CODES if code != "%M"]
    )
    groups = F.when(F.col("by_minute"), build_period_array(["%M"])).otherwise(
        hour_based_periods
    )
    members = _read_group_members(
        spark,
        data_dir,
        groups,
        ["by_minute", "slot"],
        ["first_us", "last_us"],
        F.inline(time_buckets),
    )
    period_measures = measures(members, ["code", "period"])
    return period_measures.select(
        F.get(F.lit(list(PERIOD_CODES)), "code").alias("code"),
        F.get(
            F.array(
                *(periods.format_period(code, "first_us") for code in PERIOD_CODES)
            ),
            "code",
        ).alias("period"),
        "AU",
        "SESSION_AVG_DUR",
    )


def dimension_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five core measures for every ``value`` of the ``SCORECARD_DIMENSIONS``, including null."""
    groups = [
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
        for name in SCORECARD_DIMENSIONS
    ]
    members = _read_group_members(
        spark, data_dir, F.array(*groups), SCORECARD_DIMENSIONS, list(FACT_AGGREGATORS)
    )
    return measures(members, ["dimension", "value"]).select(
        "dimension", "value", *CORE_MEASURES
    )


def geo_device_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, page views and started sessions at each of the ``GEO_LEVELS``, with and without device category.

    Users and sessions are distinct counts in every subtotal. Rolled-up dimensions are null;
    ``geo_level`` and ``by_category`` distinguish these from nulls in the source events.
    """
    dims = ("country", "region", "category")

    def build_subtotal_key(level: str, by_category: bool) -> Column:
        group_dims = {*GEO_LEVELS[level], *(["category"] if by_category else [])}
        dim_cols = [
            (F.col(name) if name in group_dims else F.lit(None).cast("string")).alias(
                name
            )
            for name in dims
        ]
        return F.struct(
            F.lit(level).alias("geo_level"),
            F.lit(by_category).alias("by_category"),
            *dim_cols,
        )

    groups = F.array(
        *(
            build_subtotal_key(level, by_category)
            for level in GEO_LEVELS
            for by_category in (False, True)
        )
    )
    keys = ["geo_level", "by_category", *dims]
    members = _read_group_members(
        spark, data_dir, groups, dims, ["page_views", "started"]
    )
    return measures(members, keys).select(*keys, "AU", "PAGE_VIEW", "SESSIONS")


def weekday_hour_profile(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Build a heat map of mean active users and page views by weekday and hour, over the local days in range.

    Hours with no activity count as zero. Events are selected by timestamp, regardless of their date shard.
    """
    validate_date_range(start, end)
    start_us = clock.start_of_day(start)
    stop_us = clock.start_of_day(end) + clock.DAY
    hourly_counts = (
        to_activity(
            tables.read_daily_events(spark, data_dir).filter(
                F.col("event_timestamp").between(start_us, stop_us - 1)
            )
        )
        .groupBy(clock.bucket_start("first_us", clock.HOUR).alias("bucket"))
        .agg(
            F.count_distinct("active_user").alias("AU"),
            F.sum("page_views").alias("PAGE_VIEW"),
        )
    )
    calendar = spark.range(start_us, stop_us, clock.HOUR).select(
        F.col("id").alias("bucket"), F.lit(1).alias("days")
    )
    return (
        calendar.unionByName(hourly_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy(
            clock.weekday_name("bucket").alias("DayOfweek"),
            clock.hour_name("bucket").alias("hour"),
        )
        .agg(
            F.sum("days").cast("int").alias("days"),
            *(
                (F.sum(name) / F.sum("days")).alias(name)
                for name in ("AU", "PAGE_VIEW")
            ),
        )
    )
