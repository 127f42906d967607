"""Detect daily page view surges and drops relative to a same-weekday baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.operators.activity import to_page_activity
from sitetally.plans.arguments import DEFAULT_END, validate_date_range
from sitetally.sinks.tables import replace_table
from sitetally.sources import tables

TABLE = "traffic_alerts"
FIRST_EVALUATION_DAY = "20241229"
MONITORED_DIMENSIONS = ("medium", "browser", "page")

# The baseline uses the same weekday in the previous four weeks. A deviation must exceed both thresholds to alert.
BASELINE_WEEKS = 4
MIN_VIEWS = 10
MIN_DEVIATION_RATIO = 0.5


def find_anomalies(events: DataFrame, start: str, end: str) -> DataFrame:
    """Return page view anomalies per local day in range, site-wide and for each ``MONITORED_DIMENSIONS`` value.

    Each daily count is exploded to the later days that use it in their median baseline. This also evaluates
    days with no views, without cross joining all values and dates.
    """
    start_day_us = clock.start_of_day(start)
    end_day_us = clock.start_of_day(end)
    in_scan_range = F.col("event_timestamp").between(
        start_day_us - 7 * BASELINE_WEEKS * clock.DAY, end_day_us + clock.DAY - 1
    )
    dim_cols = {
        "site": F.lit(None).cast("string"),
        **{name: F.col(name) for name in MONITORED_DIMENSIONS},
    }
    series = F.array(
        *(
            F.struct(F.lit(name).alias("dimension"), dim_cols[name].alias("value"))
            for name in dim_cols
        )
    )
    views = to_page_activity(
        events.filter(in_scan_range & fields.is_event("page_view"))
    )
    series_views = views.select(
        clock.bucket_start("first_us", clock.DAY).alias("day"), F.inline(series)
    )
    counts = (
        series_views.groupBy("day", "dimension", "value")
        .count()
        .withColumn("age", F.explode(F.lit([*range(BASELINE_WEEKS + 1)])))
    )

    observed, *baseline = (
        F.sum(F.when(F.col("age") == lag, F.col("count")).otherwise(0))
        for lag in range(BASELINE_WEEKS + 1)
    )
    sorted_baseline = F.sort_array(F.array(*baseline))
    comparison = (
        counts.withColumn("day", F.col("day") + F.col("age") * 7 * clock.DAY)
        .filter(F.col("day").between(start_day_us, end_day_us))
        .groupBy(clock.local_day("day").alias("day"), "dimension", "value")
        .agg(
            observed.alias("PAGE_VIEW"),
            (
                (
                    sorted_baseline[(BASELINE_WEEKS - 1) // 2]
                    + sorted_baseline[BASELINE_WEEKS // 2]
                )
                / 2
            ).alias("expected"),
        )
    )
    deviation = F.col("PAGE_VIEW") - F.col("expected")
    is_anomaly = F.abs(deviation) > F.greatest(
        F.lit(MIN_VIEWS), F.col("expected") * MIN_DEVIATION_RATIO
    )
    return comparison.filter(is_anomaly).withColumn(
        "alert", F.when(deviation > 0, "surge").otherwise("drop")
    )


def traffic_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_EVALUATION_DAY,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Overwrite ``traffic_alerts`` with daily surges and drops, site-wide and by channel, browser and page."""
    validate_date_range(start, end)
    alerts = find_anomalies(tables.read_daily_events(spark, data_dir), start, end)
    return replace_table(alerts, storage.resolve_output_folder(spark, output), TABLE)
