"""Forecast hourly session starts from day-of-week and hour-of-day seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.plans.arguments import DEFAULT_START, validate_date_range
from sitetally.sources import tables

LAST_TRAINING_DAY = "20250124"

# A day is an outlier if it differs from its weekday's median by more than this ratio and this many standard deviations.
OUTLIER_RATIO = 0.25
OUTLIER_DEVIATIONS = 4

_SUNDAY, _SATURDAY = 1, 7


def count_hourly_sessions(events: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Count started ``SESSIONS`` per hourly ``bucket`` in ``[start_us, end_us)``, filling empty hours with 0."""
    counts = (
        events.filter(
            fields.is_event("session_start")
            & F.col("event_timestamp").between(start_us, end_us - 1)
        )
        .groupBy(clock.bucket_start("event_timestamp", clock.HOUR).alias("bucket"))
        .agg(F.count_distinct(fields.session_id()).alias("SESSIONS"))
    )
    calendar = events.sparkSession.range(start_us, end_us, clock.HOUR).select(
        F.col("id").alias("bucket"), F.lit(0)
    )
    return (
        counts.union(calendar)
        .groupBy("bucket")
        .agg(F.sum("SESSIONS").alias("SESSIONS"))
    )


def _add_time_features(
    hourly_df: DataFrame, holidays: Sequence[str], start_us: int, cutoff_us: int
) -> DataFrame:
    """Add ``features``: one-hot weekday, one-hot hour (split by workday and weekend) and a linear trend.

    Holidays are treated as Sundays. The trend is capped at the training cutoff, so the forecast holds the
    final level instead of extrapolating without bound.
    """

    def one_hot_encode(index: Column, size: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)), lambda i: (i == index).cast("double")
        )

    is_holiday = clock.day_label("bucket").isin(list(holidays))
    weekday = F.when(is_holiday, _SUNDAY).otherwise(
        F.dayofweek(clock.local_day("bucket"))
    )
    hour = clock.local_hour("bucket") + F.when(
        F.col("weekday").isin(_SUNDAY, _SATURDAY), 24
    ).otherwise(0)
    trend = (F.least("bucket", F.lit(cutoff_us)) - start_us) / (cutoff_us - start_us)
    features = F.concat(
        one_hot_encode(F.col("weekday") - 1, 7),
        one_hot_encode(F.col("hour"), 48),
        F.array(trend),
    )
    enriched_df = hourly_df.withColumn("weekday", weekday).withColumn("hour", hour)
    return enriched_df.withColumn("features", array_to_vector(features))


def _drop_outlier_days(hourly_df: DataFrame) -> DataFrame:
    """Drop outlier days, such as campaigns, outages and unlisted holidays, which do not predict future traffic."""
    daily_total = F.sum("SESSIONS").over(
        Window.partitionBy("weekday", clock.local_day("bucket"))
    )
    median = F.percentile_approx("total", 0.5).over(Window.partitionBy("weekday"))
    tolerance = F.greatest(
        OUTLIER_RATIO * F.col("median"),
        OUTLIER_DEVIATIONS * F.sqrt(F.col("median") + 1),
    )
    stats_df = hourly_df.withColumn("total", daily_total).withColumn("median", median)
    return stats_df.filter(F.abs(F.col("total") - F.col("median")) <= tolerance).select(
        hourly_df.columns
    )


def hourly_sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = LAST_TRAINING_DAY,
    days: int = 7,
    holidays: Sequence[str] = (),
) -> DataFrame:
    """Train on the local days ``start`` to ``end`` and forecast each hour of the following ``days``.

    The model is a Poisson regression on hourly counts, excluding outlier days. ``holidays`` lists past
    or future dates known to have Sunday-level traffic. Each row includes the actual count alongside the
    ``forecast``. Events after the training period do not leak into the forecast.
    """
    validate_date_range(start, end)
    start_us = clock.start_of_day(start)
    cutoff_us = clock.start_of_day(end) + clock.DAY
    counts = count_hourly_sessions(
        tables.read_daily_events(spark, data_dir),
        start_us,
        cutoff_us + days * clock.DAY,
    )
    hourly_df = storage.stage(_add_time_features(counts, holidays, start_us, cutoff_us))
    train_df = storage.stage(
        _drop_outlier_days(hourly_df.filter(F.col("bucket") < cutoff_us))
    )
    forecast_df = hourly_df.filter(F.col("bucket") >= cutoff_us)

    min_sessions, max_sessions = train_df.agg(
        F.min("SESSIONS"), F.max("SESSIONS")
    ).first()
    if min_sessions == max_sessions:
        forecast_df = forecast_df.withColumn("forecast", F.lit(float(max_sessions)))
    else:
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="SESSIONS",
            predictionCol="forecast",
            regParam=1e-3,
            tol=1e-3,
        )
        forecast_df = regression.fit(train_df).transform(forecast_df)
    return forecast_df.select(
        clock.minute_label("bucket").alias("fromTIME"), "SESSIONS", "forecast"
    )
