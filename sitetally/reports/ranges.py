"""Active users (``AU``) and average session duration (``SESSION_AVG_DUR``) over a whole date range.

Users and sessions are distinct counts per group, so they cannot be summed from daily rows. ``fromTIME`` and
``toTIME`` mark each group's first and last event. Rows with a null dimension are excluded,
and events without a session ID contribute one extra time span to their group's total duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START
from sitetally.plans.catalog import run_report


def visitor_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish site-wide measures: one row, or none if the range has no events."""
    return run_report(spark, data_dir, "visitor_SET", (start, end), output)


def browser_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by browser."""
    return run_report(spark, data_dir, "browser_SET", (start, end), output)


def device_category_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by device category."""
    return run_report(spark, data_dir, "deviceCategory_SET", (start, end), output)


def first_channel_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by first-touch acquisition channel."""
    return run_report(spark, data_dir, "firstChannel_SET", (start, end), output)


def operating_system_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by operating system."""
    return run_report(spark, data_dir, "operatingSystem_SET", (start, end), output)


def region_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by country and region."""
    return run_report(spark, data_dir, "region_SET", (start, end), output)


def search_engine_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures for organic and brand-search traffic by search engine."""
    return run_report(spark, data_dir, "searchEngine_SET", (start, end), output)


def new_vs_return_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures for first vs. returning sessions."""
    return run_report(spark, data_dir, "newVSreturn_SET", (start, end), output)


def page_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish measures by page URL (without the query string), sorted by active users descending."""
    return run_report(spark, data_dir, "page_SET", (start, end), output)


def day_of_week_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily measures averaged by day of week, excluding days without events."""
    return run_report(spark, data_dir, "dayOfWeek_SET", (start, end), output)


def visiting_time_set(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish hourly measures averaged by hour of day, excluding hours without events."""
    return run_report(spark, data_dir, "visitingTime_SET", (start, end), output)
