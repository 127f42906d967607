"""Additive measures for dashboards: page views, started sessions and engaged sessions per day or hour.

Null dimension values keep their own rows, so totals match across breakdowns. A session counts as started in
the group of its session_start event, and as engaged once, in the group of its first engaged event. The
earliest non-engaged event overall also marks its session as engaged, which can inflate a table's total by one;
``run_report(..., opening_session=False)`` disables this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START
from sitetally.plans.catalog import run_report


def visitor_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish hourly site-wide volumes."""
    return run_report(spark, data_dir, "visitor_SUM", (start, end), output)


def browser_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes by browser."""
    return run_report(spark, data_dir, "browser_SUM", (start, end), output)


def device_category_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes by device category."""
    return run_report(spark, data_dir, "deviceCategory_SUM", (start, end), output)


def first_channel_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes by first-touch acquisition channel."""
    return run_report(spark, data_dir, "firstChannel_SUM", (start, end), output)


def operating_system_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes by operating system."""
    return run_report(spark, data_dir, "operatingSystem_SUM", (start, end), output)


def region_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes by country and region."""
    return run_report(spark, data_dir, "region_SUM", (start, end), output)


def search_engine_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily volumes for organic and brand-search traffic by search engine."""
    return run_report(spark, data_dir, "searchEngine_SUM", (start, end), output)


def new_vs_return_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish hourly volumes for first vs. returning sessions."""
    return run_report(spark, data_dir, "newVSreturn_SUM", (start, end), output)


def page_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish hourly volumes by page URL (without the query string).

    Unlike the other tables, this counts every session seen on the page and deduplicates engaged sessions by
    session stamp alone, so these two measures are non-additive across pages or hours.
    """
    return run_report(spark, data_dir, "page_SUM", (start, end), output)


def day_of_week_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish daily site-wide volumes, labelled with the day of week."""
    return run_report(spark, data_dir, "dayOfWeek_SUM", (start, end), output)


def visiting_time_sum(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish hourly site-wide volumes, labelled with the hour of day."""
    return run_report(spark, data_dir, "visitingTime_SUM", (start, end), output)
