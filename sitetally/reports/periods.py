"""Active users (``AU``) and average session duration (``SESSION_AVG_DUR``) per period.

The caller chooses the period with a code such as ``%F`` (day), ``%F%H`` (hour), ``%V`` (ISO week) or
``%Y%m`` (month). Distinct user counts are non-additive, so each granularity needs a separate run. Rows with
a null dimension are excluded. A session that spans multiple groups is measured in each, and
events without a session ID contribute one extra time span to their group's total duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START
from sitetally.plans.catalog import run_report
from sitetally.plans.historical import DEFAULT_PERIOD_CODES


def visitor_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["visitor"],
    output: str | None = None,
) -> DataFrame:
    """Publish site-wide measures, hourly by default."""
    return run_report(spark, data_dir, "visitor", (start, end, code), output)


def browser_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["browser"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by browser, daily by default."""
    return run_report(spark, data_dir, "browser", (start, end, code), output)


def device_category_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["deviceCategory"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by device category, weekly by default (weeks start on Sunday)."""
    return run_report(spark, data_dir, "deviceCategory", (start, end, code), output)


def first_channel_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["firstChannel"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by first-touch acquisition channel, per ISO week by default."""
    return run_report(spark, data_dir, "firstChannel", (start, end, code), output)


def operating_system_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["operatingSystem"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by operating system, monthly by default."""
    return run_report(spark, data_dir, "operatingSystem", (start, end, code), output)


def region_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["region"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by country and region, daily by default."""
    return run_report(spark, data_dir, "region", (start, end, code), output)


def search_engine_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["searchEngine"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures for organic and brand-search traffic by search engine, daily by default."""
    return run_report(spark, data_dir, "searchEngine", (start, end, code), output)


def new_vs_return_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["newVSreturn"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures for first vs. returning sessions, per hour of day across all days by default."""
    return run_report(spark, data_dir, "newVSreturn", (start, end, code), output)


def page_period(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["page"],
    output: str | None = None,
) -> DataFrame:
    """Publish measures by page URL (without the query string), hourly by default."""
    return run_report(spark, data_dir, "page", (start, end, code), output)


def visit_count(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    code: str = DEFAULT_PERIOD_CODES["visit_count"],
    output: str | None = None,
) -> DataFrame:
    """Publish activity and volumes by visit number (the user's first, second or later day with a visit).

    Here ``AU`` counts a user once per distinct event timestamp; ``visit_count_distinct`` deduplicates users.
    """
    return run_report(spark, data_dir, "visit_count", (start, end, code), output)
