"""Look up a report by table name, validate the request, and run the report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sitetally import storage
from sitetally.operators import activity
from sitetally.plans.arguments import (
    Arguments,
    RefusedRequest,
    resolve_day,
    resolve_publish_day,
    parse_arguments,
)
from sitetally.plans.historical import HISTORICAL_REPORTS
from sitetally.plans.realtime import REALTIME_REPORTS
from sitetally.plans.report import ActivityLevel, Report
from sitetally.sinks.tables import replace_table
from sitetally.sources import tables

REPORTS = {report.name: report for report in (*HISTORICAL_REPORTS, *REALTIME_REPORTS)}

ArgumentValues = Sequence[str | int | None] | None


def resolve_request(
    name: str | None, values: ArgumentValues, day: str | None = None, **options: bool
) -> tuple[Report, Arguments]:
    """Validate a request without reading any data; raise :class:`RefusedRequest` if it is invalid.

    ``day`` selects the shard for a near-real-time report and defaults to the current local day.
    ``options`` are the boolean flags of :class:`Arguments`.
    """
    if name not in REPORTS:
        raise RefusedRequest("unknown_report", f"there is no report {name!r}")
    report = REPORTS[name]
    arguments = parse_arguments(report.parameters, values)
    return report, replace(
        arguments, day=resolve_day(day) if report.family == "real" else None, **options
    )


def read_requested_events(
    spark: SparkSession, data_dir: str, arguments: Arguments
) -> DataFrame:
    """Read only the event shards selected by ``arguments``."""
    if arguments.day:
        return tables.filter_shard_range(
            tables.read_intraday_events(spark, data_dir), arguments.day, arguments.day
        )
    return tables.filter_shard_range(
        tables.read_daily_events(spark, data_dir), arguments.start, arguments.end
    )


def build(report: Report, events: DataFrame, arguments: Arguments) -> DataFrame:
    """Build the report from all the given events, without publishing it."""
    activity_df = (
        activity.to_page_activity(events)
        if report.needs is ActivityLevel.PAGES
        else activity.to_activity(events)
    )
    return report.build(activity_df, arguments)


def publish(report: Report, df: DataFrame, output: str) -> DataFrame:
    """Overwrite the report's table and return the stored rows in the report's sort order."""
    return report.in_order(replace_table(df, output, report.name))


def run_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    values: ArgumentValues = (),
    output: str | None = None,
    day: str | None = None,
    strict: bool = False,
    excluded_cookies: DataFrame | None = None,
    **options: bool,
) -> DataFrame:
    """Validate the request, overwrite the report's table under ``output``, and return the stored rows in order.

    With ``strict``, an event with a duplicate parameter key fails the run; otherwise the first entry is used.
    ``excluded_cookies`` lists the cookies (``user_pseudo_id``) whose events are filtered out.
    """
    report, arguments = resolve_request(
        name, values, resolve_publish_day(day, output), **options
    )
    events = read_requested_events(spark, data_dir, arguments)
    if strict:
        events = activity.assert_unique_param_keys(events)
    with storage.temporary_stages(spark):
        if excluded_cookies is not None:
            events = activity.exclude_cookies(events, excluded_cookies)
        return publish(
            report,
            build(report, events, arguments),
            storage.resolve_output_folder(spark, output),
        )
