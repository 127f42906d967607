"""Command-line interface: ``report`` publishes one of the 37 report tables, ``job`` runs any other job."""

from __future__ import annotations

import argparse
import inspect
import json
import re
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from sitetally.analyses import (
    anomalies,
    attribution,
    audience,
    estimates,
    journeys,
    overviews,
    pages,
)
from sitetally.functions import clock
from sitetally.models import automation, forecast, returns
from sitetally.plans import catalog
from sitetally.plans.arguments import RefusedRequest
from sitetally.reports import database, realtime, requests, suites
from sitetally.session import build_session
from sitetally.sinks.tables import read_table, replace_table
from sitetally.store import (
    audit,
    backfill,
    derived,
    erasure,
    ingest,
    profiles,
    repair,
    restatement,
    summaries,
    upsert,
)
from sitetally.streaming import intervals, panels, reach, sessions
from sitetally.streaming.database import live_database_stream
from sitetally.streaming.ingest import export_ingest_stream

JOBS = (
    suites.report_suite_refresh,
    suites.real_suite_refresh,
    realtime.real_conversions,
    requests.report_request_check,
    requests.requested_range_report,
    ingest.export_ingest,
    audit.shard_quality_audit,
    audit.late_arrivals,
    summaries.report_from_summaries,
    restatement.shard_restatement,
    upsert.browser_report_upsert,
    profiles.visitor_profile_upsert,
    repair.event_store_repair,
    erasure.dormant_visitor_erasure,
    backfill.daily_totals_backfill,
    derived.event_params_flatten,
    derived.event_features,
    derived.session_facts,
    panels.real_dashboard_stream,
    panels.real_device_stream,
    panels.real_region_stream,
    panels.real_session_stream,
    panels.real_visitor_stream,
    reach.real_users_approx_stream,
    sessions.engaged_sessions_stream,
    sessions.live_sessions_stream,
    intervals.closed_intervals_stream,
    live_database_stream,
    export_ingest_stream,
    audience.user_visit_days,
    audience.visit_count_distinct,
    audience.rolling_active_users,
    audience.cohort_retention,
    audience.channel_week_over_week,
    overviews.visitor_all_periods,
    overviews.dimension_scorecard,
    overviews.geo_device_subtotals,
    overviews.weekday_hour_profile,
    pages.top_pages_daily,
    pages.landing_page_report,
    pages.page_transitions,
    pages.page_flow_rank,
    attribution.page_value_attribution,
    anomalies.traffic_anomaly_alerts,
    journeys.signup_funnel,
    journeys.visits_by_inactivity,
    journeys.visitor_identity_groups,
    journeys.cross_device_users,
    journeys.channel_conversions,
    estimates.page_users_approx,
    estimates.active_users_rollup_approx,
    estimates.session_duration_quantiles,
    estimates.heavy_hitters_approx,
    forecast.hourly_sessions_forecast,
    returns.return_visit_model,
    automation.automated_traffic_detection,
    automation.automated_traffic_impact,
)

# Maps a job parameter's type annotation to argparse kwargs. Parameters of other types are not exposed.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "*"},
}

_REPORT_FLAGS = {
    "--strict": "fail if an event repeats a parameter key",
    "--engaged-only": "never count the range's opening session as engaged",
    "--whole-days-only": "average only the days that are busy from hour 00 to 23",
    "--without-automated": "leave out the cookies that automated_traffic_detection flagged under --output",
}


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.annotation in _ARGPARSE_KWARGS_BY_TYPE
    }


def _get_default_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    """Use the job's default for an option, unless it is a hardcoded date, which a scheduled run must never inherit."""
    if parameter.name == "day":
        return {"default": None, "help": "default: the current local day"}
    if re.search(clock.SHARD_PATTERN, str(parameter.default)):
        return {"required": True, "help": "days are written yyyyMMdd"}
    return {"default": parameter.default, "help": "default: %(default)s"}


def _read_connection(path: str) -> dict[str, str]:
    """Read JDBC options from a JSON file, which keeps passwords out of the process list."""
    try:
        return {
            name: str(value)
            for name, value in json.loads(Path(path).read_text()).items()
        }
    except (OSError, ValueError, AttributeError):
        raise argparse.ArgumentTypeError(f"{path} is no readable JSON object") from None


def _add_database_argument(parser: argparse.ArgumentParser) -> None:
    help_text = "JSON file of JDBC options, to publish to that database too"
    parser.add_argument(
        "--database",
        dest="connection",
        type=_read_connection,
        metavar="FILE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", dest="data_dir", required=True, help="folder with the input tables"
    )
    common.add_argument(
        "--output", required=True, help="folder for tables, checkpoints and progress"
    )
    common.add_argument(
        "--master", help="Spark master; by default the one that Spark is set up with"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="sitetally", description="Web-analytics reports as Spark jobs."
    )
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", parents=[common], help="publish one report table"
    )
    report.add_argument("name", help=", ".join(catalog.REPORTS))
    report.add_argument(
        "values",
        nargs="*",
        help="START END CODE, START END, MINUTES or nothing, by report",
    )
    report.add_argument(
        "--day",
        help="shard of a near-real-time report; by default the current local day",
    )
    _add_database_argument(report)
    for flag, help_text in _REPORT_FLAGS.items():
        report.add_argument(flag, action="store_true", help=help_text)
    report.set_defaults(run=_run_report)

    jobs = commands.add_parser(
        "job", help="run a suite, store job, stream, analysis or model"
    )
    job_commands = jobs.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        command = job_commands.add_parser(
            job.__name__,
            parents=[common],
            help=summary,
            description=inspect.getdoc(job),
        )
        for name, parameter in _get_job_options(job).items():
            if name not in ("data_dir", "output"):
                flag = f"--{name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    **_get_default_kwargs(parameter),
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
        if "connection" in inspect.signature(job).parameters:
            _add_database_argument(command)
        command.set_defaults(run=_run_job, job=job)
    return parser


def _run_report(given: argparse.Namespace) -> DataFrame:
    options = {
        "opening_session": not given.engaged_only,
        "whole_days_only": given.whole_days_only,
    }
    # Validate first to avoid starting a Spark session for an invalid request.
    catalog.resolve_request(given.name, given.values, given.day)
    spark = build_session(given.master)
    flagged = (
        read_table(spark, given.output, automation.TABLE).filter("automated")
        if given.without_automated
        else None
    )
    report_df = catalog.run_report(
        spark,
        given.data_dir,
        given.name,
        given.values,
        given.output,
        given.day,
        given.strict,
        flagged,
        **options,
    )
    database.copy_reports({given.name: report_df}, given.connection)
    return report_df


def _run_job(given: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it does not write its own output, save the result under the job's name."""
    options = {
        name: getattr(given, name)
        for name in inspect.signature(given.job).parameters
        if name in given
    }
    result_df = given.job(build_session(given.master), **options)
    return (
        result_df
        if "output" in options
        else replace_table(result_df, given.output, given.job.__name__)
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        result_df = args.run(args)
    except RefusedRequest as error:
        print(error, file=sys.stderr)
        return 2
    if args.show:
        result_df.show(args.show, truncate=60)
    return 0
