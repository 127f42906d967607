"""Validate queued report requests and process the site-wide range requests in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions.clock import is_shard_date
from sitetally.functions.periods import CODE_PATTERN
from sitetally.operators.activity import to_activity
from sitetally.operators.ranges import measure_ranges
from sitetally.plans.arguments import MINUTES_PATTERN
from sitetally.plans.catalog import REPORTS
from sitetally.sinks.tables import replace_table
from sitetally.sources import tables


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _request_status(parameters: tuple[str, ...]) -> Column:
    """Validate the ``args`` column with the rules of :func:`sitetally.plans.arguments.parse_arguments`, in the same order."""
    arg_cols = {
        name: F.get("args", position) for position, name in enumerate(parameters)
    }
    error_checks = [(value.isNull(), "missing_argument") for value in arg_cols.values()]
    if "start" in arg_cols:
        error_checks.append(
            (
                ~is_shard_date(arg_cols["start"]) | ~is_shard_date(arg_cols["end"]),
                "bad_date",
            )
        )
        error_checks.append((arg_cols["start"] > arg_cols["end"], "empty_range"))
    if "code" in arg_cols:
        error_checks.append(
            (~_is_full_match(arg_cols["code"], CODE_PATTERN), "bad_code")
        )
    if "minutes" in arg_cols:
        minutes = arg_cols["minutes"]
        error_checks.append(
            (
                ~_is_full_match(minutes, MINUTES_PATTERN)
                | (minutes.try_cast("int") == 0),
                "bad_minutes",
            )
        )
    return F.coalesce(
        *(F.when(condition, status) for condition, status in error_checks), F.lit("ok")
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add each request's report ``family`` and its ``status``: ok, or the first validation error."""
    names_by_signature: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for report in REPORTS.values():
        names_by_signature.setdefault((report.family, report.parameters), []).append(
            report.name
        )
    conditions = {
        signature: F.col("report").isin(names)
        for signature, names in names_by_signature.items()
    }
    families = [
        F.when(condition, family) for (family, _), condition in conditions.items()
    ]
    statuses = [
        F.when(condition, _request_status(parameters))
        for (_, parameters), condition in conditions.items()
    ]
    return requests_df.withColumns(
        {
            "family": F.coalesce(*families),
            "status": F.coalesce(*statuses, F.lit("unknown_report")),
        }
    )


def report_request_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every queued request against the CLI's rules, without reading any events.

    Rejected requests are written unmodified, with their status, to the ``refused_requests`` table.
    """
    validated_df = validate_requests(tables.report_requests(spark, data_dir))
    replace_table(
        validated_df.filter(F.col("status") != "ok"),
        storage.resolve_output_folder(spark, output),
        "refused_requests",
    )
    return validated_df.select("request_id", "family", "status")


def requested_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all valid ``visitor_SET`` requests in one pass over the events, even if their ranges overlap.

    A range without events returns 0 for ``AU`` and null for the time labels and duration.
    """
    report = REPORTS["visitor_SET"]
    requests_df = (
        tables.report_requests(spark, data_dir)
        .filter(
            (F.col("report") == report.name)
            & (_request_status(report.parameters) == "ok")
        )
        .select(
            "request_id", F.get("args", 0).alias("start"), F.get("args", 1).alias("end")
        )
    )
    min_start, max_end = requests_df.agg(F.min("start"), F.max("end")).first()
    events_df = tables.filter_shard_range(
        tables.read_daily_events(spark, data_dir), min_start, max_end
    )
    results_df = requests_df.join(
        measure_ranges(to_activity(events_df), requests_df), ["start", "end"], "left"
    )
    return results_df.select(
        "request_id", "fromTIME", "toTIME", "AU", "SESSION_AVG_DUR"
    ).fillna({"AU": 0})
