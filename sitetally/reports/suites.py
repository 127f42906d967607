"""Refresh a whole family of report tables from one event snapshot so that the tables are consistent."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, periods
from sitetally.operators import activity
from sitetally.operators.measures import aggregate_members
from sitetally.plans import catalog
from sitetally.plans.arguments import (
    DEFAULT_END,
    DEFAULT_LIVE_DAY,
    DEFAULT_MINUTES,
    DEFAULT_START,
    Arguments,
    RefusedRequest,
    resolve_publish_day,
)
from sitetally.plans.concurrency import side_by_side
from sitetally.plans.historical import HISTORICAL_REPORTS, DEFAULT_PERIOD_CODES
from sitetally.plans.realtime import PANELS, VISITOR
from sitetally.plans.report import ActivityLevel, Report
from sitetally.reports.database import copy_reports
from sitetally.sinks.progress import Progress
from sitetally.sinks.tables import read_table, replace_table, replace_tables
from sitetally.sources import tables

Request = tuple[Report, Arguments]

_SNAPSHOT = "snapshot"


def report_suite_refresh(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    codes: Mapping[str, str] | None = None,
    output: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite all 32 historical tables and return one summary row per table, computed from the stored data.

    The events are first aggregated into a snapshot in shared storage. To resume an interrupted run,
    call this again with the same arguments: it builds the missing tables from the
    same snapshot, even if the event store has changed since. ``codes`` overrides the period code of
    individual tables. If ``connection`` provides JDBC options, the tables are also copied to that database.
    """
    period_codes = {**DEFAULT_PERIOD_CODES, **(codes or {})}
    if unknown_reports := period_codes.keys() - DEFAULT_PERIOD_CODES.keys():
        raise RefusedRequest(
            "unknown_report", f"there is no period table {min(unknown_reports)!r}"
        )
    report_names = [report.name for report in HISTORICAL_REPORTS]
    requests = {
        name: catalog.resolve_request(name, (start, end, period_codes.get(name)))
        for name in report_names
    }
    output = storage.resolve_output_folder(spark, output)
    args_hash = hashlib.sha256(
        repr((str(data_dir), start, end, sorted(period_codes.items()))).encode()
    ).hexdigest()[:16]
    progress = _load_resumable_progress(
        spark, f"{output}/_progress/report_suite-{args_hash}"
    )

    with storage.scratch_folder(spark, _SNAPSHOT, keep_on_error=True) as staging_dir:
        if not progress.note(_SNAPSHOT):
            events_df = tables.filter_shard_range(
                tables.read_daily_events(spark, data_dir), start, end
            )
            _write_snapshot(events_df, requests.values(), staging_dir)
            progress.mark(_SNAPSHOT, staging_dir)
        _publish_missing(requests, output, progress)
        stored_tables = side_by_side(
            spark, lambda name: read_table(spark, output, name), report_names
        )
        copy_reports(stored_tables, connection)
        progress.close()
    return _summarize_tables(
        stored_tables,
        {"au_total": ("AU", "double"), "page_view_total": ("PAGE_VIEW", "bigint")},
    )


def _load_resumable_progress(spark: SparkSession, folder: str) -> Progress:
    """Load an interrupted run's progress, restarting if its snapshot is missing to avoid inconsistent tables."""
    progress = Progress.of_open_run(spark, folder)
    snapshot_dir = progress.note(_SNAPSHOT)
    if snapshot_dir and not storage.exists(spark, snapshot_dir):
        progress.close()
        return Progress.of_open_run(spark, folder)
    return progress


def _write_snapshot(
    events: DataFrame, requests: Collection[Request], folder: str
) -> None:
    """Write the pre-aggregated report inputs: sessions and users by every dimension, and by page.

    Event-level reports are built here, since copying the events would cost more than scanning them.
    All scans read the same files, because Spark lists them only once.
    """
    resolution = min(
        periods.resolution(arguments.code or "%H") for _, arguments in requests
    )
    time_bucket = clock.bucket_start("first_us", resolution).alias("slot")
    page_keys = [time_bucket, "page", "active_user", "session_id", "engaged_stamp"]
    snapshot_tables = {
        "members": aggregate_members(
            activity.to_activity(events).select("*", time_bucket),
            ["slot", *activity.ATTRIBUTES],
        ),
        "pages": activity.aggregate_activity(
            activity.to_page_activity(events), page_keys
        ),
    }
    for report, arguments in requests:
        if report.needs is ActivityLevel.EVENTS:
            snapshot_tables[report.name] = catalog.build(report, events, arguments)
    side_by_side(
        events.sparkSession,
        lambda name: snapshot_tables[name]
        .drop("slot")
        .write.parquet(f"{folder}/{name}"),
        snapshot_tables,
    )


def _publish_missing(
    requests: Mapping[str, Request], output: str, progress: Progress
) -> None:
    """Build and publish the pending reports from the run's snapshot.

    Sessions and users are repartitioned once and cached, so 28 of the reports shuffle
    only their counts. If an executor is lost, its cached partitions are recomputed from the snapshot.
    """
    spark = progress.spark
    snapshot_dir = progress.note(_SNAPSHOT)
    members_df = spark.read.parquet(f"{snapshot_dir}/members")
    pages_df = spark.read.parquet(f"{snapshot_dir}/pages")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with storage.cached(members_df.repartition(num_partitions, "part")) as members_df:
        inputs_by_level = {
            ActivityLevel.SESSIONS: members_df.filter("is_session"),
            ActivityLevel.SESSIONS_AND_USERS: members_df,
            ActivityLevel.PAGES: pages_df,
        }

        def publish_report(name: str) -> None:
            report, arguments = requests[name]
            if report.needs in inputs_by_level:
                replace_table(
                    report.build(inputs_by_level[report.needs], arguments), output, name
                )
            else:
                replace_table(
                    spark.read.parquet(f"{snapshot_dir}/{name}"), output, name
                )
            progress.mark(name)

        side_by_side(
            spark, publish_report, sorted(requests.keys() - progress.finished())
        )


def real_suite_refresh(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the five near-real-time tables and return one summary row per table.

    The intraday shard is read once, so events arriving during the run are excluded from all tables. No table
    is overwritten until all five are computed, and a failed write leaves all five unchanged. If
    ``connection`` is set, the tables are also copied to that database.
    """
    _, arguments = catalog.resolve_request(
        VISITOR.name, (minutes,), resolve_publish_day(day, output, connection)
    )
    output = storage.resolve_output_folder(spark, output)
    time_buckets = [
        clock.bucket_start("first_us", clock.HOUR).alias("hour"),
        clock.bucket_start("first_us", arguments.minutes * clock.MINUTE).alias(
            "interval"
        ),
    ]
    activity_df = activity.to_activity(
        catalog.read_requested_events(spark, data_dir, arguments)
    )
    group_keys = [
        "user_pseudo_id",
        "session_id",
        "first_session",
        "category",
        "country",
        "region",
        *time_buckets,
    ]
    fact_cols = ("first_us", "last_us", "page_views", "started")

    with storage.scratch_folder(spark, "real-suite") as staging_dir:
        snapshot_df = storage.stage(
            activity.aggregate_activity(activity_df, group_keys, fact_cols), staging_dir
        )
        report_tables = side_by_side(
            spark,
            lambda name: PANELS[name].build(snapshot_df, arguments, staging_dir),
            PANELS,
        )
        stored_tables = replace_tables(report_tables, output)
    copy_reports(stored_tables, connection)
    return _summarize_tables(
        stored_tables,
        {"au_total": ("AU", "bigint"), "sessions_total": ("SESSIONS", "bigint")},
    )


def _summarize_tables(
    stored_tables: Mapping[str, DataFrame], totals: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one summary row per table. ``totals`` maps each output column to the measure it sums and its data type."""

    def select_summary_columns(name: str, table_df: DataFrame) -> DataFrame:
        measure_cols = [
            (F.col(measure) if measure in table_df.columns else F.lit(None))
            .cast(data_type)
            .alias(total_col)
            for total_col, (measure, data_type) in totals.items()
        ]
        return table_df.select(
            F.lit(name).alias("report"), "fromTIME", "toTIME", *measure_cols
        )

    combined_df = reduce(
        DataFrame.union, starmap(select_summary_columns, stored_tables.items())
    )
    # Add a null placeholder row per report so that empty tables still appear in the result.
    placeholders_df = combined_df.sparkSession.range(1).select(
        F.explode(F.lit(list(stored_tables))).alias("report")
    )
    combined_df = combined_df.unionByName(placeholders_df, allowMissingColumns=True)
    return combined_df.groupBy("report").agg(
        F.count("fromTIME").alias("row_count"),
        F.min("fromTIME").alias("first_from"),
        F.max("toTIME").alias("last_to"),
        *(F.sum(total_col).alias(total_col) for total_col in totals),
    )
