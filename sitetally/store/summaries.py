"""Maintain hourly activity summaries per shard so a daily report run reads only the shards that changed.

A two-month report needs every session in its range, but only the last few days' shards are new. The
``shard_summaries`` table has one activity row per shard, hour, identity and combination of dimension values.
An extra row per shard records the ``version`` of the source files and is committed with the activity rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, periods
from sitetally.operators.activity import (
    ATTRIBUTES,
    ID_COLUMNS,
    aggregate_activity,
    to_activity,
)
from sitetally.plans import catalog
from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START, RefusedRequest
from sitetally.sinks.tables import table_location, read_path, replace_partitions
from sitetally.sources import tables

TABLE = "shard_summaries"
RESOLUTION = clock.HOUR

_NO_FILES_VERSION = "none"


def _summarize_with_versions(
    events: DataFrame, versions: Mapping[str, str]
) -> DataFrame:
    """Return the hourly summaries and a version row for each shard in ``versions``."""
    hour_bucket = clock.bucket_start("first_us", RESOLUTION).alias("slot")
    activity = to_activity(events.filter(F.col("event_date").isin(list(versions))))
    summary = aggregate_activity(
        activity, ["event_date", hour_bucket, *ID_COLUMNS, *ATTRIBUTES]
    ).drop("slot")
    shard_array, version_array = (
        F.lit(list(items)).cast("array<string>")
        for items in (versions, versions.values())
    )
    version_rows = events.sparkSession.range(1).select(
        F.explode(F.map_from_arrays(shard_array, version_array))
    )
    return summary.unionByName(
        version_rows.toDF("event_date", "version"), allowMissingColumns=True
    )


def refresh_summaries(
    spark: SparkSession, data_dir: str, start: str, end: str, path: str
) -> DataFrame:
    """Refresh the summaries of new, changed and deleted shards in the date range and return its activity rows."""
    versions = tables.get_daily_versions(spark, data_dir)
    source_versions = {
        shard: version for shard, version in versions.items() if start <= shard <= end
    }
    events = tables.read_daily_events(spark, data_dir)
    schema = _summarize_with_versions(events, {}).schema

    def read_summaries() -> DataFrame:
        return tables.filter_shard_range(read_path(spark, path, schema), start, end)

    stored_versions = dict(
        read_summaries()
        .filter(F.isnotnull("version"))
        .select("event_date", "version")
        .collect()
    )
    if stale := dict(
        (dict.fromkeys(stored_versions, _NO_FILES_VERSION) | source_versions).items()
        - stored_versions.items()
    ):
        replace_partitions(
            _summarize_with_versions(events, stale).hint("rebalance", "event_date"),
            path,
            "event_date",
        )
    return read_summaries().filter(F.isnull("version")).drop("version")


def report_from_summaries(
    spark: SparkSession,
    data_dir: str,
    name: str = "region_SUM",
    values: Sequence[str] = (DEFAULT_START, DEFAULT_END),
    output: str | None = None,
) -> DataFrame:
    """Refresh the shard summaries under ``output`` and publish a historical report from them.

    The result matches a report built from raw events. Page reports, ``visit_count`` and minute-level periods
    need a finer grain than the summaries provide and are rejected.
    """
    report, arguments = catalog.resolve_request(name, values)
    needs_finer_grain = (
        arguments.code and periods.resolution(arguments.code) < RESOLUTION
    )
    if report.family == "real" or report.needs.single_events or needs_finer_grain:
        raise RefusedRequest(
            "needs_events",
            f"{name} with these arguments cannot be built from hourly summaries",
        )
    output = storage.resolve_output_folder(spark, output)
    activity = refresh_summaries(
        spark, data_dir, arguments.start, arguments.end, table_location(output, TABLE)
    )
    return catalog.publish(report, report.build(activity, arguments), output)
