"""Merge re-exported shards into the event store. Each re-export is a full replacement of its shard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.sinks.progress import ShardManifest
from sitetally.sinks.tables import (
    split_by_shard_range,
    list_partitions,
    read_path,
    replace_partitions,
    replace_values,
)
from sitetally.sources import schema, tables

STORE = "restated"


def get_latest_versions(reexports: DataFrame) -> dict[str, int]:
    """Return each shard's latest ``export_time`` in microseconds, collecting one value per calendar day."""
    versioned = reexports.filter(F.isnotnull("export_time"))
    return dict(
        versioned.groupBy("event_date")
        .agg(F.unix_micros(F.max("export_time")))
        .collect()
    )


def filter_by_versions(reexports: DataFrame, versions: Mapping[str, int]) -> DataFrame:
    """Return the rows of the given shard versions (see :func:`get_latest_versions`).

    Using a filter avoids a shuffle and lets Spark prune the other shards.
    """
    version_key = F.concat_ws("@", "event_date", F.unix_micros("export_time"))
    selected_keys = [f"{shard}@{version}" for shard, version in versions.items()]
    return reexports.filter(
        F.col("event_date").isin(list(versions)) & version_key.isin(selected_keys)
    )


def overlay_reexports(
    events: DataFrame, original_versions: Mapping[str, str], reexports: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Return the events and shard versions after replacing original shards with their latest re-exports."""
    latest = get_latest_versions(reexports)
    retained = events.filter(~F.col("event_date").isin(list(latest)))
    replacements = filter_by_versions(reexports, latest)
    reexport_versions = {
        shard: f"delivered at {export_time}" for shard, export_time in latest.items()
    }
    return retained.unionByName(replacements.drop("export_time")), {
        **original_versions,
        **reexport_versions,
    }


def sync_original_shards(events: DataFrame, shards: list[str], path: str) -> None:
    """Overwrite the given shards from ``events``, skipping those that hold a re-export or already match."""
    stored = read_path(events.sparkSession, path, schema.DELIVERED_EVENT).filter(
        F.col("event_date").isin(shards)
    )
    if storage.exists(events.sparkSession, path):
        checksums = _compute_shard_checksums(stored.filter(F.isnull("export_time")))
        matching = (
            checksums.items()
            & _compute_shard_checksums(
                events.filter(F.col("event_date").isin(list(checksums)))
            ).items()
        )
        shards = sorted(
            set(shards) - get_latest_versions(stored).keys() - dict(matching).keys()
        )
    rows = events.filter(F.col("event_date").isin(shards)).withColumn(
        "export_time", F.lit(None).cast("timestamp")
    )
    replace_values(split_by_shard_range(rows, shards), path, "event_date", shards)


def _compute_shard_checksums(events: DataFrame) -> dict[str, int]:
    """Return the sum of row hashes per shard. Rows are hashed as JSON because Spark's hash functions skip nulls."""
    row_hash = F.xxhash64(F.to_json(F.struct(*schema.EVENT.names))).cast(
        "decimal(20,0)"
    )
    return dict(events.groupBy("event_date").agg(F.sum(row_hash)).collect())


def apply_reexports(reexports: DataFrame, path: str) -> None:
    """Replace or add the shards whose latest re-export is newer than the stored version.

    Stored rows keep their ``export_time``, so a duplicate or out-of-order re-export is a no-op,
    and a shard lost in an interrupted run is rewritten.
    """
    incoming = get_latest_versions(reexports)
    stored = read_path(reexports.sparkSession, path, schema.DELIVERED_EVENT)
    existing = get_latest_versions(
        stored.filter(F.col("event_date").isin(list(incoming)))
    )
    if newer := {
        shard: version
        for shard, version in incoming.items()
        if shard not in existing or version > existing[shard]
    }:
        replace_partitions(
            split_by_shard_range(filter_by_versions(reexports, newer), newer),
            path,
            "event_date",
        )


def shard_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest re-exports to the data folder ``<output>/restated`` and return the outcome for each shard.

    Each run syncs the daily shards added, changed or deleted since the previous run. Other shards are rewritten
    only if they have a newer re-export.
    """
    output = storage.resolve_output_folder(spark, output)
    path = tables.store_path(output, STORE)
    manifest = ShardManifest(spark, f"{output}/_progress/{STORE}")
    versions = tables.get_daily_versions(spark, data_dir)
    events = tables.read_daily_events(spark, data_dir)
    missing = versions.keys() - list_partitions(spark, path, "event_date")
    if shards := sorted({*manifest.changed(versions), *missing}):
        sync_original_shards(events, shards, path)
        manifest.write(versions)
    apply_reexports(tables.read_reexports(spark, data_dir), path)

    stats_before = events.groupBy("event_date").agg(F.count("*").alias("rows_before"))
    stats_after = (
        read_path(spark, path, schema.DELIVERED_EVENT)
        .groupBy("event_date")
        .agg(
            F.max("export_time").alias("export_time"),
            F.count("*").alias("rows_after"),
            F.count_distinct("user_pseudo_id").alias("users_after"),
        )
    )
    action = (
        F.when(F.isnull("export_time"), "kept")
        .when(F.isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        stats_after.join(stats_before, "event_date", "left")
        .select(
            "event_date",
            action.alias("action"),
            "export_time",
            "rows_before",
            "rows_after",
            "users_after",
        )
        .fillna({"rows_before": 0})
    )
