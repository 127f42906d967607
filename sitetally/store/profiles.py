"""Incrementally maintain one lifetime profile per cookie without rereading the events of unchanged shards.

Minimums and distinct counts cannot be retracted, so each shard's contribution is stored as a partial aggregate
per cookie and session. The profiles of cookies in a changed shard are rebuilt from those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import fields
from sitetally.sinks.progress import ShardManifest
from sitetally.sinks.tables import (
    table_location,
    read_path,
    replace_table,
    replace_values,
)
from sitetally.sources import tables
from sitetally.store.restatement import overlay_reexports

TABLE = "visitor_profiles"
CONTRIBUTIONS = "profile_contributions"

_USER = "user_pseudo_id"
_FIRST_LAST_COLUMNS = ("first_medium", "last_category", "last_account")


def visitor_profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``visitor_profiles`` from the daily shards and their latest re-exports, and return the table.

    The first run writes profiles for the original shards before applying the re-exports. Profiles of cookies
    with no remaining events are deleted.
    """
    output = storage.resolve_output_folder(spark, output)
    manifest = ShardManifest(spark, f"{output}/_progress/{TABLE}")
    versions = tables.get_daily_versions(spark, data_dir)
    events = tables.read_daily_events(spark, data_dir)
    if not manifest.read():
        update_profiles(events, versions, output, manifest)
    return update_profiles(
        *overlay_reexports(events, versions, tables.read_reexports(spark, data_dir)),
        output,
        manifest,
    )


def update_profiles(
    events: DataFrame, versions: dict[str, str], output: str, manifest: ShardManifest
) -> DataFrame:
    """Merge shards whose version differs from the manifest and return the stored profiles.

    Their manifest versions are set to null during the write. A run that finds a null version cannot tell which
    profiles the interrupted run changed, so it rebuilds them all.
    """
    spark = events.sparkSession
    path = table_location(output, CONTRIBUTIONS)
    recorded_versions = manifest.read()
    changed_shards = manifest.changed(versions)
    is_changed = F.col("event_date").isin(changed_shards)
    updates = _compute_contributions(events.filter(is_changed))
    stored_profiles = read_path(
        spark, table_location(output, TABLE), _build_profiles(updates).schema
    )
    if not changed_shards:
        return stored_profiles

    manifest.write(recorded_versions | dict.fromkeys(changed_shards))
    with storage.scratch_folder(spark, "profiles") as scratch:
        updates = storage.stage(updates.hint("rebalance", "event_date"), scratch)
        existing = read_path(spark, path, updates.schema)
        contributions = existing.filter(
            ~is_changed & F.col("event_date").isin(list(versions))
        ).unionByName(updates)
        if recorded_versions and all(recorded_versions.values()):
            affected_users = storage.stage(
                existing.filter(is_changed)
                .unionByName(updates)
                .select(_USER)
                .distinct(),
                scratch,
            )
            rebuilt_profiles = _build_profiles(
                contributions.join(affected_users, _USER, "left_semi")
            )
            profiles = rebuilt_profiles.unionByName(
                stored_profiles.join(affected_users, _USER, "left_anti")
            )
        else:
            profiles = _build_profiles(contributions)
        stored_profiles = replace_table(profiles, output, TABLE)
        replace_values(updates, path, "event_date", changed_shards)
    manifest.write(versions)
    return stored_profiles


def _compute_contributions(events: DataFrame) -> DataFrame:
    timestamp = F.col("event_timestamp")

    def first_non_null(sort_key: Column, value: Column) -> Column:
        return F.min(
            F.when(
                value.isNotNull(),
                F.struct(sort_key.alias("order"), value.alias("value")),
            )
        )

    timestamp_desc = F.bitwise_not(timestamp)
    return (
        events.filter(F.isnotnull(_USER))
        .groupBy(_USER, "event_date", fields.raw_session_id().alias("stamp"))
        .agg(
            F.min(timestamp).alias("first_us"),
            F.max(timestamp).alias("last_us"),
            F.max("is_active_user").alias("active"),
            F.sum(fields.page_views()).alias("page_views"),
            first_non_null(timestamp, fields.dimension("medium")).alias("first_medium"),
            first_non_null(timestamp_desc, fields.dimension("category")).alias(
                "last_category"
            ),
            first_non_null(timestamp_desc, fields.account_id()).alias("last_account"),
        )
    )


def _build_profiles(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions into one profile per cookie.

    The set of active days is bounded by the date range; sessions are counted with ``stamp`` in the shuffle key.
    """
    return contributions.groupBy(_USER).agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.size(F.collect_set(F.when(F.col("active"), F.col("event_date"))))
        .cast("long")
        .alias("active_days"),
        F.count_distinct("stamp").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        *(F.min(name)["value"].alias(name) for name in _FIRST_LAST_COLUMNS),
    )
