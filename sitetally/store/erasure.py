"""Enforce a retention limit by erasing the identifiers of dormant cookies."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.plans.arguments import validate_date, validate_days
from sitetally.sinks.progress import ShardManifest
from sitetally.sinks.tables import (
    split_by_shard_range,
    list_partitions,
    read_path,
    replace_partitions,
    replace_values,
)
from sitetally.sources import schema, tables

STORE = "erased"
ERASURE_DAY = "20250202"
IDENTIFIERS = ("user_pseudo_id", "user_id", "user_first_touch_timestamp")

# This many cookies take a few megabytes, within Spark's default broadcast threshold, so the events are not shuffled.
COOKIES_PER_STEP = 250_000

_USER = "user_pseudo_id"


def dormant_visitor_erasure(
    spark: SparkSession,
    data_dir: str,
    as_of: str = ERASURE_DAY,
    limit_days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Erase dormant cookies in the data folder ``<output>/erased`` and return expired and remaining counts per shard.

    The cutoff is ``limit_days`` before the start of the local day ``as_of``. A cookie is dormant if all its events
    precede the cutoff. Its events, and pre-cutoff events without a cookie, have only their ``IDENTIFIERS`` set to
    null. New and changed daily shards are synced first; a returning cookie is not restored in the other shards.
    """
    cutoff = (
        clock.start_of_day(validate_date(as_of)) - validate_days(limit_days) * clock.DAY
    )
    output = storage.resolve_output_folder(spark, output)
    path = tables.store_path(output, STORE)
    manifest = ShardManifest(spark, f"{output}/_progress/{STORE}")
    versions = tables.get_daily_versions(spark, data_dir)
    events = tables.read_daily_events(spark, data_dir)
    _sync_changed_shards(events, versions, path, manifest)

    with storage.scratch_folder(spark, "erasure") as scratch:
        visits = storage.stage(_aggregate_visits(events, cutoff), scratch)
        cookies = (
            visits.filter(F.isnotnull(_USER))
            .groupBy(_USER)
            .agg((F.max("last_us") < cutoff).alias("dormant"))
        )
        dormant = storage.stage(cookies.filter("dormant"), scratch)
        erase_expired_identifiers(path, dormant, cutoff)
        expired_counts = storage.stage(_count_expired(visits, dormant))

    remaining = read_path(spark, path, schema.EVENT).groupBy("event_date")
    remaining = remaining.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct(_USER).alias("users_after"),
        F.count_distinct(fields.account_id()).alias("accounts_after"),
        F.count("user_first_touch_timestamp").alias("first_touch_rows"),
    )
    return expired_counts.join(remaining, "event_date")


def erase_expired_identifiers(path: str, dormant: DataFrame, cutoff: int) -> None:
    """Null out the identifiers of expired events, rewriting in place only the shards that still contain any.

    Shards are processed in batches, each joined only to its own dormant cookies. This limits the shards each task
    writes. Events are shuffled at most once, and only when a batch has too many cookies to broadcast.
    """
    stored = read_path(dormant.sparkSession, path, schema.EVENT)
    is_expired = F.col("dormant") | (
        F.isnull(_USER) & (F.col("event_timestamp") < cutoff)
    )
    erased_columns = {
        name: F.when(is_expired, None).otherwise(F.col(name)) for name in IDENTIFIERS
    }
    with storage.scratch_folder(dormant.sparkSession, "due") as scratch:
        visits = _aggregate_visits(
            stored.dropna("all", subset=IDENTIFIERS), cutoff
        ).filter("old_events > 0")
        pending = visits.join(dormant, _USER, "left").filter(
            F.col("dormant") | F.isnull(_USER)
        )
        pending = storage.stage(pending.select("event_date", _USER, "dormant"), scratch)
        for shards in _batch_shards(
            dict(pending.groupBy("event_date").count().collect())
        ):
            in_batch = F.col("event_date").isin(shards)
            rows = stored.filter(in_batch).join(
                storage.stage(pending.filter(in_batch), scratch),
                ["event_date", _USER],
                "left",
            )
            replace_partitions(
                rows.withColumns(erased_columns).select(schema.EVENT.names),
                path,
                "event_date",
            )


def _batch_shards(cookie_counts: Mapping[str, int]) -> Iterator[list[str]]:
    """Yield shards, oldest first, in batches of at most ``COOKIES_PER_STEP`` cookies or one oversized shard."""
    batch: list[str] = []
    for shard in sorted(cookie_counts):
        if (
            batch
            and sum(cookie_counts[name] for name in (*batch, shard)) > COOKIES_PER_STEP
        ):
            yield batch
            batch = []
        batch.append(shard)
    if batch:
        yield batch


def _sync_changed_shards(
    events: DataFrame, versions: dict[str, str], path: str, manifest: ShardManifest
) -> None:
    """Copy shards that changed at the source or are missing from the store after an interrupted run."""
    missing = versions.keys() - list_partitions(events.sparkSession, path, "event_date")
    if shards := sorted({*manifest.changed(versions), *missing}):
        rows = events.filter(F.col("event_date").isin(shards))
        replace_values(split_by_shard_range(rows, shards), path, "event_date", shards)
        manifest.write(versions)


def _aggregate_visits(events: DataFrame, cutoff: int) -> DataFrame:
    """Pre-aggregate to one row per shard and cookie so high-volume cookies do not skew shuffles or joins."""
    timestamp = F.col("event_timestamp")
    aggregates = F.max(timestamp).alias("last_us"), F.count_if(
        timestamp < cutoff
    ).alias("old_events")
    return events.groupBy("event_date", _USER).agg(*aggregates)


def _count_expired(visits: DataFrame, dormant: DataFrame) -> DataFrame:
    expired_count = F.when(
        F.col("dormant") | F.isnull(_USER), F.col("old_events")
    ).otherwise(0)
    aggregates = F.sum(expired_count).alias("expired_events"), F.count("dormant").alias(
        "dormant_cookies"
    )
    return visits.join(dormant, _USER, "left").groupBy("event_date").agg(*aggregates)
