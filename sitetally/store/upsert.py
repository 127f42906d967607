"""Upsert the published daily browser report after shards are added or re-exported."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock
from sitetally.functions.clock import Grain
from sitetally.operators.activity import to_activity
from sitetally.sinks.progress import ShardManifest
from sitetally.sinks.tables import (
    truncate_partition,
    table_location,
    read_path,
    replace_partitions,
)
from sitetally.sources import tables
from sitetally.store.restatement import overlay_reexports

TABLE = "browser_daily"

_MEASURES = ("AU", "PAGE_VIEW")
_MAX_TIME_RANGES = 32


def aggregate_browser_daily(events: DataFrame) -> DataFrame:
    """Aggregate active users and page views by browser (including null) and local day."""
    return (
        to_activity(events)
        .groupBy("browser", clock.bucket_start("first_us", clock.DAY).alias("day"))
        .agg(
            F.count_distinct("active_user").alias("AU"),
            F.sum("page_views").alias("PAGE_VIEW"),
        )
        .select("browser", Grain.DAY.first_minute("day").alias("fromTIME"), *_MEASURES)
    )


def _merge_day_ranges(days: Sequence[int]) -> list[tuple[int, int]]:
    """Merge days into at most ``_MAX_TIME_RANGES`` inclusive ranges, closing the smallest gaps as needed."""
    if not days:
        return []
    gaps = [
        (end, start) for end, start in pairwise(sorted(days)) if start - end > clock.DAY
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    bounds = [
        min(days),
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        max(days),
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _detect_changes(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the ``change`` type and new measures for each browser and day in either input."""
    old, new = (
        rows.select("browser", "fromTIME", F.struct(*_MEASURES).alias(name))
        for name, rows in (("old", stored), ("new", recomputed))
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("browser", "fromTIME")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select("browser", "fromTIME", change_type.alias("change"), "new.*")
    )


def _write_changed_days(changes: DataFrame, path: str) -> None:
    is_retained = F.col("change") != "deleted"
    changed_days = (
        changes.groupBy("fromTIME")
        .agg(
            F.bool_or(F.col("change") != "unchanged").alias("changed"),
            F.bool_or(is_retained).alias("remains"),
        )
        .filter("changed")
        .collect()
    )
    rows = changes.filter(
        is_retained & F.col("fromTIME").isin([day.fromTIME for day in changed_days])
    ).drop("change")
    replace_partitions(rows, path, "fromTIME")
    for day in changed_days:
        if not day.remains:
            truncate_partition(
                changes.sparkSession,
                f"{path}/fromTIME={day.fromTIME}",
                rows.drop("fromTIME").schema,
            )


def merge_shards(
    events: DataFrame, versions: dict[str, str], path: str, manifest: ShardManifest
) -> DataFrame:
    """Update the report at ``path`` to the given shard versions and return all rows with their ``change`` type.

    A shard with late-arriving rows affects days other than its own, so the manifest stores each shard's days
    with its version. The old and new days of the changed shards become a filter on ``event_timestamp``, which
    is pushed down to Parquet to skip the rest of the history. Only changed days are written.
    """
    spark = events.sparkSession
    entries = manifest.read()
    up_to_date = {
        shard: entry
        for shard, entry in entries.items()
        if entry["version"] == versions.get(shard, "gone")
    }
    new_days = _get_days_by_shard(
        events.filter(
            F.col("event_date").isin(sorted(versions.keys() - up_to_date.keys()))
        )
    )
    old_days = {
        shard: entry["days"]
        for shard, entry in entries.items()
        if shard not in up_to_date
    }
    pending = {
        shard: sorted({*old_days.get(shard, ()), *new_days.get(shard, ())})
        for shard in {*old_days, *new_days}
    }

    day_ranges = _merge_day_ranges(
        sorted({day for days in pending.values() for day in days})
    )
    label_ranges = [
        [clock.minute_label(F.lit(day)) for day in bounds] for bounds in day_ranges
    ]
    is_affected = _any(
        [F.col("fromTIME").between(first, last) for first, last in label_ranges]
    ) | F.lit(not entries)
    recomputed = aggregate_browser_daily(
        events.filter(_any([_in_day_range(first, last) for first, last in day_ranges]))
    )
    stored = read_path(spark, path, recomputed.schema)
    unaffected = stored.filter(~is_affected).withColumn("change", F.lit("unchanged"))
    changes = storage.stage(
        _detect_changes(stored.filter(is_affected), recomputed).unionByName(unaffected)
    )

    # Mark the days as pending first so the next run reprocesses them all if this write is interrupted.
    manifest.write(
        up_to_date
        | {shard: {"version": None, "days": days} for shard, days in pending.items()}
    )
    _write_changed_days(changes, path)
    manifest.write(
        up_to_date
        | {
            shard: {"version": versions[shard], "days": days}
            for shard, days in new_days.items()
        }
    )
    return changes


def _get_days_by_shard(events: DataFrame) -> dict[str, list[int]]:
    """Return the local days on which each shard's events occurred."""
    day = clock.bucket_start(clock.clamp_timestamp("event_timestamp"), clock.DAY).alias(
        "day"
    )
    return dict(
        events.select("event_date", day)
        .distinct()
        .groupBy("event_date")
        .agg(F.collect_list("day"))
        .collect()
    )


def _in_day_range(first_day: int, last_day: int) -> Column:
    """Build an inclusive day range predicate. Out-of-bounds timestamps count as the first or last supported day."""
    start, end = first_day, last_day + clock.DAY - 1
    timestamp = F.col("event_timestamp")
    return ((timestamp >= start) | (start == clock.MIN_TIMESTAMP)) & (
        (timestamp <= end) | (end == clock.MAX_TIMESTAMP)
    )


def browser_report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new, changed and re-exported shards into the ``browser_daily`` table, which is partitioned by day.

    The first run publishes the report from the original shards before merging the re-exports. Each returned row
    is marked inserted, deleted, updated or unchanged; a rerun finds all rows unchanged and writes nothing.
    """
    output = storage.resolve_output_folder(spark, output)
    path = table_location(output, TABLE)
    manifest = ShardManifest(spark, f"{output}/_progress/{TABLE}")
    versions = tables.get_daily_versions(spark, data_dir)
    events = tables.read_daily_events(spark, data_dir)
    if not manifest.read():
        with storage.temporary_stages(spark):
            merge_shards(events, versions, path, manifest)
    return merge_shards(
        *overlay_reexports(events, versions, tables.read_reexports(spark, data_dir)),
        path,
        manifest,
    )
