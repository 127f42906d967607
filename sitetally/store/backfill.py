"""Resumable backfill of the five site measures for all historical shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.operators.activity import to_activity
from sitetally.operators.measures import CORE_MEASURES, compute_measures
from sitetally.sinks.progress import Progress
from sitetally.sinks.tables import table_location, read_path, replace_partitions
from sitetally.sources import tables

TABLE = "daily_totals"


def compute_shard_totals(events_df: DataFrame) -> DataFrame:
    """Compute the measures for each shard independently, including late-arriving rows."""
    return compute_measures(to_activity(events_df), ["event_date"]).select(
        "event_date", *CORE_MEASURES
    )


def daily_totals_backfill(
    spark: SparkSession,
    data_dir: str,
    shards_per_step: int = 32,
    output: str | None = None,
) -> DataFrame:
    """Backfill ``daily_totals`` for the shards not yet marked as completed.

    Each batch reads only its own shards, overwrites their partitions and marks them completed. An interruption
    loses at most one batch, and ``shards_per_step`` trades that rework against the number of Spark jobs.
    """
    if shards_per_step < 1:
        raise ValueError("shards_per_step must be at least 1")
    output = storage.resolve_output_folder(spark, output)
    path = table_location(output, TABLE)
    progress = Progress(spark, f"{output}/_progress/{TABLE}")
    events_df = tables.read_daily_events(spark, data_dir)
    pending_shards = tables.list_shard_dates(
        events_df.filter(~F.col("event_date").isin(sorted(progress.finished())))
    )
    for offset in range(0, len(pending_shards), shards_per_step):
        shards = pending_shards[offset : offset + shards_per_step]
        batch_df = tables.filter_shard_range(events_df, shards[0], shards[-1]).filter(
            F.col("event_date").isin(shards)
        )
        replace_partitions(compute_shard_totals(batch_df), path, "event_date")
        for shard in shards:
            progress.mark(shard)
    return read_path(spark, path, compute_shard_totals(events_df).schema)
