"""Streaming per-session aggregates, which late events can update long after a session is first seen.

These streams are not limited to one day, so they avoid Spark's state store, where state could never expire. Sessions
are stored in small partitions (slices), and a micro-batch reads and writes only the slices containing its sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock
from sitetally.functions.aggregates import nulls_last
from sitetally.functions.clock import Grain
from sitetally.operators.sessions import to_session_events
from sitetally.sinks.tables import table_location, read_path
from sitetally.streaming.increments import SlicedTable
from sitetally.streaming.runner import read_intraday_stream, run_stream, stream_folder

SESSIONS_TABLE = "live_sessions"
ENGAGED_TABLE = "engaged_sessions_live"

_SLICES_PER_HOUR = 4
# Unix timestamps in seconds, from 2017 to 2049.
_PLAUSIBLE_START_RANGE = (1_500_000_000, 2_500_000_000)
_SESSION_AGGREGATES = {
    "start_us": F.min,
    "end_us": F.max,
    "events": F.sum,
    "page_views": F.sum,
    "engaged": F.max,
}


def _session_slice() -> Column:
    """Derive the ``slice`` partition key from the session ID alone, so a session never changes partition.

    An ID normally ends with the session start in epoch seconds. The key combines that hour with a hash of the ID, so
    a micro-batch touches few slices and completed slices stop growing. IDs in any other format share one fallback hour.
    """
    id_suffix = F.right("session_id", F.lit(10)).try_cast("long")
    start_seconds = F.when(
        id_suffix.between(*_PLAUSIBLE_START_RANGE), id_suffix
    ).otherwise(0)
    hash_bucket = F.pmod(F.xxhash64("session_id"), F.lit(_SLICES_PER_HOUR))
    return (
        F.floor(start_seconds / (clock.HOUR // clock.SECOND)) * _SLICES_PER_HOUR
        + hash_bucket
    ).alias("slice")


def _merge_sessions(rows: DataFrame) -> DataFrame:
    last_view = F.max(
        F.when(F.col("last_page").isNotNull(), F.struct("last_page_us", "last_page"))
    )
    agg_cols = [
        agg_func(name).alias(name) for name, agg_func in _SESSION_AGGREGATES.items()
    ]
    last_page_cols = [
        last_view[name].alias(name) for name in ("last_page", "last_page_us")
    ]
    return rows.groupBy("slice", "session_id").agg(*agg_cols, *last_page_cols)


def live_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each session's time range, event and page view counts, engagement and last page into ``live_sessions``."""
    output = storage.resolve_output_folder(spark, output)
    folder = stream_folder(output, SESSIONS_TABLE)
    table = SlicedTable(
        table_location(output, SESSIONS_TABLE),
        f"{folder}/journal",
        "slice",
        _merge_sessions,
    )
    stream_df = to_session_events(read_intraday_stream(spark, data_dir, every)).select(
        _session_slice(),
        "session_id",
        *(
            F.col("event_timestamp").alias(name)
            for name in ("start_us", "end_us", "last_page_us")
        ),
        F.lit(1).alias("events"),
        "page_views",
        "engaged",
        F.col("page").alias("last_page"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with table.condensed(batch_df) as updates_df:
            table.add(updates_df, batch_id)

    run_stream(spark, stream_df.writeStream.foreachBatch(upsert_batch), folder, every)
    return read_path(spark, table.path, _merge_sessions(stream_df).schema).drop(
        "slice", "last_page_us"
    )


def _merge_engagements(rows: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("engaged_us", *nulls_last("category")))
    return rows.groupBy("slice", "session_id").agg(
        *(earliest[name].alias(name) for name in ("category", "engaged_us"))
    )


def _to_count_deltas(engagements_df: DataFrame, delta: int) -> DataFrame:
    day = clock.day_label("engaged_us").cast("int").alias("day")
    hour_labels = Grain.HOUR.labels("engaged_us", "engaged_us")
    return engagements_df.select(
        day, *hour_labels, "category", F.lit(delta).alias("ENGAGED_SESSIONS")
    )


def _merge_counts(rows: DataFrame) -> DataFrame:
    total = F.sum("ENGAGED_SESSIONS").alias("ENGAGED_SESSIONS")
    return rows.groupBy("day", "fromTIME", "toTIME", "category").agg(total)


def engaged_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count each engaged session in the stream once, by the hour and device category of its first engaged event.

    When an earlier engaged event arrives late, the session is reassigned to that event's row: each micro-batch
    retracts its sessions' previous contributions and adds the updated ones.
    """
    output = storage.resolve_output_folder(spark, output)
    path = table_location(output, ENGAGED_TABLE)
    folder = stream_folder(output, ENGAGED_TABLE)
    first_engagements = SlicedTable(
        f"{folder}/sessions", f"{folder}/journal", "slice", _merge_engagements
    )
    counts = SlicedTable(
        path,
        f"{folder}/counts-journal",
        "day",
        _merge_counts,
        kept="ENGAGED_SESSIONS > 0",
    )
    stream_df = (
        to_session_events(read_intraday_stream(spark, data_dir, every))
        .filter("engaged")
        .select(
            _session_slice(),
            "session_id",
            "category",
            F.col("event_timestamp").alias("engaged_us"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with first_engagements.condensed(batch_df) as updates_df:
            if not first_engagements.has_journaled(updates_df, batch_id):
                old_df = first_engagements.touched_by(updates_df).join(
                    updates_df, "session_id", "left_semi"
                )
                new_df = _merge_engagements(old_df.unionByName(updates_df))
                with counts.condensed(
                    _to_count_deltas(old_df, -1).union(_to_count_deltas(new_df, 1))
                ) as deltas_df:
                    counts.add(deltas_df, batch_id)
            first_engagements.add(updates_df, batch_id)

    run_stream(spark, stream_df.writeStream.foreachBatch(upsert_batch), folder, every)
    return read_path(
        spark, path, _merge_counts(_to_count_deltas(stream_df, 1)).schema
    ).drop("day")
