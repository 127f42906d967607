"""Shared streaming helpers: the event source, checkpoint folders and query lifecycle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sitetally.functions import clock
from sitetally.sources import schema, tables

# Use RocksDB to keep state on disk rather than on the executor heap, unless the session config overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# How long after midnight a running stream waits for the previous day's late-arriving files.
GRACE_SECONDS = 600


def read_intraday_stream(
    spark: SparkSession, data_dir: str, every: str | None
) -> DataFrame:
    """Read the intraday events as a stream. If the trigger interval ``every`` is set, wait for the first file."""
    return tables.stream_table(
        spark,
        tables.table_path(data_dir, tables.INTRADAY),
        schema.EVENT,
        wait=bool(every),
    )


def stream_folder(output: str, *key_parts: object) -> str:
    """Return a stream's checkpoint and working table folder; ``key_parts`` must cover everything affecting its state."""
    return f"{output}/_streams/{'-'.join(str(part) for part in key_parts if part is not None)}"


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None,
    seconds: float | None = None,
) -> bool:
    """Run the query until all available files are processed or, if ``every`` is set, until it is stopped.

    Returns whether the query was still active when the ``seconds`` timeout expired.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults can be unset right afterwards.
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination(seconds)
        return query.isActive
    finally:
        query.stop()


def run_daily_stream(
    spark: SparkSession,
    plan: Callable[[str], tuple[DataStreamWriter, str]],
    day: str | None,
    every: str | None,
) -> None:
    """Run a stream with the writer and folder that ``plan`` returns for ``day`` (default: the current local day).

    A long-running stream without a fixed day rolls over shortly after midnight, releasing the previous day's
    state. It first completes the in-flight micro-batch and processes all available files for the previous day.
    """
    while True:
        current_day = str(day or clock.today())
        seconds = (
            max(clock.seconds_left(current_day) + GRACE_SECONDS, 1)
            if every and not day
            else None
        )
        writer, folder = plan(current_day)
        if not run_stream(spark, writer, folder, every, seconds):
            return
        run_stream(spark, writer, folder, None)
