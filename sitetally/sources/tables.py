"""Readers for the tables in a data directory.

Each table is ``<data_dir>/<name>.parquet``: a single file, a directory of files, or a store with one
``event_date=`` partition per shard. Filtering on ``event_date`` prunes partitions in a store and
row groups in unpartitioned files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitetally import storage
from sitetally.sources import schema

DAILY = "events_daily"
INTRADAY = "events_intraday"
REEXPORT = "events_reexport"
EXTRACT_LINES = "export_lines"
REQUESTS = "report_requests"

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def store_path(output: str, name: str) -> str:
    """Return a job's event store path, laid out so any report can use ``<output>/<name>`` as its data directory."""
    return table_path(f"{output}/{name}", DAILY)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events at ``path``, excluding quarantined lines if the store was loaded from extract files."""
    events_df = spark.read.schema(schema.EVENT).parquet(path)
    if "status" in events_df.columns:
        events_df = events_df.filter(F.col("status") == "ok")
    return events_df.select(schema.EVENT.names)


def read_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finalized daily shards."""
    return read_events(spark, table_path(data_dir, DAILY))


def read_intraday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intraday shards, which are still receiving events."""
    return read_events(spark, table_path(data_dir, INTRADAY))


def read_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full re-exports of daily shards, including each row's ``export_time``."""
    return spark.read.schema(schema.DELIVERED_EVENT).parquet(
        table_path(data_dir, REEXPORT)
    )


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw JSON extract lines with their file name and line number."""
    return spark.read.schema(schema.EXTRACT_LINE).parquet(
        table_path(data_dir, EXTRACT_LINES)
    )


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user-submitted report names and arguments."""
    return spark.read.schema(schema.REPORT_REQUEST).parquet(
        table_path(data_dir, REQUESTS)
    )


def filter_shard_range(events_df: DataFrame, start: str, end: str) -> DataFrame:
    """Filter events to the shards from ``start`` to ``end``, inclusive."""
    return events_df.filter(F.col("event_date").between(start, end))


def list_shard_dates(events_df: DataFrame) -> list[str]:
    """Collect the distinct shard dates in ascending order. The result is small: one string per calendar day."""
    return sorted(
        row.event_date for row in events_df.select("event_date").distinct().collect()
    )


def get_shard_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a fingerprint per shard that changes whenever one of its files does, without parsing events.

    A sharded store needs only a file listing. Unpartitioned files are mapped to shards by reading ``event_date``.
    """
    reader = spark.read.schema("event_date string").format("parquet")
    if _is_sharded(spark, path):
        reader = spark.read.schema(f"{_FILE_COLUMNS}, event_date string").format(
            "binaryFile"
        )
    file_hash = F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )
    files_df = (
        reader.load(path)
        .select("event_date", file_hash.alias("file"))
        .dropna()
        .distinct()
    )
    return dict(files_df.groupBy("event_date").agg(F.hex(F.bit_xor("file"))).collect())


def get_daily_versions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return daily shard versions. Call before reading events, so the next run detects files that land in between."""
    return get_shard_versions(spark, table_path(data_dir, DAILY))


def _is_sharded(spark: SparkSession, path: str) -> bool:
    return any(
        name.startswith(("event_date=", "status="))
        for name in storage.list_names(spark, path)
    )


def require_event_schema(spark: SparkSession, path: str) -> None:
    """Raise if the files do not match the event schema, since readers silently fill missing fields with nulls."""
    actual = spark.read.option("mergeSchema", "true").parquet(path).schema
    is_partitioned = _is_sharded(spark, path)
    expected = StructType(
        [
            field
            for field in schema.EVENT
            if not (is_partitioned and field.name == "event_date")
        ]
    )
    mismatches = list(schema.find_schema_mismatches(actual, expected))
    if mismatches:
        raise schema.SchemaMismatch(
            f"{path} is no event export: {'; '.join(mismatches)}"
        )


def stream_table(
    spark: SparkSession, path: str, table_schema: StructType, wait: bool = False
) -> DataFrame:
    """Read a table as a stream of existing and newly arriving files.

    Spark infers the partition layout when the stream starts, so a long-running stream must ``wait``
    for the first file.
    """
    while wait and not spark.read.schema(table_schema).parquet(path).inputFiles():
        time.sleep(1)
    reader = spark.readStream.schema(table_schema)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)
