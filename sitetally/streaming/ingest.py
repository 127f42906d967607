"""Stream extract files into an event store as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.sinks.tables import read_path
from sitetally.sources import extracts, schema, tables
from sitetally.store.ingest import PARTITION_COLUMNS
from sitetally.streaming.runner import run_stream, stream_folder

STORE = "streamed"


def export_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load incoming extract lines exactly once and return stored line and file counts per status and shard.

    The data folder ``<output>/streamed`` has the same layout as :mod:`sitetally.store.ingest`. Spark's file sink
    commits each batch's events and quarantined lines atomically, and readers see only committed batches.
    """
    output = storage.resolve_output_folder(spark, output)
    path = tables.store_path(output, STORE)
    source_path = tables.table_path(data_dir, tables.EXTRACT_LINES)
    lines = tables.stream_table(
        spark, source_path, schema.EXTRACT_LINE, wait=bool(every)
    )
    writer = (
        extracts.parse_lines(lines)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", path)
    )
    run_stream(spark, writer, stream_folder(output, STORE), every)
    return (
        read_path(spark, path, schema.LOADED_LINE)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
