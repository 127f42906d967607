"""Load raw JSON extract files into the event store, quarantining invalid lines.

Valid events go to ``status=ok/event_date=...`` and all other lines, verbatim, to the partition for their
status. A single write commits both, so every line is parsed once and ends up in exactly one partition.
Reports read the store's events when ``<output>/ingested`` is their data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import fields, params
from sitetally.sinks.tables import read_path
from sitetally.sources import extracts, schema, tables

STORE = "ingested"
PARTITION_COLUMNS = ("status", "event_date")


def load_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append lines that are not yet in the store and return all stored lines.

    Lines are keyed by file name and line number, so the load is idempotent: a rerun adds nothing,
    and a retry after a partial load adds only the missing lines.
    """
    spark = lines.sparkSession
    if storage.exists(spark, path):
        files = lines.select("file_name").distinct()
        loaded = read_path(spark, path, schema.LOADED_LINE).join(
            files, "file_name", "left_semi"
        )
        # Stage the keys so Spark knows their size. They are usually small enough to broadcast, avoiding a shuffle.
        loaded_keys = storage.stage(loaded.select("file_name", "line_no"))
        lines = lines.join(loaded_keys, loaded_keys.columns, "left_anti")
    extracts.parse_lines(lines).write.mode("append").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(path)
    return read_path(spark, path, schema.LOADED_LINE)


def export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the extract lines and return each stored line's status and, if valid, its main event fields.

    If ``files`` (a folder or glob pattern) is given, read those JSON files instead of the extract lines table.
    """
    path = tables.store_path(storage.resolve_output_folder(spark, output), STORE)
    with storage.temporary_stages(spark):
        stored = load_lines(
            (
                extracts.read_files(spark, files)
                if files
                else tables.read_extract_lines(spark, data_dir)
            ),
            path,
        )
    return stored.select(
        "file_name",
        "line_no",
        "status",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        fields.dimension("browser"),
        F.when(
            F.col("status") == extracts.STATUS_OK,
            F.coalesce(F.array_size(params.KEYS), F.lit(0)),
        ).alias("param_count"),
        fields.raw_session_id().alias("ga_session_id"),
    )
