"""Full and partition-level overwrites of Parquet tables.

Both use Spark's dynamic partition overwrite, which stages new files and commits them only when the
job succeeds, so a failed job leaves the previous data readable. A fully overwritten table is stored
as the single partition ``<output>/table=<name>``, which any Parquet reader can open.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitetally import storage
from sitetally.plans.concurrency import side_by_side

# Concurrent shard writers per task, unless set on the session. At this limit, Spark sorts the remaining rows.
OPEN_SHARDS = 100
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_shard_writes: Counter[object] = Counter()
_shard_writes_lock = threading.Lock()


def table_location(output: str, name: str) -> str:
    return f"{output}/table={name}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path in schema column order, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def has_table(spark: SparkSession, output: str, name: str) -> bool:
    return storage.exists(spark, table_location(output, name))


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a table written by :func:`replace_table`."""
    return spark.read.parquet(table_location(output, name))


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others untouched."""
    with (
        _concurrent_shard_writers(rows.sparkSession)
        if "event_date" in columns
        else nullcontext()
    ):
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*columns).parquet(path)


@contextmanager
def _concurrent_shard_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one writer open per shard, to avoid sorting and spilling its uncompressed rows.

    The setting is session-scoped and must not change during a write. Overlapping writes are therefore
    reference-counted, and the last to finish unsets it.
    """
    jvm_session = spark._jsparkSession
    with _shard_writes_lock:
        if (
            owns_setting := jvm_session in _shard_writes
            or spark.conf.get(MAX_WRITERS_SETTING, None) is None
        ):
            spark.conf.set(MAX_WRITERS_SETTING, OPEN_SHARDS)
            _shard_writes[jvm_session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _shard_writes_lock:
                _shard_writes[jvm_session] -= 1
                if not _shard_writes[jvm_session]:
                    del _shard_writes[jvm_session]
                    spark.conf.unset(MAX_WRITERS_SETTING)


def split_by_shard_range(rows: DataFrame, shards: Iterable[str]) -> DataFrame:
    """Split the scan into ranges of ``shards`` small enough for each task to write without sorting.

    ``rows`` should be file-backed: each range is scanned separately, relying on partition and row group pruning.
    """
    # Spark starts sorting when it opens the last allowed writer, and the null partition needs one more.
    range_size = max(OPEN_SHARDS - 2, 1)
    shard_col = F.col("event_date")
    bounds = sorted(set(shards))[range_size::range_size]
    if not bounds:
        return rows
    inner_filters = [
        (shard_col >= low) & (shard_col < high) for low, high in pairwise(bounds)
    ]
    range_filters = [
        shard_col.isNull() | (shard_col < bounds[0]),
        *inner_filters,
        shard_col >= bounds[-1],
    ]
    return reduce(DataFrame.union, map(rows.where, range_filters))


def truncate_partition(spark: SparkSession, path: str, schema: StructType) -> None:
    """Remove all rows from a partition, which :func:`replace_partitions` cannot do."""
    create_empty_df(spark, schema).write.mode("overwrite").parquet(path)


def replace_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite an entire table and return a DataFrame over the written data."""
    spark = rows.sparkSession
    path = table_location(output, name)
    previous_files = storage.list_names(spark, path)
    replace_partitions(rows.withColumn("table", F.lit(name)), output, "table")
    if storage.list_names(spark, path) == previous_files:
        truncate_partition(spark, path, rows.schema)
    return spark.read.schema(rows.schema).parquet(path)


def replace_tables(
    tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Overwrite several small tables, rolling back the completed writes if any write fails."""
    spark = next(iter(tables.values())).sparkSession
    published = {}
    with storage.scratch_folder(spark, "previous") as scratch:

        def back_up_table(name: str) -> DataFrame:
            if not has_table(spark, output, name):
                return create_empty_df(spark, tables[name].schema)
            return storage.stage(read_table(spark, output, name), scratch)

        def publish_table(name: str) -> None:
            published[name] = replace_table(tables[name], output, name)

        backups = side_by_side(spark, back_up_table, tables)
        try:
            side_by_side(spark, publish_table, tables)
        except BaseException:
            side_by_side(
                spark,
                lambda name: replace_table(backups[name], output, name),
                published,
            )
            raise
    return {name: published[name] for name in tables}


def list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each partition value of ``column``, as a string, to its directory."""
    names = (
        name
        for name in storage.list_names(spark, path)
        if name.startswith(f"{column}=")
    )
    return {
        unquote(name.removeprefix(f"{column}=")): f"{path}/{name}" for name in names
    }


def replace_values(
    rows: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Run :func:`replace_partitions`, then truncate the partitions in ``values`` that received no rows."""
    spark = rows.sparkSession
    partition_dirs = list_partitions(rows.sparkSession, path, column)
    target_dirs = [
        partition_dirs[str(value)] for value in values if str(value) in partition_dirs
    ]
    previous_files = {
        folder: storage.list_names(spark, folder) for folder in target_dirs
    }
    replace_partitions(rows, path, column)
    for folder in target_dirs:
        if storage.list_names(spark, folder) == previous_files[folder]:
            truncate_partition(spark, folder, rows.drop(column).schema)


def replace_store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite all shards at ``path`` and return a DataFrame over the written data.

    No shuffle is needed: rows read from a sharded store are already clustered by shard.
    """
    replace_values(
        rows, path, "event_date", list_partitions(rows.sparkSession, path, "event_date")
    )
    return read_path(rows.sparkSession, path, rows.schema)


def replace_shards(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite a table partitioned by shard and return a DataFrame over the written data."""
    return replace_store(rows, table_location(output, name))
