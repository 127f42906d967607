"""Corpus table readers, the document key, and staging helpers for operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.sources.tables import table_path

DOC_KEY = ["order", "mark"]

_NULLS_LAST_ORDER = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select :data:`DOC_KEY` followed by the given columns.

    The key is never null and sorts by ``doc_id`` with nulls last. Rows share a key only if both id and text
    match, so documents with null or duplicate ids remain distinct.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULLS_LAST_ORDER))
    return docs.select(
        sort_key.alias("order"), F.xxhash64("doc_id", "text").alias("mark"), *columns
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by document key, nesting all input columns in a ``row`` struct to avoid column name collisions."""
    return select_with_key(docs, F.struct("*").alias("row")).dropDuplicates(DOC_KEY)


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the ``text`` field of a row struct, and update ``n_chars`` if it is in ``columns``."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", F.length(text).cast("long"))
        if "n_chars" in columns
        else row
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory for an operator that materializes each step as a table.

    Eager shuffle file cleanup is enabled within the context, since a finished step's files are never read again.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with storage.scratch_folder(spark, purpose) as scratch_dir:
            yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def stage_and_count(
    df: DataFrame, condition: Column, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Stage the DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    staged_df = storage.stage(
        df.observe(observation, F.count_if(condition).alias("rows")), scratch_dir
    )
    return staged_df, observation.get["rows"]


def stage_bucketed(df: DataFrame, column: str, scratch_dir: str) -> DataFrame:
    """Stage the DataFrame bucketed by ``column``, so that grouping or joining on it avoids a shuffle.

    Spark keeps bucketing metadata only in the catalog, so the table is registered there just until it is loaded.
    """
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(num_buckets, column).saveAsTable(
        table_name, "parquet", path=f"{scratch_dir}/{table_name}"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
