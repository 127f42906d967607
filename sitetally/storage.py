"""Shared staging directory for truncating lineage, plus file system helpers.

Data that must survive executor loss is stored under ``spark.checkpoint.dir``. Paths go through the
Hadoop FileSystem API, so any URI scheme that Spark can read is supported.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_default_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sitetally-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/sitetally/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new path under the shared directory."""
    return str(output).rstrip("/") if output else new_folder_path(spark, "output")


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a temporary directory for intermediate tables and delete it on exit.

    With ``keep_on_error``, the directory is retained after a failure so a later run can resume from it.
    """
    folder = new_folder_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except BaseException:
        if not keep_on_error:
            fs.delete(hadoop_path, True)
        raise
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Set a default staging directory that is deleted on exit. Results must be published within the block."""
    with scratch_folder(spark, "stages") as scratch:
        token = _default_scratch_folder.set(scratch)
        try:
            yield
        finally:
            _default_scratch_folder.reset(token)


def stage(
    rows: DataFrame, scratch: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage in a way that survives executor loss.

    The data is written as Parquet, so Spark knows its size and broadcasts it in a join only when it is below
    the broadcast threshold. Without a ``scratch`` directory, and outside :func:`temporary_stages`, the files
    remain in the shared directory. They are read back in the original session unless ``reader`` is given.
    """
    spark = reader or rows.sparkSession
    scratch = scratch or _default_scratch_folder.get()
    path = (
        f"{scratch}/{uuid.uuid4().hex}" if scratch else new_folder_path(spark, "staged")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Caching is eager, so plans can rely on its partitioning."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    fs_path_pairs = (_get_fs_and_path(spark, path) for path in (one, other))
    first, second = (fs.makeQualified(hadoop_path) for fs, hadoop_path in fs_path_pairs)
    return first.equals(second)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's immediate children, or an empty set if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in fs.listStatus(hadoop_path)}


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, to be read back with :func:`read_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
