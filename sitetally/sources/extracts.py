"""Parse newline-delimited JSON extracts into typed events, with a rejection reason for each invalid line.

Extracts quote most integers, which Spark's JSON reader rejects. Each line is therefore parsed into the declared
structure with string leaves, and each leaf is then cast based on its JSON type: strings must be quoted, integers and
doubles may be quoted or unquoted, and booleans must be an unquoted true or false. An invalid value becomes null
without affecting the event's other fields. For duplicate keys, the last value is used.

To preserve the JSON type, every string is prefixed before parsing; a leaf without the prefix was not a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sitetally import storage
from sitetally.functions.clock import is_shard_date
from sitetally.sources.schema import EVENT

STATUS_OK = "ok"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PREFIX = "_"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from plain or compressed extract files, with ``file_name`` and a 1-based ``line_no``.

    Spark splits large files into blocks. Lines are numbered within each block and offset by the line counts
    of the preceding blocks, so no file has to go through a single task. The lines are staged because a second
    scan could split the files differently.
    """
    lines_df = storage.stage(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    preceding_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first"))
        .select(
            "file_name", "block", (preceding_count + 1 - F.col("first")).alias("shift")
        )
    )
    joined_df = lines_df.join(storage.stage(offsets_df), ["file_name", "block"])
    return joined_df.select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def _with_string_leaves(dtype: DataType) -> DataType:
    """Convert leaf types to strings and prefix the field names, since JSON keys are prefixed like any string."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(
                    _STRING_PREFIX + field.name, _with_string_leaves(field.dataType)
                )
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_string_leaves(dtype.elementType))
    return StringType()


def _cast_to_type(raw: Column, dtype: DataType) -> Column:
    """Recursively cast a parsed value to its declared type."""
    if isinstance(dtype, StructType):
        fields = [
            _cast_to_type(raw[_STRING_PREFIX + field.name], field.dataType).alias(
                field.name
            )
            for field in dtype
        ]
        return F.when(raw.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(raw, lambda item: _cast_to_type(item, dtype.elementType))
    if isinstance(dtype, BooleanType):
        return F.when(raw.isin("true", "false"), raw == "true")
    string_value = F.when(
        raw.startswith(_STRING_PREFIX), F.substr(raw, F.lit(len(_STRING_PREFIX) + 1))
    )
    if isinstance(dtype, StringType):
        return string_value
    number = F.coalesce(string_value, raw)
    return (
        F.when(number.rlike(r"\A-?[0-9]+\z"), number)
        if isinstance(dtype, LongType)
        else number
    ).try_cast(dtype)


def _check_syntax(lines_df: DataFrame) -> DataFrame:
    """Add ``is_object``, which indicates whether the line is exactly one well-formed JSON object.

    Spark's parser ignores content after the first value and tolerates errors inside requested fields. The line
    is therefore parsed as the first of two array elements, with no event fields requested. The second element
    is a sentinel containing the line's hash, which is reached only if the line has no trailing content.
    """
    sentinel = F.xxhash64("line").cast("string")
    pair = F.col("pair")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    is_object = (
        (F.array_size(pair) == 2)
        & F.get(pair, 0).isNotNull()
        & (F.get(pair, 1)["seal"] == sentinel)
    )
    parsed_df = lines_df.withColumn(
        "pair", F.from_json(wrapped_json, "array<struct<seal: string>>", _STRICT_JSON)
    )
    return parsed_df.withColumn("is_object", is_object)


def _parse(lines_df: DataFrame) -> DataFrame:
    """Add ``raw`` with the line's fields as strings, or null if the line is not exactly one JSON object.

    ``from_json`` drops an entire array if one element is invalid, so the few lines that end up with null
    parameters have them reparsed element by element.
    """
    raw_schema = _with_string_leaves(EVENT)
    params_field = f"{_STRING_PREFIX}event_params"
    raw = F.col("raw")
    entries = F.from_json("marked", f"{params_field} array<string>")[params_field]
    entry_schema = raw_schema[params_field].dataType.elementType
    fallback = F.transform(
        entries,
        lambda entry: F.when(entry.startswith("{"), F.from_json(entry, entry_schema)),
    )
    return (
        _check_syntax(lines_df)
        .withColumn(
            "marked",
            F.when(
                F.col("is_object"),
                F.regexp_replace("line", _JSON_STRING, f'"{_STRING_PREFIX}$1"'),
            ),
        )
        .withColumn("raw", F.from_json("marked", raw_schema))
        .withColumn(
            "raw", raw.withField(params_field, F.coalesce(raw[params_field], fallback))
        )
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse batch or streaming extract lines into one row each, with ``file_name``, ``line_no`` and ``status``.

    The status is the first match among blank, malformed, bad_timestamp, bad_date and no_name, and otherwise
    ok. Valid rows populate the event columns; rejected rows keep the original ``line`` instead.
    """
    raw = F.col("raw")
    typed_cols = {
        field.name: _cast_to_type(raw[_STRING_PREFIX + field.name], field.dataType)
        for field in EVENT
    }
    status = (
        F.when(F.col("line").rlike(r"(?U)\A\s*\z"), "blank")
        .when(raw.isNull(), "malformed")
        .when(F.isnull("event_timestamp"), "bad_timestamp")
        .when(~is_shard_date(F.col("event_date")), "bad_date")
        .when(F.coalesce("event_name", F.lit("")) == "", "no_name")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    event_cols = [F.when(is_valid, F.col(name)).alias(name) for name in typed_cols]
    return (
        _parse(lines_df)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            "status",
            *event_cols,
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )
