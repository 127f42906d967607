"""The export's nested schema. Readers specify it explicitly instead of using schema inference."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_TEXT = StringType()

PARAMETER = _struct(
    key=_TEXT,
    value=_struct(string_value=_TEXT, int_value=LongType(), double_value=DoubleType()),
)

EVENT = _struct(
    event_date=_TEXT,
    event_timestamp=LongType(),
    event_name=_TEXT,
    event_params=ArrayType(PARAMETER),
    user_id=_TEXT,
    user_pseudo_id=_TEXT,
    user_first_touch_timestamp=LongType(),
    is_active_user=BooleanType(),
    device=_struct(
        category=_TEXT,
        operating_system=_TEXT,
        language=_TEXT,
        web_info=_struct(browser=_TEXT, browser_version=_TEXT),
    ),
    geo=_struct(country=_TEXT, region=_TEXT, city=_TEXT),
    traffic_source=_struct(name=_TEXT, medium=_TEXT, source=_TEXT),
)

DELIVERED_EVENT = StructType(
    [*EVENT.fields, StructField("export_time", TimestampType())]
)

EXTRACT_LINE = _struct(file_name=_TEXT, line_no=LongType(), line=_TEXT)

LOADED_LINE = StructType(
    [*EXTRACT_LINE.fields, StructField("status", _TEXT), *EVENT.fields]
)

REPORT_REQUEST = _struct(
    request_id=LongType(),
    requested_at=TimestampType(),
    report=_TEXT,
    args=ArrayType(_TEXT),
)


class SchemaMismatch(ValueError):
    """Raised when a declared field is missing from a table or has the wrong type."""


def find_schema_mismatches(
    actual: DataType, expected: DataType, path: str = ""
) -> Iterator[str]:
    """Yield a message for each missing field or type mismatch. Extra fields and field order are ignored."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected.fields:
            field_path = f"{path}.{field.name}".lstrip(".")
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
