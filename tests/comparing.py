"""Run DuckDB queries against a data folder and compare results, ignoring row order."""

import datetime as dt
import math
from pathlib import Path

import duckdb

from tests.builders import SCHEMAS


def run_sql(data_dir, statement, **parameters):
    """Run a statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.sql(statement, params=parameters or None)
        return result.columns, result.fetchall()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, dt.datetime) and value.tzinfo
        return (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return [
        tuple(map(normalize_timestamp, row.values()))
        for row in df.toArrow().to_pylist()
    ]


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual_rows, expected_rows):
    for actual, expected in zip(_sort_rows(actual_rows), _sort_rows(expected_rows)):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"{actual} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df, data_dir, statement, **parameters):
    columns, expected_rows = run_sql(data_dir, statement, **parameters)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_rows(df), expected_rows)
