"""Tests for parsing and ingesting extract lines. The lines are synthetic, and most are deliberately corrupted."""

import gzip
import json
import random

import pytest

from sitetally.reports import volumes
from sitetally.reports.sql import BROWSER_SUM
from sitetally.sources import extracts, schema, tables
from sitetally.store import ingest, sql
from sitetally.streaming.ingest import export_ingest_stream
from tests.builders import (
    add_file,
    event,
    list_data_files,
    make_extract_lines,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

VALID_EVENT = {"event_date": "20241123", "event_timestamp": "17", "event_name": "click"}


def line(**overrides):
    return json.dumps(VALID_EVENT | overrides)


def parse(spark, *lines):
    lines_df = spark.createDataFrame(
        make_extract_lines("file", *lines), schema.EXTRACT_LINE
    )
    return extracts.parse_lines(lines_df).orderBy("line_no").collect()


def test_each_line_gets_first_matching_status(spark):
    expected_statuses = {
        "": "blank",
        " \t　": "blank",
        line()[:-1]: "malformed",
        line() + " tail": "malformed",
        line() + line(): "malformed",
        line() + "," + line(): "malformed",
        line() + ',{"seal":"0"}]': "malformed",
        f"[{line()}]": "malformed",
        line().replace('"', "'"): "malformed",
        line(flag=True).replace("true", "tru"): "malformed",
        "null": "malformed",
        "17": "malformed",
        '"text"': "malformed",
        "{}": "bad_timestamp",
        line(event_timestamp=1.5): "bad_timestamp",
        line(event_timestamp=True): "bad_timestamp",
        line(event_timestamp=2**63, event_date=None): "bad_timestamp",
        line(event_date="20230229"): "bad_date",
        line(event_date="20241123\n", event_name=""): "bad_date",
        line(event_name=None): "no_name",
        line(event_name=["click"]): "no_name",
        line(event_timestamp=-(2**63)): "ok",
        line(event_name=" ", seal="1", unknown={"a": []}): "ok",
        f"\t {line()} \r": "ok",
        line()[:-1] + ', "event_name": "[again]"}': "ok",
    }
    rows = parse(spark, *expected_statuses)
    assert (
        dict(zip(expected_statuses, (row.status for row in rows))) == expected_statuses
    )
    assert [row.line for row in rows] == [
        None if status == "ok" else text for text, status in expected_statuses.items()
    ]
    assert all((row.event_name is not None) == (row.status == "ok") for row in rows)


def test_malformed_status_matches_strict_json_parser_on_fuzzed_lines(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(2)
    valid_json = json.dumps(event("2024-11-23") | {"unknown": [1, {"a": None}]})
    lines = []
    for _ in range(6000):
        pos = rng.randrange(len(valid_json))
        lines.append(
            valid_json[:pos]
            + rng.choice(["", "", *'{}[]",:\\x0\t'])
            + valid_json[pos + rng.choice([0, 1, 1, 9, 60]) :]
        )
    rows = parse(spark, *lines)
    misclassified = [
        text
        for text, row in zip(lines, rows)
        if (row.status == "malformed") == is_json_object(text)
    ]
    assert not misclassified, f"{len(misclassified)} lines, such as {misclassified[0]}"


def test_nested_schema_mismatch_does_not_affect_other_fields(spark):
    def generate_mutations(value, replace):
        """Yield copies of a nested value, each with a different field or element replaced."""
        children = (
            value.items()
            if isinstance(value, dict)
            else enumerate(value) if isinstance(value, list) else ()
        )
        for key, child in children:
            for replacement in (replace(child), *generate_mutations(child, replace)):
                mutated = value.copy()
                mutated[key] = replacement
                yield mutated

    def parse_mutations(replace):
        return [
            row[:-1]
            for row in parse(
                spark,
                *map(json.dumps, generate_mutations(event("2024-11-23"), replace)),
            )
        ]

    rows_with_nulls = parse_mutations(lambda value: None)
    assert (
        parse_mutations(
            lambda value: {"a": [1]} if isinstance(value, list) else [{"a": 1}, 2]
        )
        == rows_with_nulls
    )
    assert (
        parse_mutations(
            lambda value: "text" if isinstance(value, (dict, list)) else {"a": {}}
        )
        == rows_with_nulls
    )


def test_invalid_values_become_null_without_rejecting_row(spark):
    params = [
        7,
        {"key": "a", "value": {"int_value": "x", "double_value": "1.5"}},
        {"key": [], "value": "b"},
    ]
    invalid_fields = {
        "user_id": {"a": 1},
        "is_active_user": 1,
        "geo": "here",
        "user_first_touch_timestamp": "1e3",
    }
    (row,) = parse(
        spark, line(user_pseudo_id='{"a":1}', event_params=params, **invalid_fields)
    )
    assert row.status == "ok" and row.user_pseudo_id == '{"a":1}'
    assert [row[name] for name in invalid_fields] == [None] * len(invalid_fields)
    assert row.event_params == [None, ("a", (None, None, 1.5)), (None, None)]


# Maps each unquoted or quoted JSON literal to its expected (string, integer, double, boolean) values.
PARAM_VALUE_CASES = {
    "12": (None, 12, 12.0, None),
    '"-12"': ("-12", -12, -12.0, None),
    "12.0": (None, None, 12.0, None),
    '"12.0"': ("12.0", None, 12.0, None),
    "1e3": (None, None, 1000.0, None),
    "1000000007.1700000000": (None, None, 1000000007.17, None),
    "9223372036854775808": (None, None, 2.0**63, None),
    "false": (None, None, None, False),
    '"true"': ("true", None, None, None),
    r'"_a\"\u00e9\\"': ('_a"é\\', None, None, None),
}


@pytest.mark.parametrize(
    "rest", ["", ', "event_params": []', ', "event_params": [7], "x": 1, "x": 2']
)
def test_leaf_fields_are_parsed_by_json_type(spark, rest):
    def make_lines_with_field(name):
        return [
            f'{line()[:-1]}, "{name}": {value}{rest}}}' for value in PARAM_VALUE_CASES
        ]

    field_names = ("user_pseudo_id", "event_timestamp", "is_active_user", "event_name")
    rows = iter(
        parse(
            spark,
            *(text for name in field_names for text in make_lines_with_field(name)),
        )
    )
    strings, integers, _, booleans = zip(*PARAM_VALUE_CASES.values())
    statuses_if_null = ("ok", "bad_timestamp", "ok", "no_name")
    for name, expected, status_if_null in zip(
        field_names, (strings, integers, booleans, strings), statuses_if_null
    ):
        actual = [(row[name], row.status) for _, row in zip(PARAM_VALUE_CASES, rows)]
        assert actual == [
            (value, status_if_null if value is None else "ok") for value in expected
        ]


@pytest.mark.parametrize("other", ["null", "7", r'"{\"key\": \"a\"}"'])
def test_param_parsing_tolerates_invalid_entries_and_duplicate_unknown_keys(
    spark, other
):
    def make_param_json(value):
        value_fields = ", ".join(
            f'"{value_type}_value": {value}'
            for value_type in ("string", "int", "double")
        )
        return f'{{"y": 1, "y": 2, "value": {{{value_fields}}}}}'

    lines = [
        f'{line()[:-1]}, "x": 1, "x": 2, "event_params": [{other}, {make_param_json(value)}]}}'
        for value in PARAM_VALUE_CASES
    ]
    assert [row.event_params for row in parse(spark, *lines)] == [
        [None, (None, expected[:3])] for expected in PARAM_VALUE_CASES.values()
    ]


@pytest.mark.parametrize(
    ("load", "store"),
    [(ingest.export_ingest, "ingested"), (export_ingest_stream, "streamed")],
)
def test_extract_round_trip_preserves_events_and_report_results(
    spark, messy, tmp_path, output, load, store
):
    events_df = tables.read_daily_events(spark, messy)
    data_dir = write_tables(
        tmp_path,
        export_lines=make_extract_lines(
            "all.json", *map(json.dumps, events_df.toArrow().to_pylist())
        ),
    )
    load(spark, data_dir, output)
    assert_same_rows(
        collect_rows(tables.read_daily_events(spark, f"{output}/{store}")),
        collect_rows(events_df),
    )
    assert_matches_sql(
        volumes.browser_sum(spark, f"{output}/{store}"), messy, BROWSER_SUM
    )


def test_ingest_is_idempotent_and_incremental(spark, tmp_path, output):
    first, second, third = make_extract_lines("a.json", line(), "cut off {", line())
    data_dir = write_tables(tmp_path, export_lines=[first, second])
    ingest.export_ingest(spark, data_dir, output)
    assert ingest.export_ingest(spark, data_dir, output).count() == 2
    add_file(data_dir, "export_lines", [third, *make_extract_lines("b.json", line())])
    assert_matches_sql(
        ingest.export_ingest(spark, data_dir, output), data_dir, sql.LOADED_LINES
    )


def test_line_numbers_are_preserved_in_split_and_compressed_files(spark, tmp_path):
    file_lines = {
        "large.json": [line(event_timestamp=i) if i % 7 else "" for i in range(1, 500)],
        "small.json.gz": ["{"],
    }
    (tmp_path / "large.json").write_text("\n".join(file_lines["large.json"]))
    (tmp_path / "small.json.gz").write_bytes(gzip.compress(b"{\r\n"))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    rows = extracts.read_files(small_split_session, str(tmp_path)).collect()
    expected = [
        (name, line_no, text)
        for name in file_lines
        for line_no, text in enumerate(file_lines[name], 1)
    ]
    assert_same_rows(
        [(row.file_name.rpartition("/")[2], row.line_no, row.line) for row in rows],
        expected,
    )


def test_extract_files_are_ingested_once_without_leftover_staging_files(
    spark, tmp_path, output
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    for name, expected_count in (("a.json", 2), ("b.json", 4)):
        (tmp_path / name).write_text(f"{line()}\ncut off {{\n")
        assert (
            ingest.export_ingest(
                spark, str(tmp_path), output, files=f"{tmp_path}/*.json"
            ).count()
            == expected_count
        )
    assert tables.read_daily_events(spark, f"{output}/ingested").count() == 2
    assert list_data_files(checkpoint_dir) == files_before
