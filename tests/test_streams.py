"""Tests for streaming jobs with out-of-order input, restarts between batches and batch replay."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sitetally.functions import clock
from sitetally.reports.sql import REAL_DASHBOARD
from sitetally.sinks.tables import table_location, read_table, replace_table
from sitetally.sources import tables
from sitetally.streaming import intervals, panels, runner, sessions, sql
from tests.builders import add_file, event, list_data_files, write_tables
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("on_the_live_day")


def remove_checkpoint_commit(output, batch_id):
    """Delete a batch's commit file to simulate a crash after the batch is written but before it is committed."""
    (commits_dir,) = Path(output).glob("_streams/*/checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_dashboard_emits_closed_hours_and_applies_late_events(spark, tmp_path, output):
    def process_batch(*events):
        add_file(tmp_path, "events_intraday", events)
        return collect_rows(
            panels.real_dashboard_stream(spark, str(tmp_path), output=output)
        )

    assert process_batch(event("2025-02-03 10:00")) == []
    assert process_batch(event("2025-02-02 23:00")) == []
    assert process_batch(event("2025-02-03 22:00")) == [
        ("202502031000", "202502031059", 1, 1, 0)
    ]
    late_events = [
        event("2025-02-03 10:30"),
        event("2025-02-03 10:40", user="v", name="session_start"),
    ]
    assert process_batch(*late_events) == [("202502031000", "202502031059", 2, 2, 1)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_session_is_reattributed_to_earliest_engaged_event(spark, tmp_path, output):
    for hour, category in (("12", "mobile"), ("09", "tablet")):
        add_file(
            tmp_path,
            "events_intraday",
            [event(f"2025-02-03 {hour}:00", engaged=True, category=category)],
        )
        rows = collect_rows(
            sessions.engaged_sessions_stream(spark, str(tmp_path), output)
        )
        assert rows == [(f"20250203{hour}00", f"20250203{hour}59", category, 1)]


def test_sessions_from_earlier_hours_are_not_rewritten(spark, tmp_path, output):
    add_file(
        tmp_path, "events_intraday", [event("2025-02-03 01:00", session=1738512000)]
    )
    sessions.live_sessions_stream(spark, str(tmp_path), output)
    table_path = table_location(output, sessions.SESSIONS_TABLE)
    files_before = list_data_files(table_path)
    add_file(
        tmp_path, "events_intraday", [event("2025-02-03 09:00", session=1738540800)]
    )
    assert sessions.live_sessions_stream(spark, str(tmp_path), output).count() == 2
    assert files_before < list_data_files(table_path)


@pytest.mark.parametrize(
    "job", [sessions.live_sessions_stream, panels.real_device_stream]
)
def test_superseded_files_are_cleaned_up(spark, tmp_path, output, job):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    file_counts = []
    for batch in range(3):
        add_file(tmp_path, "events_intraday", [event(f"2025-02-03 10:0{batch}")])
        job(spark, str(tmp_path), output=output)
        file_counts.append(
            len(list_data_files(output)) + len(list_data_files(checkpoint_dir))
        )
    assert file_counts[2] == file_counts[1]


def test_late_events_are_appended_to_log_as_corrections(spark, tmp_path, output):
    def process_batch(*events):
        add_file(tmp_path, "events_intraday", events)
        return sorted(
            collect_rows(
                intervals.closed_intervals_stream(spark, str(tmp_path), 120, 10, output)
            )
        )

    evening_key = ("202502032200", "202502040000", "desktop")
    night_key = ("202502040000", "202502040200", "desktop")
    future_event = event("2025-02-06 12:00", event_date="20250203")
    assert (
        process_batch(
            event("2025-02-03 22:00"), event("2025-02-04 00:09"), future_event
        )
        == []
    )
    closing_events = (
        event("2025-02-03 23:00"),
        event("2025-02-03 23:59", "v"),
        event("2025-02-04 00:10"),
    )
    assert process_batch(*closing_events) == [(*evening_key, 2, 3)]
    late_events = (
        event("2025-02-03 22:30", "late"),
        event("2025-02-03 22:31"),
        event("2025-02-04 03:00"),
    )
    assert process_batch(*late_events) == [(*evening_key, 3, 5), (*night_key, 1, 2)]
    log_rows = sorted(collect_rows(read_table(spark, output, "closed_intervals_120")))
    assert log_rows == [
        (*evening_key, 1, 2, True, 2),
        (*evening_key, 2, 3, False, 1),
        (*night_key, 1, 2, False, 2),
    ]


def test_stream_started_on_empty_source_discovers_first_partition(
    spark, tmp_path, output, monkeypatch
):
    source_dir = tmp_path / "events_intraday.parquet"
    published = threading.Event()
    source_dir.mkdir()
    unpartitioned_dir = write_tables(
        tmp_path / "plain",
        events_intraday=[event("2025-02-03 10:00"), event("2025-02-03 11:00")],
    )
    monkeypatch.setattr(panels, "copy_reports", lambda *args: published.set())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            panels.real_dashboard_stream,
            spark,
            str(tmp_path),
            "20250203",
            output,
            "1 second",
        )
        time.sleep(3)
        tables.read_intraday_events(spark, unpartitioned_dir).write.mode(
            "append"
        ).partitionBy("event_date").parquet(str(source_dir))
        published.wait(90)
        for query in spark.streams.active:
            query.stop()
    assert collect_rows(future.result()) == [("202502031000", "202502031059", 1, 1, 0)]


def test_panel_stream_drains_previous_day_before_rollover(
    spark, tmp_path, output, monkeypatch
):
    add_file(
        tmp_path,
        "events_intraday",
        [event(f"2025-02-0{day} {hour}:00") for day in (3, 4) for hour in (10, 11)],
    )
    seconds_left = {"20250203": 10, "20250204": 600}
    active_users_by_hour = {}
    next_day_published = threading.Event()
    monkeypatch.setattr(clock, "today", lambda: min(seconds_left))
    monkeypatch.setattr(clock, "seconds_left", seconds_left.pop)
    monkeypatch.setattr(runner, "GRACE_SECONDS", 0)
    original_run_stream = runner.run_stream

    def run_stream_then_add_late_file(*args):
        if still_running := original_run_stream(*args):
            add_file(
                tmp_path,
                "events_intraday",
                [event("2025-02-03 10:30", "just before midnight")],
            )
        return still_running

    def replace_table_spy(df, output_dir, table_name):
        active_users_by_hour.update(
            (row.fromTIME, row.AU)
            for row in replace_table(df, output_dir, table_name).collect()
        )
        if "202502041000" in active_users_by_hour:
            next_day_published.set()

    monkeypatch.setattr(runner, "run_stream", run_stream_then_add_late_file)
    monkeypatch.setattr(panels, "replace_table", replace_table_spy)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            panels.real_dashboard_stream, spark, str(tmp_path), None, output, "1 second"
        )
        next_day_published.wait(120)
        for query in spark.streams.active:
            query.stop()
    assert collect_rows(future.result()) == [("202502041000", "202502041059", 1, 1, 0)]
    assert active_users_by_hour == {"202502031000": 2, "202502041000": 1}
