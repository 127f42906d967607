"""Tests for report logic against hand-computed results, and for overwriting report tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitetally.functions import clock
from sitetally.plans.arguments import RefusedRequest
from sitetally.plans.catalog import run_report
from sitetally.reports import periods, ranges, realtime, volumes
from sitetally.sinks.tables import read_table, replace_table
from tests.builders import event, param, write_tables
from tests.comparing import assert_same_rows, collect_rows

JANUARY = ("20250101", "20250131")


@pytest.fixture
def report(spark, tmp_path_factory):
    def run(name, events, args=JANUARY, **options):
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), events_daily=events, events_intraday=events
        )
        return collect_rows(run_report(spark, data_dir, name, args, **options))

    return run


def test_session_spanning_midnight_is_measured_per_day(report):
    events = [
        event(time)
        for time in (
            "2025-01-01 23:50",
            "2025-01-01 23:55",
            "2025-01-02 00:00",
            "2025-01-02 00:10",
        )
    ]
    assert sorted(report("browser", events, (*JANUARY, "%F"))) == [
        ("Chrome", "202501010000", "202501012359", 1, 300.0),
        ("Chrome", "202501020000", "202501022359", 1, 600.0),
    ]
    assert report("browser_SET", events) == [
        ("Chrome", "202501010000", "202501022359", 1, 1200.0)
    ]


def test_periods_finer_than_label_granularity_keep_separate_rows(report):
    events = [
        event("2025-01-01 10:00"),
        event("2025-01-01 11:00"),
        event("2025-01-01 11:01"),
    ]
    assert sorted(row[-1] for row in report("browser", events, (*JANUARY, "%F%H"))) == [
        0.0,
        60.0,
    ]


def test_sessionless_events_add_to_duration_but_not_session_count(report):
    sessionless = [
        event("2025-01-01 10:00", session=None),
        event("2025-01-01 10:10", user=None),
    ]
    assert report("visitor_SET", sessionless) == [
        ("202501011000", "202501011059", 1, None)
    ]
    assert (
        report(
            "visitor_SET",
            [*sessionless, event("2025-01-01 10:00"), event("2025-01-01 10:01")],
        )[0][-1]
        == 660.0
    )


def test_null_dimensions_are_kept_only_in_volume_reports(report):
    events = [
        event("2025-01-01 10:00", browser=None),
        event("2025-01-01 10:00", browser=""),
    ]
    assert [row[0] for row in report("browser_SET", events)] == [""]
    assert {row[0] for row in report("browser_SUM", events)} == {None, ""}


def test_engaged_session_is_attributed_only_to_first_engaged_event(report):
    events = [
        event("2025-01-01 10:00", engaged=True),
        event("2025-01-02 10:00", engaged=True, browser="Brave"),
    ]
    assert {row[0]: row[-1] for row in report("browser_SUM", events)} == {
        "Chrome": 1,
        "Brave": 0,
    }


@pytest.mark.parametrize("name", ["browser_SUM", "visit_count"])
def test_opening_session_counts_as_engaged_unless_disabled(report, name):
    events = [event("2025-01-01 10:00"), event("2025-01-01 11:00", user="v")]
    assert [row[-1] for row in report(name, events, (*JANUARY, "%F"))] == [1]
    assert [
        row[-1] for row in report(name, events, (*JANUARY, "%F"), opening_session=False)
    ] == [0]


@pytest.mark.parametrize("name", ["browser_SUM", "visit_count"])
def test_immediately_engaged_opening_session_is_not_double_counted(report, name):
    events = [event("2025-01-01 10:00"), event("2025-01-01 10:00", engaged=True)]
    assert [row[-1] for row in report(name, events, (*JANUARY, "%F"))] == [1]


def test_weekday_mean_includes_partial_days_unless_disabled(report):
    full_day_events = [event("2025-01-01 00:10"), event("2025-01-01 23:10", user="v")]
    events = [*full_day_events, event("2025-01-08 10:00")]
    assert report("dayOfWeek_SET", events) == [
        ("수", "202501010000", "202501082359", 1.5, 0.0)
    ]
    assert report("dayOfWeek_SET", events, whole_days_only=True) == [
        ("수", "202501010000", "202501012359", 2.0, 0.0)
    ]


def test_visit_counts_of_ten_or_more_share_one_bucket(report):
    rows = report(
        "visit_count",
        [event(f"2025-01-{day:02} 10:00") for day in range(1, 12)],
        (*JANUARY, "%m"),
    )
    assert [(row[0], row[3]) for row in rows] == [
        *((str(count), 1) for count in range(1, 10)),
        ("10_over", 2),
    ]


def test_timestamp_in_two_shards_is_assigned_to_later_visit_day(report):
    events = [
        event("2025-01-01 10:00"),
        event("2025-01-01 10:00", event_date="20250103"),
    ]
    assert report("visit_count", events, (*JANUARY, "%F")) == [
        ("2", "202501010000", "202501012359", 1, 2, 0, 1)
    ]


def test_user_with_two_sessions_in_interval_counts_twice(report):
    events = [
        event("2025-02-03 10:00"),
        event("2025-02-03 10:05", session=2),
        event("2025-02-03 10:30"),
    ]
    rows = report("REAL_visitor", events, (30,), day="20250203")
    assert rows == [("202502031000", "202502031030", "New", 2, 2, 2, 0.0)]


def test_realtime_reports_default_to_current_local_date(report, monkeypatch):
    monkeypatch.setattr(clock, "today", lambda: "20250102")
    events = [
        event(f"2025-01-0{day} {hour}:00") for day in (1, 2, 3) for hour in (10, 11)
    ]
    assert report("REAL_dashboard", events, ()) == [
        ("202501021000", "202501021059", 1, 1, 0)
    ]


def test_strict_mode_rejects_duplicate_param_keys(report):
    assert report("visitor_SET", [event("2025-01-01 10:00")], strict=True)
    duplicate_key_event = event(
        "2025-01-01 10:00",
        event_params=[param("ga_session_id", 1), param("ga_session_id", 2)],
    )
    with pytest.raises(
        PySparkException, match="repeated parameter key in shard 20250101"
    ):
        report("visitor_SET", [duplicate_key_event], strict=True)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (ranges.page_set, lambda row: -row.AU),
        (periods.visit_count, lambda row: (row.fromTIME, row.visit_count)),
        (realtime.real_dashboard, lambda row: -int(row.fromTIME)),
        (realtime.real_session, lambda row: -int(row.fromTIME)),
        (realtime.real_device, lambda row: (-int(row.fromTIME), -row.AU)),
        (realtime.real_region, lambda row: (-int(row.fromTIME), -row.AU)),
        (realtime.real_visitor, lambda row: (-int(row.fromTIME), row.newVSreturn)),
    ],
)
def test_report_rows_are_sorted(spark, sample, job, key):
    sort_keys = [key(row) for row in job(spark, sample).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_rerun_overwrites_entire_table(spark, sample, output):
    initial_rows = collect_rows(volumes.browser_sum(spark, sample, output=output))
    assert_same_rows(
        collect_rows(volumes.browser_sum(spark, sample, output=output)), initial_rows
    )
    volumes.browser_sum(spark, sample, "20250110", "20250110", output)
    assert 0 < read_table(spark, output, "browser_SUM").count() < len(initial_rows)
    volumes.browser_sum(spark, sample, "20200101", "20200101", output)
    assert read_table(spark, output, "browser_SUM").count() == 0


def test_failed_overwrite_preserves_existing_table(spark, output):
    replace_table(spark.range(3), output, "numbers")
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken").isNull()),
            output,
            "numbers",
        )
    assert read_table(spark, output, "numbers").count() == 3


@pytest.mark.parametrize(
    ("name", "values", "status"),
    [
        ("browser_SET", ("2025-01-01", "20250131"), "bad_date"),
        ("browser_SUM", ("20250101", "20250230"), "bad_date"),
        ("browser_SUM", ("20250131", "20250101"), "empty_range"),
        ("browser", JANUARY, "missing_argument"),
        ("browser", (*JANUARY, "%d"), "bad_code"),
        ("REAL_device", (0,), "bad_minutes"),
        ("REAL_device", (1.5,), "bad_minutes"),
        ("Browser", JANUARY, "unknown_report"),
    ],
)
def test_invalid_arguments_are_rejected_before_any_io(
    spark, tmp_path, name, values, status
):
    with pytest.raises(RefusedRequest) as exc_info:
        run_report(
            spark, str(tmp_path / "data"), name, values, str(tmp_path / "output")
        )
    assert exc_info.value.status == status
    assert not list(tmp_path.iterdir())
