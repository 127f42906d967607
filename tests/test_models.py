"""Tests for model quality on held-out data and for leakage of future data into predictions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitetally.functions import clock, fields
from sitetally.models import automation, forecast, returns, sql
from sitetally.sources import tables
from sitetally.sources.schema import EVENT
from tests.builders import event, to_micros, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

MONITOR_USER_ID = "1000000007.1700000000"


def write_filtered_data_dir(spark, data_dir, condition, target_dir):
    """Write the daily events matching ``condition`` to ``target_dir`` and return its path."""
    tables.read_daily_events(spark, data_dir).filter(condition).write.parquet(
        tables.table_path(target_dir, tables.DAILY)
    )
    return str(target_dir)


@pytest.fixture(scope="module")
def week_ahead(spark, large_sample):
    return sorted(forecast.hourly_sessions_forecast(spark, large_sample).collect())


def test_forecast_outperforms_mean_baseline(large_sample, week_ahead):
    hourly_counts = dict(run_sql(large_sample, sql.HOURLY_SESSIONS)[1])
    hourly_mean = sum(
        count
        for hour, count in hourly_counts.items()
        if "20241201" <= hour < "20250125"
    ) / (55 * 24)
    absolute_error = sum(abs(row.forecast - row.SESSIONS) for row in week_ahead)
    assert absolute_error <= 0.6 * sum(
        abs(hourly_mean - row.SESSIONS) for row in week_ahead
    )


def test_forecast_has_no_leakage_from_holdout_week(
    spark, large_sample, week_ahead, tmp_path
):
    history_dir = write_filtered_data_dir(
        spark,
        large_sample,
        F.col("event_timestamp") < to_micros("2025-01-25"),
        tmp_path,
    )
    predictions = sorted(
        forecast.hourly_sessions_forecast(spark, history_dir).collect()
    )
    assert [row.forecast for row in predictions] == pytest.approx(
        [row.forecast for row in week_ahead], rel=1e-9
    )


@pytest.mark.parametrize("tables_name", ["sample", "messy", "empty"])
def test_every_hour_has_actual_count_and_finite_non_negative_forecast(
    spark, request, tables_name
):
    data_dir = request.getfixturevalue(tables_name)
    hourly_counts = dict(run_sql(data_dir, sql.HOURLY_SESSIONS)[1])
    rows = sorted(forecast.hourly_sessions_forecast(spark, data_dir).collect())
    assert [row.fromTIME for row in rows] == [
        f"202501{day}{hour:02}00" for day in range(25, 32) for hour in range(24)
    ]
    assert all(
        row.SESSIONS == hourly_counts.get(row.fromTIME, 0)
        and 0 <= row.forecast < math.inf
        for row in rows
    )


def test_forecast_ignores_traffic_spike_and_adjusts_for_holiday(spark, tmp_path):
    def get_session_count(day):
        return 300 if day == 11 else 10 if day % 7 == 1 else 40

    session_starts = [
        (day, user) for day in range(1, 22) for user in range(get_session_count(day))
    ]
    events = [
        event(f"2024-12-{day:02} 10:00", str(user), name="session_start")
        for day, user in session_starts
    ]
    data_dir = write_tables(tmp_path, events_daily=events)
    rows = forecast.hourly_sessions_forecast(
        spark, data_dir, "20241201", "20241221", holidays=["20241226"]
    ).collect()
    forecast_10am = {
        row.fromTIME[:8]: row.forecast for row in rows if row.fromTIME.endswith("1000")
    }
    assert [
        forecast_10am[day] for day in ("20241222", "20241225", "20241226")
    ] == pytest.approx([10, 40, 10], rel=0.15)


@pytest.fixture(scope="module")
def scored(spark, large_sample):
    return returns.return_visit_model(spark, large_sample).collect()


def test_return_model_meets_auc_and_calibration_thresholds(scored):
    positives, negatives = (
        np.array([row.probability for row in scored if row.returned == label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert len(scored) >= 1000 and auc >= 0.6
    assert np.mean([row.probability for row in scored]) == pytest.approx(
        len(positives) / len(scored), abs=0.06
    )


def test_return_model_has_no_target_leakage(spark, large_sample, scored, tmp_path):
    is_return_visit = (
        F.col("user_pseudo_id").isin([row.user_pseudo_id for row in scored])
        & ~fields.is_first_session()
    )
    predictions = returns.return_visit_model(
        spark, write_filtered_data_dir(spark, large_sample, ~is_return_visit, tmp_path)
    ).collect()
    assert not any(row.returned for row in predictions)
    expected = {row.user_pseudo_id: row.probability for row in scored}
    assert {
        row.user_pseudo_id: row.probability for row in predictions
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("tables_name", ["sample", "messy", "empty"])
def test_every_new_visitor_in_window_is_scored(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    rows = collect_rows(returns.return_visit_model(spark, data_dir))
    new_visitors = run_sql(data_dir, sql.NEW_VISITORS)[1]
    window = range(to_micros("2025-01-05"), to_micros("2025-01-19"))
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (user, returned)
            for user, arrival, returned in new_visitors
            if arrival in window
        ],
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_arrival_times_and_return_labels_match_sql_on_messy_data(spark, messy):
    visitors_df = returns.build_new_visitor_features(
        tables.read_daily_events(spark, messy)
    ).select("user_pseudo_id", "arrival", "returned")
    assert_same_rows(collect_rows(visitors_df), run_sql(messy, sql.NEW_VISITORS)[1])


def test_return_window_ends_at_exactly_14_days_even_without_training_data(
    spark, tmp_path
):
    return_times = {
        "at once": "2025-01-06",
        "in time": "2025-01-20",
        "too late": "2025-01-20 00:00:00.000001",
    }
    events = [
        row
        for user, time in return_times.items()
        for row in (event("2025-01-06", user), event(time, user, number=2))
    ]
    rows = returns.return_visit_model(
        spark, write_tables(tmp_path, events_daily=events)
    ).collect()
    assert sorted(rows) == [
        ("at once", False, 0.5),
        ("in time", True, 0.5),
        ("too late", False, 0.5),
    ]


def test_only_monitoring_bot_is_flagged_and_filtered_out(spark, large_sample):
    scores_df = automation.automated_traffic_detection(spark, large_sample)
    assert [row.user_pseudo_id for row in scores_df.filter("automated").collect()] == [
        MONITOR_USER_ID
    ]
    events_df = tables.read_daily_events(spark, large_sample)
    expected_df = events_df.filter(~F.col("user_pseudo_id").eqNullSafe(MONITOR_USER_ID))
    assert (
        automation.without_automated(events_df, scores_df).count()
        == expected_df.count()
    )


def test_automated_traffic_impact_matches_sql(spark, sample):
    assert_matches_sql(
        automation.automated_traffic_impact(spark, sample),
        sample,
        sql.TRAFFIC_BY_AUTOMATION,
        cookie=MONITOR_USER_ID,
    )


def test_bots_using_regular_browsers_are_detected_by_behaviour(spark):
    def make_user_events(
        user, count, interval, event_names=("page_view",), **overrides
    ):
        base_event = event("2025-01-06", user, **overrides)
        timestamps = [
            {"event_timestamp": base_event["event_timestamp"] + i * interval}
            for i in range(count)
        ]
        return [
            base_event | ts | {"event_name": event_names[i % len(event_names)]}
            for i, ts in enumerate(timestamps)
        ]

    events = [
        *make_user_events("pinger", 576, 5 * clock.MINUTE),
        *make_user_events("scheduled", 28, 6 * clock.HOUR),
        *make_user_events("regular", 28, clock.DAY + 7 * clock.MINUTE),
        *make_user_events("scraper", 900, clock.SECOND // 4),
        *make_user_events("checker", 1, 0, browser="HeadlessChrome"),
        *make_user_events("reader", 300, clock.MINUTE),
        *make_user_events(
            "worker",
            900,
            35 * clock.SECOND,
            ("page_view", "scroll", "click"),
            browser=None,
        ),
        *make_user_events("copied", 300, 0),
        *make_user_events("redelivered", 20, clock.MINUTE) * 200,
        *make_user_events("look-alike", 300, clock.MINUTE, browser="Cubot Browser"),
        *make_user_events(None, 900, 1),
    ]
    rows = automation.score_cookies(spark.createDataFrame(events, EVENT)).collect()
    assert len(rows) == 10 and all(0 <= row.score <= 1 for row in rows)
    assert {row.user_pseudo_id: row.reasons for row in rows if row.automated} == {
        "pinger": "never_sleeps,clockwork,never_interacts",
        "scheduled": "clockwork",
        "scraper": "too_fast,never_interacts",
        "checker": "tool_browser",
    }
