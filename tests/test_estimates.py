"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from sitetally.analyses import estimates, sql
from sitetally.streaming import reach
from sitetally.streaming.sql import EXACT_CUMULATIVE_USERS
from tests.builders import add_file, event, write_tables
from tests.comparing import collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a multi-file dataset with a few heavy hitters and more distinct users and pages than any sketch can hold."""
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    names = (
        [f"rare{i}" for i in range(60_000)]
        + ["hot"] * 30_000
        + ["edge"] * 460
        + ["below"] * 220
    )
    events = [
        event(f"2025-02-03 1{i % 3}:00", user=name, page=name)
        for i, name in enumerate(names)
    ]
    for part in range(4):
        add_file(data_dir, "events_daily", events[part::4])
        add_file(data_dir, "events_intraday", events[part::4])
    return data_dir


@pytest.fixture(params=["large_sample", "crowded", "messy", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "statement", "exact_columns"),
    [
        pytest.param(estimates.page_users_approx, sql.EXACT_PAGE_USERS, 3, id="pages"),
        pytest.param(
            estimates.active_users_rollup_approx, sql.EXACT_USER_ROLLUP, 4, id="rollup"
        ),
        pytest.param(
            reach.real_users_approx_stream, EXACT_CUMULATIVE_USERS, 2, id="live"
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, job, statement, exact_columns
):
    df, (columns, expected) = job(spark, data_dir), run_sql(data_dir, statement)
    rows = collect_rows(df)
    assert df.columns == columns and len(rows) == len(expected)
    estimated = {row[:exact_columns]: row[exact_columns:] for row in rows}
    for row in expected:
        assert estimated[row[:exact_columns]] == pytest.approx(
            row[exact_columns:], rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = dict(run_sql(data_dir, sql.SORTED_SESSION_LENGTHS)[1])
    rows = estimates.session_duration_quantiles(spark, data_dir).collect()
    assert {row.category: row.sessions for row in rows} == {
        name: len(values) for name, values in durations.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.sessions), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.sessions) + 1, row.sessions
            )
            assert (
                durations[row.category][min_rank - 1]
                <= row[name]
                <= durations[row.category][max_rank - 1]
            )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, data_dir):
    exact = {
        (kind, item): (events, total)
        for kind, item, events, total in run_sql(data_dir, sql.ITEM_COUNTS)[1]
    }
    rows = estimates.heavy_hitters_approx(spark, data_dir).collect()
    heavy_hitters = {(row.kind, row.item) for row in rows}
    assert len(heavy_hitters) == len(rows)
    assert heavy_hitters >= {
        key for key, (events, total) in exact.items() if events >= 0.005 * total
    }
    for row in rows:
        events, total = exact[row.kind, row.item]
        assert (
            row.total == total
            and events >= 0.0025 * total
            and abs(row.events - events) <= 0.001 * total
        )
