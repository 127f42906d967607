"""Tests that an out-of-range event timestamp does not fail a job."""

import pytest

from sitetally.analyses import journeys, pages
from sitetally.models import returns
from sitetally.sources import tables
from sitetally.store import derived
from tests.builders import event, to_micros, write_tables


@pytest.fixture(scope="module")
def wrong_clocks(tmp_path_factory):
    """Write one session with synthetic timestamps at both ends of the int64 range."""
    events = [
        event("2025-01-01", name=name, event_timestamp=micros, number=session_number)
        for micros in (-(2**63), to_micros("2025-01-01"), 2**63 - 1)
        for name, session_number in (
            ("session_start", 1),
            ("page_view", 1),
            ("form_start", 1),
            ("sign_up", 2),
        )
    ]
    return write_tables(tmp_path_factory.mktemp("clocks"), events_daily=events)


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (journeys.signup_funnel, "signed_up", [1]),
        (journeys.visits_by_inactivity, "events", [4, 4, 4]),
        (journeys.channel_conversions, "worth", [0, 0, 0]),
        (pages.page_transitions, "moves", [1, 2]),
        (pages.landing_page_report, "SESSIONS", [1]),
        (derived.session_facts, "events", [12]),
    ],
)
def test_counts_events_with_out_of_range_timestamps(
    spark, wrong_clocks, job, column, expected
):
    assert sorted(job(spark, wrong_clocks).toArrow()[column].to_pylist()) == expected


def test_builds_visitor_features_with_out_of_range_timestamps(spark, wrong_clocks):
    (visitor,) = returns.build_new_visitor_features(
        tables.read_daily_events(spark, wrong_clocks)
    ).collect()
    assert not visitor.returned
