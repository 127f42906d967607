"""Tests comparing the funnel with a sequential scan of each session's events."""

import itertools

import pytest

from sitetally.functions import clock
from sitetally.operators.funnels import compute_funnel
from sitetally.sources import tables
from tests.builders import event, write_tables
from tests.comparing import assert_same_rows, collect_rows

STEPS = ("session_start", "form_start", "sign_up")


def count_completed_steps(event_names):
    """Return the number of funnel steps completed in order."""
    remaining = iter(event_names)
    return sum(step in remaining for step in STEPS)


@pytest.mark.parametrize("block", [clock.SECOND, 2 * clock.MINUTE, clock.DAY])
def test_all_five_event_sequences_match_reference_regardless_of_block_length(
    spark, tmp_path, block
):
    sessions = dict(enumerate(itertools.product(STEPS, repeat=5)))
    events = [
        event(f"2025-01-01 10:0{minute}", session=session_id, name=name)
        for session_id, event_names in sessions.items()
        for minute, name in enumerate(event_names)
    ]
    events_df = tables.read_daily_events(
        spark, write_tables(tmp_path, events_daily=events)
    )
    completed_steps = {
        f"u{session_id}": count_completed_steps(event_names)
        for session_id, event_names in sessions.items()
    }
    expected = [
        (session, "desktop", steps > 1, steps > 2)
        for session, steps in completed_steps.items()
        if steps
    ]
    assert_same_rows(
        collect_rows(compute_funnel(events_df, *STEPS, "category", block)), expected
    )
