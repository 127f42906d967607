"""Tests for conversion attribution and page view alerts at window boundaries."""

import datetime as dt
import math
import random

import pytest

from sitetally.analyses import anomalies, sql
from tests.builders import event, param, write_tables
from tests.comparing import collect_rows


def conversion_event(time, value, user="u"):
    return event(time, user, name="sign_up", event_params=[param("value", value)])


def test_zero_views_trigger_drop_and_surge_requires_more_than_ten_extra_views(
    spark, tmp_path
):
    views = {
        "2024-12-09": 5,
        "2024-12-16": 20,
        "2024-12-23": 21,
        "2024-12-30": 90,
        "2025-01-07": 10,
        "2025-01-08": 11,
    }
    data_dir = write_tables(
        tmp_path,
        events_daily=[event(day) for day, count in views.items() for _ in range(count)],
    )
    alerts = anomalies.traffic_anomaly_alerts(spark, data_dir, "20250106", "20250108")
    assert sorted(collect_rows(alerts.filter("dimension = 'site'"))) == [
        (dt.date(2025, 1, 6), "site", None, 0, 20.5, "drop"),
        (dt.date(2025, 1, 8), "site", None, 11, 0.0, "surge"),
    ]
