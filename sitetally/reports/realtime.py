"""One day's traffic per completed interval, read from the intraday shard and sorted newest first.

The latest interval with events is incomplete and is excluded. ``toTIME`` is the exclusive end of an
interval, and ``AU`` counts both active and inactive users. ``day=None`` selects the current local day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sitetally import storage
from sitetally.operators.activity import to_activity
from sitetally.plans.arguments import (
    DEFAULT_LIVE_DAY,
    DEFAULT_MINUTES,
    resolve_publish_day,
)
from sitetally.plans.catalog import (
    read_requested_events,
    publish,
    resolve_request,
    run_report,
)
from sitetally.plans.realtime import CONVERSIONS, VISITOR
from sitetally.reports.database import copy_reports


def real_dashboard(
    spark: SparkSession,
    data_dir: str,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish users, page views and started sessions per clock hour, labelled HH00 to HH59."""
    return run_report(spark, data_dir, "REAL_dashboard", (), output, day)


def real_device(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish user counts by device category."""
    return run_report(spark, data_dir, "REAL_device", (minutes,), output, day)


def real_region(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish user counts by region for the home country."""
    return run_report(spark, data_dir, "REAL_region", (minutes,), output, day)


def real_session(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish the number of sessions started per interval."""
    return run_report(spark, data_dir, "REAL_session", (minutes,), output, day)


def real_visitor(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish users, page views, sessions and session duration for new and returning visitors.

    Users are counted per session, so a user with two sessions in an interval is counted twice.
    """
    return run_report(spark, data_dir, "REAL_visitor", (minutes,), output, day)


def real_conversions(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish counts of messages, consultation calls, sign-ups and direct joins, grouped as in :func:`real_visitor`.

    Events are deduplicated by name, timestamp and ``user_pseudo_id``, so a redelivered conversion counts once.
    """
    _, arguments = resolve_request(
        VISITOR.name, (minutes,), resolve_publish_day(day, output, connection)
    )
    activity_df = to_activity(
        read_requested_events(spark, data_dir, arguments), "event_name"
    )
    with storage.temporary_stages(spark):
        report_df = publish(
            CONVERSIONS.report,
            CONVERSIONS.build(activity_df, arguments),
            storage.resolve_output_folder(spark, output),
        )
    copy_reports({CONVERSIONS.name: report_df}, connection)
    return report_df
