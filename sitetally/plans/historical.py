"""The 32 historical reports over a range of daily shards, organised into three families and eleven breakdowns.

* period (``browser``): active users and mean session duration per caller-specified period
* set (``browser_SET``): the same measures over the whole range
* sum (``browser_SUM``): page views, started and engaged sessions per day or hour
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions import clock
from sitetally.functions.clock import Grain
from sitetally.operators.measures import (
    average_over_buckets,
    compute_users_and_duration,
)
from sitetally.operators.visit_days import aggregate_by_visit_count
from sitetally.operators.volumes import (
    VOLUME_MEASURES,
    aggregate_page_volumes,
    aggregate_volumes,
)
from sitetally.plans.arguments import Arguments
from sitetally.plans.report import (
    Breakdown,
    ActivityLevel,
    Report,
    visitor_type_breakdown,
)

# Channels classified as search engine traffic.
SEARCH_MEDIA = ("organic", "brandsearch")

# The period code that the dashboard uses for each period table.
DEFAULT_PERIOD_CODES = {
    "visitor": "%F%H",
    "browser": "%F",
    "deviceCategory": "%U",
    "firstChannel": "%V",
    "operatingSystem": "%m",
    "region": "%F",
    "searchEngine": "%F",
    "newVSreturn": "%H",
    "page": "%F%H",
    "visit_count": "%F",
}

_RANGE_PARAMS = ("start", "end")
_RANGE_AND_CODE_PARAMS = ("start", "end", "code")


def _make_period_report(
    name: str,
    breakdown: Breakdown,
    grain: Grain,
    activity_level: ActivityLevel = ActivityLevel.SESSIONS_AND_USERS,
) -> Report:
    def build(activity: DataFrame, arguments: Arguments) -> DataFrame:
        return compute_users_and_duration(
            breakdown.prepare(activity), breakdown.dims, grain, arguments.code
        )

    return Report(name, "period", _RANGE_AND_CODE_PARAMS, build, activity_level)


def _make_set_report(
    name: str,
    breakdown: Breakdown,
    grain: Grain,
    activity_level: ActivityLevel = ActivityLevel.SESSIONS_AND_USERS,
    order: tuple[str, ...] = (),
) -> Report:
    def build(activity: DataFrame, arguments: Arguments) -> DataFrame:
        return compute_users_and_duration(
            breakdown.prepare(activity), breakdown.dims, grain
        )

    return Report(f"{name}_SET", "set", _RANGE_PARAMS, build, activity_level, order)


def _make_sum_report(name: str, breakdown: Breakdown, grain: Grain) -> Report:
    def build(activity: DataFrame, arguments: Arguments) -> DataFrame:
        volumes = aggregate_volumes(
            breakdown.prepare(activity),
            breakdown.dims,
            grain,
            arguments.opening_session,
        )
        return volumes.select(
            *breakdown.dims, *grain.labels("bucket", "bucket"), *VOLUME_MEASURES
        )

    return Report(f"{name}_SUM", "sum", _RANGE_PARAMS, build, ActivityLevel.SESSIONS)


def _make_report_families(
    name: str, breakdown: Breakdown, grain: Grain
) -> list[Report]:
    return [
        _make_period_report(name, breakdown, grain),
        _make_set_report(name, breakdown, grain),
        _make_sum_report(name, breakdown, grain),
    ]


def _make_calendar_reports(
    name: str, label_name: str, label_fn: Callable[[str], Column], grain: Grain
) -> list[Report]:
    """Create the average (``_SET``) and volume (``_SUM``) reports, labelled by weekday or hour of day."""

    def build_averages(activity: DataFrame, arguments: Arguments) -> DataFrame:
        return average_over_buckets(
            activity,
            grain,
            label_name,
            label_fn,
            arguments.whole_days_only and grain is Grain.DAY,
        )

    def build_sums(activity: DataFrame, arguments: Arguments) -> DataFrame:
        volumes = aggregate_volumes(activity, (), grain, arguments.opening_session)
        return volumes.select(
            label_fn("bucket").alias(label_name),
            *grain.labels("bucket", "bucket"),
            *VOLUME_MEASURES,
        )

    return [
        Report(f"{name}_SET", "set", _RANGE_PARAMS, build_averages),
        Report(f"{name}_SUM", "sum", _RANGE_PARAMS, build_sums, ActivityLevel.SESSIONS),
    ]


def _build_page_sum(activity: DataFrame, arguments: Arguments) -> DataFrame:
    return aggregate_page_volumes(activity, Grain.HOUR).select(
        "page", *Grain.HOUR.labels("bucket", "bucket"), *VOLUME_MEASURES
    )


def _build_visit_count(activity: DataFrame, arguments: Arguments) -> DataFrame:
    return aggregate_by_visit_count(activity, arguments.code, arguments.opening_session)


_SEARCH_ENGINE = Breakdown(
    ("source",), lambda activity: activity.filter(F.col("medium").isin(*SEARCH_MEDIA))
)
_PAGE = Breakdown(("page",))

# Dashboards expect newVSreturn / Return in the period table and newVsReturning / Returning in the others.
_NEW_OR_RETURN = visitor_type_breakdown("newVSreturn", "Return")
_NEW_OR_RETURNING = visitor_type_breakdown("newVsReturning", "Returning")

HISTORICAL_REPORTS = (
    *_make_report_families("visitor", Breakdown(), Grain.HOUR),
    *_make_report_families("browser", Breakdown(("browser",)), Grain.DAY),
    *_make_report_families("deviceCategory", Breakdown(("category",)), Grain.DAY),
    *_make_report_families("firstChannel", Breakdown(("medium",)), Grain.DAY),
    *_make_report_families(
        "operatingSystem", Breakdown(("operating_system",)), Grain.DAY
    ),
    *_make_report_families("region", Breakdown(("country", "region")), Grain.DAY),
    *_make_report_families("searchEngine", _SEARCH_ENGINE, Grain.DAY),
    _make_period_report("newVSreturn", _NEW_OR_RETURN, Grain.HOUR),
    _make_set_report("newVSreturn", _NEW_OR_RETURNING, Grain.HOUR),
    _make_sum_report("newVSreturn", _NEW_OR_RETURNING, Grain.HOUR),
    _make_period_report("page", _PAGE, Grain.HOUR, ActivityLevel.PAGES),
    _make_set_report(
        "page", _PAGE, Grain.HOUR, ActivityLevel.PAGES, order=("-AU", "page")
    ),
    Report("page_SUM", "sum", _RANGE_PARAMS, _build_page_sum, ActivityLevel.PAGES),
    *_make_calendar_reports("dayOfWeek", "DayOfweek", clock.weekday_name, Grain.DAY),
    *_make_calendar_reports("visitingTime", "hour", clock.hour_name, Grain.HOUR),
    Report(
        "visit_count",
        "period",
        _RANGE_AND_CODE_PARAMS,
        _build_visit_count,
        ActivityLevel.EVENTS,
        order=("fromTIME", "visit_count"),
    ),
)
