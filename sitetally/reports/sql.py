"""DuckDB reference queries for the tests: each report's expected output with its default arguments."""

from __future__ import annotations

from collections.abc import Mapping

from sitetally.sources.sql import (
    PAGE_VIEWS,
    SPAN,
    STARTED_SESSIONS,
    site_measures_sql,
    hits,
    is_valid_date,
    page_hits,
)

_IN_RANGE = "has_params AND event_date BETWEEN '20241201' AND '20250131'"
_ON_LIVE_DAY = "has_params AND event_date = '20250203'"

_EVENTS = hits("events_daily", _IN_RANGE)
_SEARCHES = hits(
    "events_daily", f"{_IN_RANGE} AND medium IN ('organic', 'brandsearch')"
)
_PAGES = page_hits(_EVENTS)

# strftime formats for fromTIME and toTIME.
_DAY_FORMATS = ("%Y%m%d0000", "%Y%m%d2359")
_HOUR_FORMATS = ("%Y%m%d%H00", "%Y%m%d%H59")

WEEKDAY = "['일', '월', '화', '수', '목', '금', '토'][dayofweek(local_time) + 1]"
_DERIVED_COLUMNS = f"""if(session_number = 1, 'New', 'Return') AS newVSreturn,
    if(session_number = 1, 'New', 'Returning') AS newVsReturning,
    {WEEKDAY} AS DayOfweek, strftime(local_time, '%H') AS hour"""


def _with_period(rows: str, code: str) -> str:
    return f"(SELECT *, {_DERIVED_COLUMNS}, strftime(local_time, '{code.replace('%F', '%Y-%m-%d')}') AS period FROM {rows})"


def _time_labels(
    formats: tuple[str, str],
    start_expr: str = "min(local_time)",
    end_expr: str = "max(local_time)",
) -> str:
    return f"strftime({start_expr}, '{formats[0]}') AS fromTIME, strftime({end_expr}, '{formats[1]}') AS toTIME"


def _users_and_duration_sql(
    dims: list[str], formats: tuple[str, str], code: str = "all", rows: str = _EVENTS
) -> str:
    return f"""
    SELECT {", ".join([*dims, _time_labels(formats, "first_time", "last_time")])}, AU, SESSION_AVG_DUR
    FROM {site_measures_sql(_with_period(rows, code), ", ".join([*dims, "period"]))}
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in [*dims, "period"])}"""


def _bucket_average_sql(dim: str, formats: tuple[str, str]) -> str:
    return f"""
    SELECT {dim}, min(fromTIME) AS fromTIME, max(toTIME) AS toTIME,
        avg(AU) AS AU, avg(SESSION_AVG_DUR) AS SESSION_AVG_DUR
    FROM ({_users_and_duration_sql([dim], formats, formats[0])}) GROUP BY {dim}"""


def _with_engagement_markers(rows: str, tiebreakers: list[str]) -> str:
    """Add ``marked``: the session ID on each session's first engaged event and on the earliest non-engaged event."""
    order_by = ", ".join(
        f"{name} NULLS LAST" for name in ["event_timestamp", "session_id", *tiebreakers]
    )
    return f"""(
    SELECT *, if(rank() OVER (PARTITION BY if(engaged, session_id, NULL) ORDER BY {order_by}) = 1, session_id, NULL)
        AS marked
    FROM {rows})"""


def _volumes_sql(dims: list[str], formats: tuple[str, str], rows: str = _EVENTS) -> str:
    return f"""
    SELECT {", ".join([*dims, _time_labels(formats)])},
        {PAGE_VIEWS} AS PAGE_VIEW, {STARTED_SESSIONS} AS SESSIONS, count(DISTINCT marked) AS ENGAGED_SESSIONS
    FROM {_with_engagement_markers(_with_period(rows, formats[0]), dims)} GROUP BY {", ".join([*dims, "period"])}"""


VISITOR_PERIOD = _users_and_duration_sql([], _HOUR_FORMATS, "%F%H")
BROWSER_PERIOD = _users_and_duration_sql(["browser"], _DAY_FORMATS, "%F")
DEVICE_CATEGORY_PERIOD = _users_and_duration_sql(["category"], _DAY_FORMATS, "%U")
FIRST_CHANNEL_PERIOD = _users_and_duration_sql(["medium"], _DAY_FORMATS, "%V")
OPERATING_SYSTEM_PERIOD = _users_and_duration_sql(
    ["operating_system"], _DAY_FORMATS, "%m"
)
REGION_PERIOD = _users_and_duration_sql(["country", "region"], _DAY_FORMATS, "%F")
SEARCH_ENGINE_PERIOD = _users_and_duration_sql(
    ["source"], _DAY_FORMATS, "%F", _SEARCHES
)
NEW_VS_RETURN_PERIOD = _users_and_duration_sql(["newVSreturn"], _HOUR_FORMATS, "%H")
PAGE_PERIOD = _users_and_duration_sql(["page"], _HOUR_FORMATS, "%F%H", _PAGES)

VISITOR_SET = _users_and_duration_sql([], _HOUR_FORMATS)
BROWSER_SET = _users_and_duration_sql(["browser"], _DAY_FORMATS)
DEVICE_CATEGORY_SET = _users_and_duration_sql(["category"], _DAY_FORMATS)
FIRST_CHANNEL_SET = _users_and_duration_sql(["medium"], _DAY_FORMATS)
OPERATING_SYSTEM_SET = _users_and_duration_sql(["operating_system"], _DAY_FORMATS)
REGION_SET = _users_and_duration_sql(["country", "region"], _DAY_FORMATS)
SEARCH_ENGINE_SET = _users_and_duration_sql(["source"], _DAY_FORMATS, rows=_SEARCHES)
NEW_VS_RETURN_SET = _users_and_duration_sql(["newVsReturning"], _HOUR_FORMATS)
PAGE_SET = _users_and_duration_sql(["page"], _HOUR_FORMATS, rows=_PAGES)
DAY_OF_WEEK_SET = _bucket_average_sql("DayOfweek", _DAY_FORMATS)
VISITING_TIME_SET = _bucket_average_sql("hour", _HOUR_FORMATS)

VISITOR_SUM = _volumes_sql([], _HOUR_FORMATS)
BROWSER_SUM = _volumes_sql(["browser"], _DAY_FORMATS)
DEVICE_CATEGORY_SUM = _volumes_sql(["category"], _DAY_FORMATS)
FIRST_CHANNEL_SUM = _volumes_sql(["medium"], _DAY_FORMATS)
OPERATING_SYSTEM_SUM = _volumes_sql(["operating_system"], _DAY_FORMATS)
REGION_SUM = _volumes_sql(["country", "region"], _DAY_FORMATS)
SEARCH_ENGINE_SUM = _volumes_sql(["source"], _DAY_FORMATS, _SEARCHES)
NEW_VS_RETURN_SUM = _volumes_sql(["newVsReturning"], _HOUR_FORMATS)
DAY_OF_WEEK_SUM = _volumes_sql(["DayOfweek"], _DAY_FORMATS)
VISITING_TIME_SUM = _volumes_sql(["hour"], _HOUR_FORMATS)
PAGE_SUM = f"""
    SELECT page, {_time_labels(_HOUR_FORMATS)}, {PAGE_VIEWS} AS PAGE_VIEW, count(DISTINCT session_id) AS SESSIONS,
        count(DISTINCT stamp) FILTER (engaged) AS ENGAGED_SESSIONS
    FROM {_PAGES} GROUP BY page, date_trunc('hour', local_time)"""

VISIT_COUNT = f"""
    WITH numbered AS (
        SELECT *, count(DISTINCT event_date) OVER (PARTITION BY active_user ORDER BY event_date) AS shards_so_far
        FROM {_with_engagement_markers(_EVENTS, ["active_user"])}),
    by_moment AS (
        SELECT *, max(shards_so_far) OVER (PARTITION BY active_user, event_timestamp) AS visit FROM numbered)
    SELECT if(visit > 9, '10_over', CAST(visit AS VARCHAR)) AS visit_count, {_time_labels(_DAY_FORMATS)},
        count(DISTINCT (active_user, event_timestamp)) FILTER (active_user IS NOT NULL) AS AU,
        {PAGE_VIEWS} AS PAGE_VIEW,
        count(DISTINCT (active_user, event_timestamp, session_id)) FILTER (started_session IS NOT NULL) AS SESSIONS,
        count(DISTINCT (active_user, event_timestamp, session_id)) FILTER (marked IS NOT NULL) AS ENGAGED_SESSIONS
    FROM by_moment GROUP BY visit_count, local_day"""


def closed_interval_events_sql(minutes: int, condition: str = "true") -> str:
    """Return SQL for today's events with their interval labels, excluding the latest interval."""
    bucket_width = f"INTERVAL {minutes} MINUTE"
    return f"""(
    SELECT *, {_DERIVED_COLUMNS}, time_bucket({bucket_width}, local_time, TIMESTAMP '1970-01-01') AS bucket,
        strftime(bucket, '%Y%m%d%H%M') AS fromTIME, strftime(bucket + {bucket_width}, '%Y%m%d%H%M') AS toTIME
    FROM {hits("events_intraday", f"{_ON_LIVE_DAY} AND {condition}")} QUALIFY bucket < max(bucket) OVER ())"""


def live_users_sql(minutes: int, dim: str, condition: str = "true") -> str:
    return f"""
    SELECT fromTIME, toTIME, {dim}, count(DISTINCT user_pseudo_id) AS AU
    FROM {closed_interval_events_sql(minutes, condition)} GROUP BY ALL"""


def live_sessions_sql(minutes: int) -> str:
    return f"SELECT fromTIME, toTIME, {STARTED_SESSIONS} AS SESSIONS FROM {closed_interval_events_sql(minutes)} GROUP BY ALL"


def live_visitors_sql(minutes: int) -> str:
    return f"""
    SELECT fromTIME, toTIME, newVSreturn, CAST(sum(users) AS BIGINT) AS AU, {PAGE_VIEWS} AS PAGE_VIEW,
        count(session_id) AS SESSIONS, sum(span) / 1e6 / nullif(count(session_id), 0) AS SESSION_AVG_DUR
    FROM (
        SELECT fromTIME, toTIME, newVSreturn, session_id,
            count(DISTINCT user_pseudo_id) AS users, sum(page_views) AS page_views, {SPAN} AS span
        FROM {closed_interval_events_sql(minutes)} GROUP BY ALL)
    GROUP BY ALL"""


HOME_COUNTRY_FILTER = "country = 'South Korea'"

REAL_DASHBOARD = f"""
    SELECT {_time_labels(_HOUR_FORMATS)}, count(DISTINCT user_pseudo_id) AS AU, {PAGE_VIEWS} AS PAGE_VIEW,
        {STARTED_SESSIONS} AS SESSIONS
    FROM {closed_interval_events_sql(60)} GROUP BY bucket"""
REAL_DEVICE = live_users_sql(30, "category")
REAL_REGION = live_users_sql(30, "region", HOME_COUNTRY_FILTER)
REAL_SESSION = live_sessions_sql(30)
REAL_VISITOR = live_visitors_sql(30)

CONVERSION_COUNTS = """count(*) FILTER (event_name = 'message_send') AS MESSAGES,
    count(*) FILTER (event_name = 'consult_call') AS CONSULT_CALLS,
    count(*) FILTER (event_name = 'sign_up') AS SIGN_UPS,
    count(*) FILTER (event_name = 'direct_join') AS DIRECT_JOINS"""

REAL_CONVERSIONS = f"""
    SELECT fromTIME, toTIME, newVSreturn, {CONVERSION_COUNTS}
    FROM (
        SELECT DISTINCT fromTIME, toTIME, newVSreturn, event_name, event_timestamp, user_pseudo_id
        FROM {closed_interval_events_sql(30)})
    GROUP BY ALL"""


def _summary_queries(table_queries: Mapping[str, str], totals_sql: str) -> list[str]:
    return [
        f"""SELECT '{name}' AS report, count(*) AS row_count, min(fromTIME) AS first_from, max(toTIME) AS last_to,
            {totals_sql} FROM ({query})"""
        for name, query in table_queries.items()
    ]


_USER_TABLES = {
    "visitor": VISITOR_PERIOD,
    "browser": BROWSER_PERIOD,
    "deviceCategory": DEVICE_CATEGORY_PERIOD,
    "firstChannel": FIRST_CHANNEL_PERIOD,
    "operatingSystem": OPERATING_SYSTEM_PERIOD,
    "region": REGION_PERIOD,
    "searchEngine": SEARCH_ENGINE_PERIOD,
    "newVSreturn": NEW_VS_RETURN_PERIOD,
    "page": PAGE_PERIOD,
    "visitor_SET": VISITOR_SET,
    "browser_SET": BROWSER_SET,
    "deviceCategory_SET": DEVICE_CATEGORY_SET,
    "firstChannel_SET": FIRST_CHANNEL_SET,
    "operatingSystem_SET": OPERATING_SYSTEM_SET,
    "region_SET": REGION_SET,
    "searchEngine_SET": SEARCH_ENGINE_SET,
    "newVSreturn_SET": NEW_VS_RETURN_SET,
    "page_SET": PAGE_SET,
    "dayOfWeek_SET": DAY_OF_WEEK_SET,
    "visitingTime_SET": VISITING_TIME_SET,
}
_VOLUME_TABLES = {
    "visitor_SUM": VISITOR_SUM,
    "browser_SUM": BROWSER_SUM,
    "deviceCategory_SUM": DEVICE_CATEGORY_SUM,
    "firstChannel_SUM": FIRST_CHANNEL_SUM,
    "operatingSystem_SUM": OPERATING_SYSTEM_SUM,
    "region_SUM": REGION_SUM,
    "searchEngine_SUM": SEARCH_ENGINE_SUM,
    "newVSreturn_SUM": NEW_VS_RETURN_SUM,
    "page_SUM": PAGE_SUM,
    "dayOfWeek_SUM": DAY_OF_WEEK_SUM,
    "visitingTime_SUM": VISITING_TIME_SUM,
}
HISTORICAL_TABLES = {**_USER_TABLES, **_VOLUME_TABLES, "visit_count": VISIT_COUNT}

REPORT_SUITE_SUMMARY = " UNION ALL ".join(
    _summary_queries(
        _USER_TABLES,
        "CAST(sum(AU) AS DOUBLE) AS au_total, CAST(NULL AS BIGINT) AS page_view_total",
    )
    + _summary_queries(_VOLUME_TABLES, "NULL, CAST(sum(PAGE_VIEW) AS BIGINT)")
    + _summary_queries(
        {"visit_count": VISIT_COUNT},
        "CAST(sum(AU) AS DOUBLE), CAST(sum(PAGE_VIEW) AS BIGINT)",
    )
)

REAL_SUITE_SUMMARY = " UNION ALL ".join(
    _summary_queries(
        {"REAL_dashboard": REAL_DASHBOARD, "REAL_visitor": REAL_VISITOR},
        "CAST(sum(AU) AS BIGINT) AS au_total, CAST(sum(SESSIONS) AS BIGINT) AS sessions_total",
    )
    + _summary_queries(
        {"REAL_device": REAL_DEVICE, "REAL_region": REAL_REGION},
        "CAST(sum(AU) AS BIGINT), NULL",
    )
    + _summary_queries(
        {"REAL_session": REAL_SESSION}, "NULL, CAST(sum(SESSIONS) AS BIGINT)"
    )
)

_REPORT_PREFIX_PATTERN = "visitor|browser|deviceCategory|firstChannel|newVSreturn|operatingSystem|page|region|searchEngine"

_REQUESTS_WITH_STATUS = f"""(
    SELECT *, CASE
        WHEN family IS NULL THEN 'unknown_report'
        WHEN coalesce(list_count(args[1:needed]), 0) < needed THEN 'missing_argument'
        WHEN needed >= 2 AND NOT ({is_valid_date("args[1]")} AND {is_valid_date("args[2]")}) THEN 'bad_date'
        WHEN needed >= 2 AND args[1] > args[2] THEN 'empty_range'
        WHEN needed = 3 AND args[3] NOT SIMILAR TO '(%[FHUVMmDY])+' THEN 'bad_code'
        WHEN needed = 1 AND (args[1] NOT SIMILAR TO '[0-9]{{1,4}}' OR args[1] SIMILAR TO '0+') THEN 'bad_minutes'
        ELSE 'ok' END AS status
    FROM (
        SELECT *,
            CASE
                WHEN report SIMILAR TO '{_REPORT_PREFIX_PATTERN}|visit_count' THEN 'period'
                WHEN report SIMILAR TO '({_REPORT_PREFIX_PATTERN}|dayOfWeek|visitingTime)_(SET|SUM)' THEN lower(right(report, 3))
                WHEN report SIMILAR TO 'REAL_(dashboard|device|region|session|visitor)' THEN 'real' END AS family,
            CASE WHEN report = 'REAL_dashboard' THEN 0 WHEN family = 'real' THEN 1 WHEN family = 'period' THEN 3
                ELSE 2 END AS needed
        FROM report_requests))"""

REQUEST_STATUSES = f"SELECT request_id, family, status FROM {_REQUESTS_WITH_STATUS}"

REQUESTED_RANGES = f"""
    WITH asked AS (SELECT request_id, args FROM {_REQUESTS_WITH_STATUS} WHERE report = 'visitor_SET' AND status = 'ok'),
    covered AS (
        SELECT * FROM asked JOIN {hits("events_daily", "has_params")} ON event_date BETWEEN args[1] AND args[2])
    SELECT request_id, {_time_labels(_HOUR_FORMATS, "first_time", "last_time")}, coalesce(AU, 0) AS AU, SESSION_AVG_DUR
    FROM asked LEFT JOIN {site_measures_sql("covered", "request_id")} USING (request_id)"""
