"""DuckDB reference queries for tests: the expected output of each exact stream after all input is processed."""

from __future__ import annotations

from sitetally.reports import sql as report_sql
from sitetally.reports.sql import (
    HOME_COUNTRY_FILTER,
    closed_interval_events_sql,
    live_sessions_sql,
    live_users_sql,
    live_visitors_sql,
)
from sitetally.sources.sql import LINES_WITH_STATUS, PAGE_VIEWS, hits

LIVE_DEVICE = live_users_sql(120, "category")
LIVE_REGION = live_users_sql(120, "region", HOME_COUNTRY_FILTER)
LIVE_STARTED_SESSIONS = live_sessions_sql(120)
LIVE_VISITOR = live_visitors_sql(120)

LOADED_LINE_COUNTS = f"""
    SELECT status, if(status = 'ok', document ->> 'event_date', NULL) AS event_date,
        count(*) AS line_count, count(DISTINCT file_name) AS file_count
    FROM {LINES_WITH_STATUS} GROUP BY ALL"""

ENGAGED_SESSIONS = f"""
    SELECT strftime(local_time, '%Y%m%d%H00') AS fromTIME, strftime(local_time, '%Y%m%d%H59') AS toTIME, category,
        count(*) AS ENGAGED_SESSIONS
    FROM (
        SELECT DISTINCT ON (session_id) local_time, category
        FROM {hits("events_intraday", "engaged AND session_id IS NOT NULL")}
        ORDER BY event_timestamp, category NULLS LAST)
    GROUP BY ALL"""

LIVE_SESSIONS = f"""
    SELECT session_id, min(event_timestamp) AS start_us, max(event_timestamp) AS end_us, count(*) AS events,
        {PAGE_VIEWS} AS page_views, bool_or(engaged) AS engaged,
        last(page ORDER BY event_timestamp, page) FILTER (page IS NOT NULL) AS last_page
    FROM {hits("events_intraday", "session_id IS NOT NULL")} GROUP BY session_id"""

# The exact counts that the streaming estimate approximates.
EXACT_CUMULATIVE_USERS = f"""
    SELECT DISTINCT toTIME, category,
        count(DISTINCT user_pseudo_id) OVER (PARTITION BY category ORDER BY bucket) AS users_so_far
    FROM {closed_interval_events_sql(30)}"""

CLOSED_INTERVALS = f"""
    SELECT strftime(bucket, '%Y%m%d%H%M') AS fromTIME, strftime(bucket + INTERVAL 30 MINUTE, '%Y%m%d%H%M') AS toTIME,
        category, count(DISTINCT user_pseudo_id) AS AU, {PAGE_VIEWS} AS PAGE_VIEW
    FROM (
        SELECT *, time_bucket(INTERVAL 30 MINUTE, local_time) AS bucket FROM {hits("events_intraday", "has_params")}
        QUALIFY bucket + INTERVAL 90 MINUTE
            <= max(local_time) FILTER (strftime(local_day, '%Y%m%d') <= event_date) OVER ())
    GROUP BY bucket, category"""

_LIVE_TABLES = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({statement})"
    for name, statement in {
        "REAL_dashboard": report_sql.REAL_DASHBOARD,
        "REAL_device": report_sql.REAL_DEVICE,
        "REAL_region": report_sql.REAL_REGION,
        "REAL_session": report_sql.REAL_SESSION,
        "REAL_visitor": report_sql.REAL_VISITOR,
        "REAL_conversions": report_sql.REAL_CONVERSIONS,
    }.items()
)

LIVE_DATABASE = f"""
    SELECT report, fromTIME, toTIME, coalesce(category, region, newVSreturn) AS segment, AU, PAGE_VIEW, SESSIONS,
        SESSION_AVG_DUR, MESSAGES, CONSULT_CALLS, SIGN_UPS, DIRECT_JOINS
    FROM ({_LIVE_TABLES})"""
