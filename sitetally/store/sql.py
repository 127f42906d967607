"""DuckDB reference queries used by the tests to check each store job's first-run output."""

from __future__ import annotations

from sitetally.sources.sql import (
    ACTIVE_USERS,
    DAILY,
    DAILY_WITH_PARAMS,
    LINES_WITH_STATUS,
    PAGE_VIEWS,
    SPAN,
    site_measures_sql,
    hits,
)

LOADED_LINES = f"""
    SELECT file_name, line_no, status, event ->> 'event_date' AS event_date,
        CAST(event ->> 'event_timestamp' AS BIGINT) AS event_timestamp, event ->> 'event_name' AS event_name,
        event ->> 'user_pseudo_id' AS user_pseudo_id, event ->> '$.device.web_info.browser' AS browser,
        CAST(len(entries) AS INTEGER) AS param_count,
        TRY_CAST(list_filter(entries, lambda p: (p ->> 'key') = 'ga_session_id')[1] ->> '$.value.int_value' AS BIGINT)
            AS ga_session_id
    FROM (
        SELECT *, if(status = 'ok', document, NULL) AS event, json_extract(event, '$.event_params[*]') AS entries
        FROM {LINES_WITH_STATUS})"""

_BOTH_ORIGINS = """(
    SELECT 'daily' AS origin, *, e AS whole_row FROM events_daily e
    UNION ALL SELECT 'intraday', *, e FROM events_intraday e)"""

SHARD_QUALITY_ISSUES = f"""
    SELECT origin, event_date, count(*) AS events, count(*) - count(DISTINCT whole_row) AS repeated_rows,
        count(*) FILTER (NOT has_params) AS no_params,
        count(*) FILTER (list_count(keys) > list_unique(keys)) AS repeated_key,
        count(*) FILTER (user_pseudo_id IS NULL) AS no_user,
        count(*) FILTER (stamp IS NULL) AS no_session_id,
        count(engagement.int_value) FILTER (engagement.string_value IS NULL) AS engaged_as_number,
        count(*) FILTER (strftime(local_time, '%Y%m%d') <> event_date) AS off_day
    FROM (SELECT *, list_transform(event_params, lambda p: p.key) AS keys FROM {hits(_BOTH_ORIGINS)})
    GROUP BY origin, event_date"""

_RESTATED = """(
    (SELECT * FROM events_reexport QUALIFY export_time = max(export_time) OVER (PARTITION BY event_date))
    UNION ALL BY NAME
    SELECT * FROM events_daily WHERE event_date NOT IN (SELECT event_date FROM events_reexport))"""

RESTATED_SHARDS = f"""
    SELECT event_date,
        CASE WHEN export_time IS NULL THEN 'kept' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END AS action,
        CAST(export_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS export_time, rows_before, rows_after, users_after
    FROM (
        SELECT event_date, export_time, count(*) AS rows_after, count(DISTINCT user_pseudo_id) AS users_after,
            (SELECT count(*) FROM events_daily d WHERE d.event_date = r.event_date) AS rows_before
        FROM {_RESTATED} r GROUP BY event_date, export_time)"""


def _browsers_per_day_sql(table: str) -> str:
    return f"""(
    SELECT browser, strftime(local_time, '%Y%m%d0000') AS fromTIME, {ACTIVE_USERS} AS AU, {PAGE_VIEWS} AS PAGE_VIEW
    FROM {hits(table, "has_params")} GROUP BY ALL)"""


BROWSER_CHANGES = f"""
    SELECT coalesce(b.browser, a.browser) AS browser, coalesce(b.fromTIME, a.fromTIME) AS fromTIME,
        CASE WHEN b.AU IS NULL THEN 'inserted' WHEN a.AU IS NULL THEN 'deleted'
            WHEN a.AU <> b.AU OR a.PAGE_VIEW <> b.PAGE_VIEW THEN 'updated' ELSE 'unchanged' END AS change,
        a.AU, a.PAGE_VIEW
    FROM {_browsers_per_day_sql("events_daily")} b FULL JOIN {_browsers_per_day_sql(_RESTATED)} a
        ON a.fromTIME = b.fromTIME AND a.browser IS NOT DISTINCT FROM b.browser"""

DAILY_TOTALS = f"""
    SELECT event_date, AU, PAGE_VIEW, SESSIONS, ENGAGED_SESSIONS, DURATION
    FROM {site_measures_sql(DAILY_WITH_PARAMS, "event_date")}"""

EVENT_PARAMS = """
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, CAST(place - 1 AS INTEGER) AS param_index,
        entry.key AS param_key, entry.value.string_value, entry.value.int_value, entry.value.double_value
    FROM (SELECT *, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS place FROM events_daily)"""

EVENT_FEATURES = f"""
    SELECT event_date, event_name, local_time, active_user, session_id, engaged, page,
        CAST(page_views AS INTEGER) AS page_views, if(session_number = 1, 'New', 'Return') AS newVSreturn,
        browser, category, operating_system, country, region, medium, source
    FROM {DAILY_WITH_PARAMS}"""

SESSION_FACTS = f"""
    SELECT * EXCLUDE (path), path[1] AS landing_page, path[-1] AS exit_page
    FROM (
        SELECT session_id, min(event_timestamp) AS start_us, max(event_timestamp) AS end_us,
            {SPAN} / 1e6 AS duration_seconds, count(*) AS events, {PAGE_VIEWS} AS page_views,
            bool_or(event_name = 'session_start') AS started, min(event_timestamp) FILTER (engaged) AS engaged_us,
            list(page ORDER BY event_timestamp, page) FILTER (event_name = 'page_view' AND page IS NOT NULL) AS path
        FROM {DAILY} WHERE session_id IS NOT NULL GROUP BY session_id)"""

LATE_ARRIVALS = f"""
    SELECT day, days_late, count(*) AS events,
        sum(count(*)) OVER (PARTITION BY day ORDER BY days_late NULLS LAST) / sum(count(*)) OVER (PARTITION BY day)
            AS share_arrived
    FROM (
        SELECT local_day AS day,
            CAST(CAST(try_strptime(event_date, '%Y%m%d') AS DATE) - local_day AS INTEGER) AS days_late
        FROM {DAILY})
    GROUP BY day, days_late"""

ERASED_SHARDS = f"""
    SELECT event_date, count(*) FILTER (expired) AS expired_events,
        count(DISTINCT user_pseudo_id) FILTER (expired) AS dormant_cookies, count(*) AS rows_after,
        count(DISTINCT user_pseudo_id) FILTER (NOT expired) AS users_after,
        count(DISTINCT nullif(user_id, '')) FILTER (NOT expired) AS accounts_after,
        count(user_first_touch_timestamp) FILTER (NOT expired) AS first_touch_rows
    FROM (
        SELECT *, if(user_pseudo_id IS NULL, local_day, max(local_day) OVER (PARTITION BY user_pseudo_id))
            < DATE '2025-01-03' AS expired
        FROM {DAILY})
    GROUP BY event_date"""

REPAIRED_EVENTS = f"""
    SELECT strftime(local_day, '%Y%m%d') AS event_date, event_timestamp, event_name, user_pseudo_id,
        coalesce(array_to_string(names, ','), '') AS param_keys,
        mended[list_position(names, 'ga_session_id')].int_value AS ga_session_id,
        mended[list_position(names, 'session_engaged')].string_value AS session_engaged, count(*) AS copies
    FROM (
        SELECT *, list_transform(firsts, lambda p: CASE
            WHEN p.key = 'ga_session_id' AND p.value.int_value IS NULL
                AND p.value.string_value SIMILAR TO '[0-9]{{1,18}}'
                OR p.key = 'session_engaged' AND p.value.int_value IS NOT NULL AND p.value.string_value IS NULL
            THEN struct_pack(
                string_value := CAST(p.value.int_value AS VARCHAR),
                int_value := TRY_CAST(p.value.string_value AS BIGINT),
                double_value := p.value.double_value)
            ELSE p.value END) AS mended
        FROM (
            SELECT *, list_transform(names, lambda name: list_filter(event_params, lambda p: p.key = name)[1]) AS firsts
            FROM (
                SELECT *, coalesce(list_sort(list_distinct(list_transform(event_params, lambda p: p.key))), []) AS names
                FROM {DAILY} WHERE year(local_day) BETWEEN 1970 AND 9999)))
    GROUP BY local_day, event_timestamp, event_name, user_id, user_pseudo_id, user_first_touch_timestamp,
        is_active_user, device, geo, traffic_source, names, mended"""

VISITOR_PROFILES = f"""
    SELECT user_pseudo_id, min(event_timestamp) AS first_us, max(event_timestamp) AS last_us,
        count(DISTINCT event_date) FILTER (is_active_user) AS active_days, count(DISTINCT stamp) AS sessions,
        {PAGE_VIEWS} AS page_views,
        first(medium ORDER BY event_timestamp, medium) FILTER (medium IS NOT NULL) AS first_medium,
        first(category ORDER BY event_timestamp DESC, category) FILTER (category IS NOT NULL) AS last_category,
        first(user_id ORDER BY event_timestamp DESC, user_id) FILTER (user_id <> '') AS last_account
    FROM {hits(_RESTATED, "user_pseudo_id IS NOT NULL")} GROUP BY user_pseudo_id"""
