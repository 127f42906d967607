"""DuckDB subqueries over the input tables, shared by the ``sql`` modules alongside the jobs.

Those modules are reference implementations of each job, written for clarity rather than scale. They are
used only by tests to verify job output.
"""

from __future__ import annotations


def first_param_value(key: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value"


def hits(table: str, condition: str = "true") -> str:
    """Build a subquery for the events matching ``condition``, with derived columns."""
    return f"""(
    SELECT * FROM (
        SELECT *,
            make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS local_time,
            CAST(local_time AS DATE) AS local_day,
            CAST(date_trunc('week', local_time) AS DATE) AS week_start,
            coalesce(len(event_params), 0) > 0 AS has_params,
            if(is_active_user, user_pseudo_id, NULL) AS active_user,
            {first_param_value("ga_session_id")}.int_value AS stamp,
            user_pseudo_id || CAST(stamp AS VARCHAR) AS session_id,
            if(event_name = 'session_start', session_id, NULL) AS started_session,
            {first_param_value("ga_session_number")}.int_value AS session_number,
            {first_param_value("session_engaged")} AS engagement,
            coalesce(engagement['string_value'] = '1', false) AS engaged,
            list_filter(event_params, lambda p: p.key = 'page_location') AS addresses,
            string_split(addresses[1].value.string_value, '?')[1] AS page,
            if(event_name = 'page_view', coalesce(len(addresses), 0), 0) AS page_views,
            device.web_info.browser AS browser, device.category AS category,
            device.operating_system AS operating_system, geo.country AS country, geo.region AS region,
            traffic_source.medium AS medium, traffic_source.source AS source
        FROM {table})
    WHERE {condition})"""


def page_hits(hits_sql: str) -> str:
    """Build a subquery that unnests :func:`hits` into one row per non-null ``page_location`` entry."""
    return f"""(
    SELECT * REPLACE (
        string_split(address.value.string_value, '?')[1] AS page, if(event_name = 'page_view', 1, 0) AS page_views)
    FROM (SELECT *, unnest(addresses) AS address FROM {hits_sql})
    WHERE address.value.string_value IS NOT NULL)"""


def is_valid_date(expr: str) -> str:
    return f"coalesce({expr} SIMILAR TO '[0-9]{{8}}' AND year(try_strptime({expr}, '%Y%m%d')) >= 1, false)"


DAILY = hits("events_daily")
DAILY_WITH_PARAMS = hits("events_daily", "has_params")

ACTIVE_USERS = "count(DISTINCT active_user)"
PAGE_VIEWS = "CAST(sum(page_views) AS BIGINT)"
STARTED_SESSIONS = "count(DISTINCT started_session)"
SPAN = "(max(event_timestamp) - min(event_timestamp))"


def site_measures_sql(hits_sql: str, keys: str) -> str:
    """Aggregate the five site measures by ``keys``. ``SESSION_AVG_DUR`` is ``DURATION`` including null-session time."""
    return f"""(
    SELECT {keys}, min(local_time) AS first_time, max(local_time) AS last_time,
        {ACTIVE_USERS} AS AU, {PAGE_VIEWS} AS PAGE_VIEW, {STARTED_SESSIONS} AS SESSIONS,
        count(DISTINCT session_id) FILTER (engaged) AS ENGAGED_SESSIONS,
        sum(pause) FILTER (session_id IS NOT NULL) / 1e6 / nullif(count(DISTINCT session_id), 0) AS DURATION,
        sum(pause) / 1e6 / nullif(count(DISTINCT session_id), 0) AS SESSION_AVG_DUR
    FROM (
        SELECT *, event_timestamp - lag(event_timestamp, 1, event_timestamp)
            OVER (PARTITION BY {keys}, session_id ORDER BY event_timestamp) AS pause
        FROM {hits_sql})
    GROUP BY {keys})"""


LINES_WITH_STATUS = f"""(
    SELECT *, CASE
        WHEN line SIMILAR TO '\\s*' THEN 'blank'
        WHEN document IS NULL OR json_type(document) <> 'OBJECT' THEN 'malformed'
        WHEN NOT coalesce((document ->> 'event_timestamp') SIMILAR TO '-?[0-9]+', false)
            OR TRY_CAST(document ->> 'event_timestamp' AS BIGINT) IS NULL THEN 'bad_timestamp'
        WHEN NOT {is_valid_date("(document ->> 'event_date')")} THEN 'bad_date'
        WHEN coalesce(document ->> 'event_name', '') = '' THEN 'no_name'
        ELSE 'ok' END AS status
    FROM (SELECT *, TRY_CAST(line AS JSON) AS document FROM export_lines))"""
