"""DuckDB reference queries for testing each exact analysis with its default arguments."""

from __future__ import annotations

from sitetally.reports.sql import CONVERSION_COUNTS, WEEKDAY
from sitetally.sources.sql import (
    ACTIVE_USERS,
    DAILY,
    DAILY_WITH_PARAMS,
    PAGE_VIEWS,
    SPAN,
    STARTED_SESSIONS,
    first_param_value,
    site_measures_sql,
    hits,
    page_hits,
)

_ACTIVE_USER_EVENTS = hits("events_daily", "has_params AND active_user IS NOT NULL")
_SESSION_EVENTS = hits("events_daily", "session_id IS NOT NULL")

_VISITS = f"""(
    SELECT *, CAST(dense_rank() OVER (PARTITION BY active_user ORDER BY event_date) AS INTEGER) AS visit_number,
        if(visit_number > 9, '10_over', CAST(visit_number AS VARCHAR)) AS visit_count
    FROM {_ACTIVE_USER_EVENTS})"""

USER_VISIT_DAYS = f"""
    SELECT user_pseudo_id, event_date, visit_number, visit_count,
        lag(event_date) OVER (PARTITION BY user_pseudo_id ORDER BY event_date) AS previous_date,
        {PAGE_VIEWS} AS PAGE_VIEW, {STARTED_SESSIONS} AS SESSIONS
    FROM {_VISITS} GROUP BY user_pseudo_id, event_date, visit_number, visit_count"""

VISIT_COUNT_DISTINCT = f"""
    SELECT week_start, visit_count, {ACTIVE_USERS} AS AU, {PAGE_VIEWS} AS PAGE_VIEW, {STARTED_SESSIONS} AS SESSIONS
    FROM {_VISITS} GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""
    WITH seen AS (SELECT DISTINCT active_user, local_day FROM {_ACTIVE_USER_EVENTS})
    SELECT day, {ACTIVE_USERS} FILTER (local_day = day) AS AU_1, {ACTIVE_USERS} FILTER (local_day > day - 7) AS AU_7,
        {ACTIVE_USERS} AS AU_28, AU_1 / AU_28 AS stickiness
    FROM (SELECT DISTINCT local_day AS day FROM seen) JOIN seen ON local_day BETWEEN day - 27 AND day
    GROUP BY day"""

COHORT_RETENTION = f"""
    WITH seen AS (SELECT *, min(week_start) OVER (PARTITION BY active_user) AS cohort_week FROM {_ACTIVE_USER_EVENTS}),
    cohorts AS (SELECT cohort_week, {ACTIVE_USERS} AS cohort_size FROM seen GROUP BY ALL)
    SELECT cohort_week, CAST((week_start - cohort_week) // 7 AS INTEGER) AS week_offset,
        {ACTIVE_USERS} AS users, cohort_size, users / cohort_size AS retention
    FROM seen JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_offset, cohort_size"""

CHANNEL_WEEK_OVER_WEEK = f"""
    WITH seen AS {DAILY_WITH_PARAMS}
    SELECT shown AS week_start, medium,
        {ACTIVE_USERS} FILTER (seen.week_start = shown) AS AU,
        {STARTED_SESSIONS} FILTER (seen.week_start = shown) AS SESSIONS,
        {ACTIVE_USERS} FILTER (seen.week_start < shown) AS previous_AU,
        {STARTED_SESSIONS} FILTER (seen.week_start < shown) AS previous_SESSIONS,
        (AU - previous_AU) / nullif(previous_AU, 0) AS AU_change
    FROM (SELECT DISTINCT week_start AS shown FROM seen) JOIN seen ON seen.week_start BETWEEN shown - 7 AND shown
    GROUP BY shown, medium"""

_FORMATS = {
    code: code.replace("%F", "%Y-%m-%d").replace("%D", "%m/%d/%y")
    for code in ("%F", "%F%H", "%D%H", "%H", "%M", "%m", "%Y", "%V", "%U")
}
_PERIODS = ", ".join(
    f"strftime(local_time, '{pattern}')" for pattern in _FORMATS.values()
)

VISITOR_ALL_PERIODS = f"""
    WITH coded AS (
        SELECT *, unnest({list(_FORMATS)}) AS code, unnest([{_PERIODS}]) AS period FROM {DAILY_WITH_PARAMS})
    SELECT code, period, AU, SESSION_AVG_DUR FROM {site_measures_sql("coded", "code, period")}"""

DIMENSION_SCORECARD = f"""
    WITH stacked AS (
        SELECT *, unnest(['browser', 'category', 'operating_system', 'country', 'medium', 'source']) AS dimension,
            unnest([browser, category, operating_system, country, medium, source]) AS value
        FROM {DAILY_WITH_PARAMS})
    SELECT dimension, value, AU, PAGE_VIEW, SESSIONS, ENGAGED_SESSIONS, DURATION
    FROM {site_measures_sql("stacked", "dimension, value")}"""

GEO_DEVICE_SUBTOTALS = f"""
    SELECT CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(region) = 1 THEN 'country' ELSE 'region' END
            AS geo_level,
        grouping(category) = 0 AS by_category, country, region, category,
        {ACTIVE_USERS} AS AU, {PAGE_VIEWS} AS PAGE_VIEW, {STARTED_SESSIONS} AS SESSIONS
    FROM {DAILY_WITH_PARAMS} GROUP BY ROLLUP (country, region), ROLLUP (category) HAVING count(*) > 0"""

WEEKDAY_HOUR_PROFILE = f"""
    WITH counts AS (
        SELECT date_trunc('hour', local_time) AS clock_hour, {ACTIVE_USERS} AS users, {PAGE_VIEWS} AS views
        FROM {DAILY_WITH_PARAMS} GROUP BY ALL)
    SELECT {WEEKDAY} AS DayOfweek, strftime(local_time, '%H') AS hour, CAST(count(*) AS INTEGER) AS days,
        avg(coalesce(users, 0)) AS AU, avg(coalesce(views, 0)) AS PAGE_VIEW
    FROM range(TIMESTAMP '2024-12-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR) calendar(local_time)
    LEFT JOIN counts ON clock_hour = local_time GROUP BY ALL"""

TOP_PAGES_DAILY = f"""
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY PAGE_VIEW DESC, page) AS INTEGER) AS page_rank,
        page, PAGE_VIEW, AU, PAGE_VIEW / sum(PAGE_VIEW) OVER (PARTITION BY day) AS share
    FROM (
        SELECT local_day AS day, page, count(*) AS PAGE_VIEW, {ACTIVE_USERS} AS AU
        FROM {page_hits(hits("events_daily", "event_name = 'page_view'"))} GROUP BY ALL)
    QUALIFY page_rank <= 10"""

LANDING_PAGES = f"""
    WITH seen AS {_SESSION_EVENTS},
    landings AS (
        SELECT DISTINCT ON (session_id) session_id, page AS landing_page, medium FROM seen
        WHERE event_name = 'page_view' AND page IS NOT NULL ORDER BY event_timestamp, page, medium NULLS LAST),
    sessions AS (SELECT session_id, bool_or(engaged) AS engaged, {SPAN} AS span FROM seen GROUP BY session_id)
    SELECT landing_page, medium, count(*) AS SESSIONS, count(*) FILTER (engaged) AS ENGAGED_SESSIONS,
        count(*) FILTER (engaged) / count(*) AS engagement_rate, sum(span) / 1e6 / count(*) AS DURATION
    FROM landings JOIN sessions USING (session_id) GROUP BY landing_page, medium"""

PAGE_TRANSITIONS = f"""
    SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM (
        SELECT page AS from_page, lead(page) OVER (PARTITION BY session_id ORDER BY event_timestamp, page) AS to_page
        FROM (
            SELECT DISTINCT session_id, event_timestamp, page FROM {_SESSION_EVENTS}
            WHERE event_name = 'page_view' AND page IS NOT NULL))
    GROUP BY from_page, to_page"""

SIGNUP_FUNNEL = f"""
    WITH seen AS {_SESSION_EVENTS},
    entries AS (
        SELECT DISTINCT ON (session_id) session_id, event_timestamp AS entered, category FROM seen
        WHERE event_name = 'session_start' ORDER BY event_timestamp, category NULLS LAST),
    forms AS (
        SELECT session_id, min(event_timestamp) AS reached FROM seen JOIN entries USING (session_id)
        WHERE event_name = 'form_start' AND event_timestamp >= entered GROUP BY session_id),
    signups AS (
        SELECT session_id, min(event_timestamp) AS signed FROM seen JOIN forms USING (session_id)
        WHERE event_name = 'sign_up' AND event_timestamp >= reached GROUP BY session_id)
    SELECT category, count(*) AS started, count(reached) AS reached_form, count(signed) AS signed_up,
        count(signed) / count(*) AS signup_rate
    FROM entries LEFT JOIN forms USING (session_id) LEFT JOIN signups USING (session_id) GROUP BY category"""

VISITS_BY_INACTIVITY = f"""
    WITH paused AS (
        SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
            AS pause
        FROM {hits("events_daily", "user_pseudo_id IS NOT NULL")}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
            AS visit
        FROM paused)
    SELECT user_pseudo_id, min(event_timestamp) AS start_us, max(event_timestamp) AS end_us, count(*) AS events,
        {PAGE_VIEWS} AS page_views, count(DISTINCT stamp) AS source_sessions
    FROM numbered GROUP BY user_pseudo_id, visit"""

IDENTITY_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_pseudo_id, nullif(user_id, '') AS account FROM events_daily
        WHERE user_pseudo_id IS NOT NULL),
    reachable(user_pseudo_id, origin) AS (
        SELECT user_pseudo_id, user_pseudo_id FROM links
        UNION
        SELECT far.user_pseudo_id, origin FROM reachable
        JOIN links near USING (user_pseudo_id) JOIN links far USING (account)),
    grouped AS (SELECT user_pseudo_id, min(origin) AS group_id FROM reachable GROUP BY ALL),
    sizes AS (
        SELECT group_id, count(DISTINCT user_pseudo_id) AS cookies, count(DISTINCT account) AS accounts
        FROM grouped JOIN links USING (user_pseudo_id) GROUP BY ALL)
    SELECT user_pseudo_id, group_id, cookies, accounts FROM grouped JOIN sizes USING (group_id)"""

CROSS_DEVICE_USERS = f"""
    SELECT week_start, {ACTIVE_USERS} AS AU, count(DISTINCT group_id) AS people, (AU - people) / people AS overcount
    FROM {_ACTIVE_USER_EVENTS} JOIN ({IDENTITY_GROUPS}) USING (user_pseudo_id) GROUP BY week_start"""

CHANNEL_CONVERSIONS = f"""
    SELECT week_start, medium, {CONVERSION_COUNTS}, CAST(coalesce(sum(value), 0) AS DOUBLE) AS worth
    FROM (
        SELECT week_start, medium, event_name, event_timestamp, user_pseudo_id,
            max(TRY_CAST({first_param_value("value")}.double_value AS DECIMAL(24, 6))) AS value
        FROM {DAILY} WHERE event_name IN ('message_send', 'consult_call', 'sign_up', 'direct_join') GROUP BY ALL)
    GROUP BY week_start, medium"""

# Exact reference values for the approximate analyses.

EXACT_PAGE_USERS = f"""
    SELECT page, week_start, {PAGE_VIEWS} AS PAGE_VIEW, {ACTIVE_USERS} AS AU, count(DISTINCT session_id) AS SESSIONS
    FROM {page_hits(DAILY_WITH_PARAMS)} GROUP BY ALL"""

EXACT_USER_ROLLUP = f"""
    SELECT grain, period_start, medium, count(DISTINCT local_day) AS days, {ACTIVE_USERS} AS AU
    FROM (
        SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
            unnest([local_day, week_start, CAST(date_trunc('month', local_day) AS DATE), NULL]) AS period_start
        FROM {_ACTIVE_USER_EVENTS})
    GROUP BY ALL"""

SORTED_SESSION_LENGTHS = f"""
    SELECT category, list(span / 1e6 ORDER BY span) AS lengths
    FROM (SELECT category, {SPAN} AS span FROM {_SESSION_EVENTS} GROUP BY category, session_id) GROUP BY category"""

ITEM_COUNTS = f"""
    SELECT kind, item, count(*) AS events, CAST(sum(count(*)) OVER (PARTITION BY kind) AS BIGINT) AS total
    FROM (SELECT unnest(['user', 'page']) AS kind, unnest([user_pseudo_id, page]) AS item FROM {DAILY})
    WHERE item IS NOT NULL GROUP BY kind, item"""

PAGE_VALUES = f"""
    WITH conversions AS (
        SELECT user_pseudo_id, event_timestamp AS converted, event_name,
            coalesce(max(amount) FILTER (isfinite(amount)), 0) AS worth
        FROM (SELECT *, {first_param_value("value")}.double_value AS amount FROM events_daily)
        WHERE user_pseudo_id IS NOT NULL AND event_name IN ('sign_up', 'direct_join') GROUP BY ALL),
    views AS (
        SELECT DISTINCT user_pseudo_id AS viewer, event_timestamp AS viewed, page
        FROM {DAILY} WHERE event_name = 'page_view' AND page IS NOT NULL),
    paths AS (
        SELECT *, count(*) OVER path AS steps, row_number() OVER (path ORDER BY viewed, page) AS step
        FROM conversions LEFT JOIN views
            ON viewer = user_pseudo_id AND viewed BETWEEN converted - 30 * 86400000000 AND converted
        WINDOW path AS (PARTITION BY user_pseudo_id, converted, event_name))
    SELECT page, count(DISTINCT (user_pseudo_id, converted, event_name)) AS conversions,
        sum(if(step = 1, worth, 0)) AS first_worth, sum(if(step = steps, worth, 0)) AS last_worth,
        sum(worth / steps) AS shared_worth
    FROM paths GROUP BY page"""

TRAFFIC_ALERTS = f"""
    WITH counts AS (
        SELECT local_day, dimension, value, count(*) AS views
        FROM (
            SELECT local_day, unnest(['site', 'medium', 'browser', 'page']) AS dimension,
                unnest([NULL, medium, browser, page]) AS value
            FROM {page_hits(DAILY)} WHERE event_name = 'page_view')
        GROUP BY ALL),
    grid AS (
        SELECT DATE '2024-12-29' + CAST(days AS INTEGER) AS day, CAST(weeks AS INTEGER) AS weeks, dimension, value
        FROM range(34) d(days), range(5) w(weeks), (SELECT DISTINCT dimension, value FROM counts))
    SELECT *, if(PAGE_VIEW > expected, 'surge', 'drop') AS alert
    FROM (
        SELECT day, g.dimension, g.value, max(coalesce(views, 0)) FILTER (weeks = 0) AS PAGE_VIEW,
            median(coalesce(views, 0)) FILTER (weeks > 0) AS expected
        FROM grid g LEFT JOIN counts c
            ON local_day = day - 7 * weeks AND c.dimension = g.dimension AND c.value IS NOT DISTINCT FROM g.value
        GROUP BY ALL)
    WHERE abs(PAGE_VIEW - expected) > greatest(10, expected / 2)"""
