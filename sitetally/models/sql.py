"""DuckDB reference queries for the models' input data, used in tests."""

from __future__ import annotations

from sitetally.sources.sql import (
    DAILY,
    DAILY_WITH_PARAMS,
    STARTED_SESSIONS,
    site_measures_sql,
)

HOURLY_SESSIONS = f"""
    SELECT strftime(local_time, '%Y%m%d%H00') AS fromTIME, {STARTED_SESSIONS} AS SESSIONS FROM {DAILY} GROUP BY ALL"""

NEW_VISITORS = f"""
    SELECT user_pseudo_id, arrival,
        count(*) FILTER (session_number > 1 AND event_timestamp - arrival BETWEEN 1 AND 14 * 86400000000) > 0
            AS returned
    FROM (
        SELECT *, min(event_timestamp) FILTER (session_number = 1) OVER (PARTITION BY user_pseudo_id) AS arrival
        FROM {DAILY})
    WHERE user_pseudo_id IS NOT NULL AND arrival IS NOT NULL GROUP BY user_pseudo_id, arrival"""

# The $cookie parameter identifies the single automated cookie.
TRAFFIC_BY_AUTOMATION = f"""
    WITH labelled AS (
        SELECT *, local_day AS day, coalesce(user_pseudo_id = $cookie, false) AS automated FROM {DAILY_WITH_PARAMS})
    SELECT day, automated, AU, PAGE_VIEW, SESSIONS, ENGAGED_SESSIONS, DURATION
    FROM {site_measures_sql("labelled", "day, automated")}"""
