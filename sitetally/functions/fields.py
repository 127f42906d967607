"""Definitions of an event's user, session and page fields, shared by all jobs.

String comparisons are exact: no trimming, case folding or Unicode normalisation. For duplicate parameter
keys the first entry is used, except that every ``page_location`` entry counts as a page view.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitetally.functions import params

# The event parameter that holds the full page URL.
PAGE_LOCATION_KEY = "page_location"

# Maps each basic report dimension to its field path in the event schema.
DIMENSIONS = {
    "browser": "device.web_info.browser",
    "category": "device.category",
    "operating_system": "device.operating_system",
    "country": "geo.country",
    "region": "geo.region",
    "medium": "traffic_source.medium",
    "source": "traffic_source.source",
}

# Maps each conversion measure to the event name it counts.
CONVERSIONS = {
    "MESSAGES": "message_send",
    "CONSULT_CALLS": "consult_call",
    "SIGN_UPS": "sign_up",
    "DIRECT_JOINS": "direct_join",
}


def dimension(name: str) -> Column:
    return F.col(DIMENSIONS[name]).alias(name)


def is_event(event_name: str) -> Column:
    return F.col("event_name") == event_name


def active_user() -> Column:
    """Return ``user_pseudo_id`` if the source marks the user as active, otherwise null."""
    return F.when(F.col("is_active_user"), F.col("user_pseudo_id"))


def raw_session_id() -> Column:
    """Return the source's ``ga_session_id``, which is not unique across users."""
    return params.int_param("ga_session_id")


def session_id() -> Column:
    """Concatenate ``user_pseudo_id`` and ``ga_session_id`` without a separator; null if either is missing.

    Different pairs can collide on the same string and are then treated as one session, so jobs must not
    assume that a session belongs to a single user.
    """
    return F.concat("user_pseudo_id", raw_session_id().cast("string"))


def session_number() -> Column:
    """Return the user's 1-based session number."""
    return params.int_param("ga_session_number")


def is_first_session() -> Column:
    return session_number().eqNullSafe(1)


def visitor_type(first_session: Column, returning_label: str = "Return") -> Column:
    """Return 'New' for a user's first session, otherwise ``returning_label`` (even if the session number is null)."""
    return F.when(first_session, "New").otherwise(returning_label)


def is_engaged() -> Column:
    """Return whether the session was engaged when the event was sent; never null."""
    return params.string_param("session_engaged").eqNullSafe("1")


def page_views() -> Column:
    """Count a page_view event's ``page_location`` entries, including null values; 0 for other events."""
    return F.when(
        is_event("page_view"), params.entry_count(PAGE_LOCATION_KEY)
    ).otherwise(0)


def strip_query_string(url: Column) -> Column:
    """Return the part of the URL before the first '?'."""
    return F.substring_index(url, "?", 1)


def page() -> Column:
    """Return the event's first page URL without its query string."""
    return strip_query_string(params.string_param(PAGE_LOCATION_KEY))


def account_id() -> Column:
    """Return the signed-in account id, or null. Empty strings, which the export sometimes contains, become null."""
    return F.nullif("user_id", F.lit(""))
