"""Activity rows: the flattened, re-aggregatable event format that reports read.

An activity row holds user and session IDs (``ID_COLUMNS``), dimension values and facts for the period from
``first_us`` to ``last_us``. Each event maps to one activity row, and :func:`aggregate_activity` combines
rows without affecting report results. A report therefore gives the same result from raw events, from a
snapshot shared by many reports, and from streaming increments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields, params

ID_COLUMNS = ("user_pseudo_id", "active_user", "session_id")
ATTRIBUTES = ("first_session", *fields.DIMENSIONS)

# The aggregate function for each fact column. An event without a session is never engaged.
FACT_AGGREGATORS = {
    "first_us": F.min,
    "last_us": F.max,
    "page_views": F.sum,
    "started": F.max,
    "engaged_us": F.min,
    "unengaged_us": F.min,
}


def to_activity(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one activity row per event that has parameters. Unused columns are pruned from the scan."""
    timestamp = clock.clamp_timestamp("event_timestamp")
    is_engaged = F.col("engaged") & F.col("session_id").isNotNull()
    flattened_df = events.filter(params.has_params()).select(
        "event_date",
        "user_pseudo_id",
        fields.active_user().alias("active_user"),
        fields.session_id().alias("session_id"),
        fields.is_first_session().alias("first_session"),
        *map(fields.dimension, fields.DIMENSIONS),
        timestamp.alias("first_us"),
        timestamp.alias("last_us"),
        fields.page_views().cast("long").alias("page_views"),
        fields.is_event("session_start").alias("started"),
        fields.is_engaged().alias("engaged"),
        *extra_cols,
    )
    first_us = F.col("first_us")
    return flattened_df.withColumns(
        {
            "engaged_us": F.when(is_engaged, first_us),
            "unengaged_us": F.when(~is_engaged, first_us),
        }
    )


def page_columns() -> list[Column]:
    """Return the extra activity columns that :func:`explode_pages` requires."""
    return [
        params.candidate_entries(fields.PAGE_LOCATION_KEY).alias("entries"),
        F.when(fields.is_engaged(), fields.raw_session_id()).alias("engaged_stamp"),
    ]


def explode_pages(activity: DataFrame) -> DataFrame:
    """Explode each event into one row per URL, as ``page``. Each row of a page_view event counts as one view."""
    url = F.col("entry.value.string_value")
    return (
        activity.withColumn("entry", F.explode_outer("entries"))
        .filter((F.col("entry.key") == fields.PAGE_LOCATION_KEY) & url.isNotNull())
        .withColumns(
            {
                "page": fields.strip_query_string(url),
                "page_views": F.least("page_views", F.lit(1)),
            }
        )
        .drop("entry", "entries")
    )


def to_page_activity(events: DataFrame) -> DataFrame:
    return explode_pages(to_activity(events, *page_columns()))


def started_session() -> Column:
    """Return the session ID if the activity row includes a session_start event, otherwise null."""
    return F.when(F.col("started"), F.col("session_id"))


def fact_aggregations(facts: Sequence[str] = tuple(FACT_AGGREGATORS)) -> list[Column]:
    return [FACT_AGGREGATORS[name](name).alias(name) for name in facts]


def aggregate_activity(
    activity: DataFrame,
    keys: Sequence[Column | str],
    facts: Sequence[str] = tuple(FACT_AGGREGATORS),
) -> DataFrame:
    """Aggregate activity rows by ``keys``.

    Partial aggregation runs before the shuffle, so each task emits only a few rows for a heavily
    skewed cookie or session.
    """
    return activity.groupBy(*keys).agg(*fact_aggregations(facts))


def exclude_cookies(events: DataFrame, cookies: DataFrame) -> DataFrame:
    """Filter out events from the given cookies. Events with a null cookie are kept.

    The cookies are staged, so Spark uses a broadcast join when they are few and a shuffle join otherwise.
    """
    join_key = "user_pseudo_id"
    return events.join(
        storage.stage(cookies.select(join_key)), join_key, "left_anti"
    ).select(events.columns)


def assert_unique_param_keys(events: DataFrame) -> DataFrame:
    """Return the events with a lazy assertion that fails the job if an event has a duplicate parameter key."""
    error_message = F.concat(
        F.lit("repeated parameter key in shard "),
        "event_date",
        F.lit(" at "),
        "event_timestamp",
    )
    return events.filter(
        F.assert_true(~params.has_repeated_key(), error_message).isNull()
    )
