"""Session summaries and inactivity-based sessionisation, with no breakdown by day or dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions import clock, fields


def to_session_events(events: DataFrame) -> DataFrame:
    """Flatten the events that have a session ID. Unused columns are pruned from the scan."""
    return events.select(
        fields.session_id().alias("session_id"),
        "event_timestamp",
        "event_name",
        fields.page().alias("page"),
        fields.page_views().alias("page_views"),
        fields.is_engaged().alias("engaged"),
        *map(fields.dimension, fields.DIMENSIONS),
    ).filter(F.col("session_id").isNotNull())


def is_page_view() -> Column:
    """Return whether a row from :func:`to_session_events` is a page view with a non-null page."""
    return fields.is_event("page_view") & F.col("page").isNotNull()


def span_micros() -> Column:
    """Return an aggregate expression for the microseconds between a group's first and last event."""
    return clock.elapsed_micros(F.min("event_timestamp"), F.max("event_timestamp"))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time bounds, counts, first engagement time, and landing and exit pages.

    Landing and exit pages use min and max rather than a sorted list, so they are partially aggregated
    before the shuffle, like the counts. Timestamp ties are broken by page.
    """
    page_view = F.when(is_page_view(), F.struct("event_timestamp", "page"))
    return (
        to_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("start_us"),
            F.max("event_timestamp").alias("end_us"),
            (span_micros() / clock.SECOND).alias("duration_seconds"),
            F.count("*").alias("events"),
            F.sum("page_views").alias("page_views"),
            F.bool_or(fields.is_event("session_start")).alias("started"),
            F.min(F.when(F.col("engaged"), F.col("event_timestamp"))).alias(
                "engaged_us"
            ),
            F.min(page_view)["page"].alias("landing_page"),
            F.max(page_view)["page"].alias("exit_page"),
        )
    )


def sessionise_by_inactivity(events: DataFrame, gap_us: int) -> DataFrame:
    """Return one row per user and visit, where more than ``gap_us`` microseconds of inactivity ends a visit.

    Events are bucketed into time blocks of length ``gap_us``. A block cannot span two visits, so events are
    pre-aggregated per block before any shuffle, and the windows process block-level rows even for a
    high-volume cookie.

    ``source_sessions`` counts a visit's distinct raw session IDs (``stamp``). Each ID is counted in its first
    block within the visit: the one whose previous block with that ID, if any, precedes the visit.
    """
    user_col = "user_pseudo_id"
    agg_exprs = [
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
    ]
    blocks = (
        events.filter(F.col(user_col).isNotNull())
        .select(
            user_col,
            clock.bucket_number(clock.clamp_timestamp("event_timestamp"), gap_us).alias(
                "block"
            ),
            fields.raw_session_id().alias("stamp"),
            F.col("event_timestamp").alias("start_us"),
            F.col("event_timestamp").alias("end_us"),
            F.lit(1).alias("events"),
            fields.page_views().alias("page_views"),
        )
        .groupBy(user_col, "stamp", "block")
        .agg(*agg_exprs)
        .withColumn(
            "stamp_seen",
            F.lag("block").over(Window.partitionBy(user_col, "stamp").orderBy("block")),
        )
        .groupBy(user_col, "block", "stamp_seen")
        .agg(*agg_exprs, F.count("stamp").alias("stamps"))
    )

    user_window = Window.partitionBy(user_col).orderBy(
        "block", "start_us", "stamp_seen"
    )
    inactivity_us = clock.elapsed_micros(
        F.max("end_us").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        "start_us",
    )
    is_new_source_session = F.col("stamp_seen").isNull() | (
        F.col("stamp_seen") < F.col("first_block")
    )
    return (
        blocks.withColumn("opens", F.coalesce(inactivity_us > gap_us, F.lit(True)))
        .withColumn(
            "first_block",
            F.max(F.when(F.col("opens"), F.col("block"))).over(user_window),
        )
        .groupBy(user_col, "first_block")
        .agg(
            *agg_exprs,
            F.sum(F.when(is_new_source_session, F.col("stamps")).otherwise(0)).alias(
                "source_sessions"
            ),
        )
        .drop("first_block")
    )
