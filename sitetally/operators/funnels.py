"""Ordered three-step funnel analysis that avoids sorting or joining entire sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitetally.functions import clock, fields
from sitetally.functions.aggregates import nulls_last
from sitetally.operators.sessions import to_session_events


def _is_between_entry_and_goal(step_col: str, window: WindowSpec) -> Column:
    """Check whether a step's timestamp is between the first entry and the last goal in the window."""
    return F.col(step_col).between(
        F.min("entry.instant").over(window), F.max("last_goal").over(window)
    )


def compute_funnel(
    events: DataFrame,
    entry: str,
    step: str,
    goal: str,
    dimension: str,
    bucket_size: int = clock.MINUTE,
) -> DataFrame:
    """Return one row per session with an ``entry`` event, including the ``dimension`` value of its earliest entry.

    The session has ``advanced`` if a ``step`` event follows that entry, and ``converted`` if a ``goal``
    event follows such a step. Events with equal timestamps count as being in order.

    Events are bucketed by time, and individual steps are checked only within their bucket. If entry and goal are
    in different buckets and any step lies between them, so does the first or last step of some bucket.
    The session window therefore processes one row per bucket, and the result does not depend on ``bucket_size``.
    """
    timestamp = F.col("event_timestamp")
    funnel_events = to_session_events(
        events.filter(F.col("event_name").isin(entry, step, goal))
    ).select(
        "session_id",
        clock.bucket_number(clock.clamp_timestamp(timestamp), bucket_size).alias(
            "block"
        ),
        F.when(
            fields.is_event(entry),
            F.struct(timestamp.alias("instant"), *nulls_last(dimension)),
        ).alias("entry"),
        F.when(fields.is_event(step), timestamp).alias("step"),
        F.when(fields.is_event(goal), timestamp).alias("last_goal"),
    )
    boundary_aggs = [
        F.min("entry").alias("entry"),
        F.max("last_goal").alias("last_goal"),
    ]
    buckets_df = (
        funnel_events.groupBy("block", "session_id", "step")
        .agg(*boundary_aggs)
        .withColumn(
            "within",
            _is_between_entry_and_goal(
                "step", Window.partitionBy("block", "session_id")
            ),
        )
        .groupBy("block", "session_id")
        .agg(
            *boundary_aggs,
            F.min("step").alias("first"),
            F.max("step").alias("last"),
            F.bool_or("within").alias("within"),
        )
    )
    session_window = Window.partitionBy("session_id")
    return (
        buckets_df.withColumn(
            "converts",
            F.col("within")
            | _is_between_entry_and_goal("first", session_window)
            | _is_between_entry_and_goal("last", session_window),
        )
        .groupBy("session_id")
        .agg(
            F.min("entry").alias("entry"),
            (F.max("last") >= F.min("entry.instant")).alias("advanced"),
            F.bool_or("converts").alias("converted"),
        )
        .filter(F.col("entry").isNotNull())
        .select("session_id", f"entry.{dimension}", "advanced", "converted")
        .fillna(False)
    )
