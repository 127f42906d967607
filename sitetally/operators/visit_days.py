"""Activity by visit day number: whether an event falls on a user's first, second or later visit day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitetally.functions import clock, periods
from sitetally.functions.aggregates import nulls_last
from sitetally.functions.clock import Grain
from sitetally.operators.groups import global_min

# The tenth and later visit days share one label.
MAX_NUMBERED_VISIT = 9
OVERFLOW_VISIT_LABEL = "10_over"

_MEASURES = ("AU", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")
_TIME_BLOCK_SIZE = 30 * clock.MINUTE


def user_shard_window(user_col: str) -> WindowSpec:
    """Return a per-user window ordered by shard. Apply it to rows pre-aggregated per shard, not to raw events."""
    return Window.partitionBy(user_col).orderBy("event_date")


def visit_label(visit_number: Column) -> Column:
    return F.when(visit_number > MAX_NUMBERED_VISIT, OVERFLOW_VISIT_LABEL).otherwise(
        visit_number.cast("string")
    )


def _build_markers(activity: DataFrame, opening_session: bool) -> DataFrame:
    """Build marker rows, tagged by ``role``, for session starts, first engagements and late-arriving events.

    Candidates are deduplicated by marker key, keeping the earliest event. Each distinct session start has its
    own key, and engaged events are keyed by session. With ``opening_session``, the earliest non-engaged event
    overall also produces an engagement marker if it belongs to a session.
    """
    columns = ("session_id", "active_user", "first_us", "event_date")

    def build_marker_key(role: str, condition: Column, *dedup_keys: str) -> Column:
        key_fields = [
            F.when(F.lit(name in dedup_keys), F.col(name)).alias(name)
            for name in columns
        ]
        return F.when(condition, F.struct(F.lit(role).alias("role"), *key_fields))

    marker_keys = F.array(
        build_marker_key(
            "start",
            F.col("started") & F.isnotnull("session_id"),
            "session_id",
            "active_user",
            "first_us",
        ),
        build_marker_key("engaged", F.lit(True), "session_id"),
        build_marker_key("shard", ~F.col("on_time"), "active_user", "event_date"),
    )
    sort_key = F.struct("first_us", *nulls_last("session_id", "active_user"))
    is_unengaged = (F.col("claim.role") == "engaged") & F.isnull("engaged_us")
    earliest_per_key = (
        activity.withColumn("claim", F.explode(marker_keys))
        .filter(F.isnotnull("claim"))
        .groupBy(F.xxhash64("claim").alias("hash"), "claim")
        .agg(
            F.min(F.when(~is_unengaged, sort_key)).alias("first"),
            F.min(F.when(is_unengaged, sort_key)).alias("opening"),
        )
    )
    opening = F.col("opening")
    is_opening_session = (
        (opening == global_min(earliest_per_key, "opening"))
        & ~opening["no_session_id"]
        & F.lit(opening_session)
    )
    marker_events = F.array_distinct(
        F.array("first", F.when(is_opening_session, opening))
    )
    markers = earliest_per_key.select(
        "claim", F.explode(marker_events).alias("mark")
    ).filter(F.isnotnull("mark"))
    return markers.select(
        "mark.first_us",
        "mark.active_user",
        "claim.role",
        F.col("claim.event_date").alias("filed_in"),
    )


def _aggregate_by_timestamp(activity: DataFrame, opening_session: bool) -> DataFrame:
    """Compute the measures, ``last_shard`` and ``shards`` per visitor and timestamp.

    Together, a visitor's ``shards`` arrays cover every shard that contains their events.

    Each timestamp is grouped as its own session window. Spark then partially aggregates before the shuffle but
    leaves the timestamp out of the shuffle key, so a visitor's ``block`` can be summed without a second shuffle.
    """
    event_day = clock.day_label("first_us")
    activity = activity.withColumn("on_time", F.col("event_date") == event_day)
    # Double the offset, since adjacent session windows would otherwise be merged.
    timestamp_window = F.session_window(
        F.timestamp_micros(2 * (F.col("first_us") - F.col("block"))), "1 microsecond"
    )
    shards = F.array("last_shard", "filed_in", F.when(F.col("on_time"), event_day))
    return (
        activity.select(
            "first_us", "active_user", "event_date", "on_time", "page_views"
        )
        .unionByName(
            _build_markers(activity, opening_session), allowMissingColumns=True
        )
        .withColumn("block", clock.bucket_start("first_us", _TIME_BLOCK_SIZE))
        .groupBy("block", "active_user", "filed_in", timestamp_window)
        .agg(
            *(F.max(name).alias(name) for name in ("first_us", "on_time")),
            F.max("event_date").alias("last_shard"),
            F.sum("page_views").alias("PAGE_VIEW"),
            F.count_if(F.col("role") == "start").alias("SESSIONS"),
            F.count_if(F.col("role") == "engaged").alias("ENGAGED_SESSIONS"),
        )
        .withColumn("shards", F.array_distinct(F.array_compact(shards)))
        .withColumn("AU", F.col("active_user").isNotNull().cast("long"))
    )


def aggregate_by_visit_count(
    activity: DataFrame, period_code: str, opening_session: bool = True
) -> DataFrame:
    """Aggregate event-level activity rows by period and visit day number.

    A visitor's visit days are the shards that contain their events; all inactive users are treated as a
    single visitor. Measures are computed per visitor and timestamp, attributed to the latest visit day
    with such an event, and then summed. ``AU`` therefore counts an active user once per distinct timestamp.
    Engaged sessions follow :func:`sitetally.operators.volumes.aggregate_volumes`.

    The window processes one row per visitor, shard, period and half hour, regardless of the visitor's event count.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
    # A timestamp's earlier shards contribute no measures, but are still ranked as visit days.
    is_last_shard = (F.col("event_date") == F.col("last_shard")).alias("counts")
    visit_days = (
        _aggregate_by_timestamp(activity, opening_session)
        .withColumn("event_date", F.explode_outer("shards"))
        .withColumn("period", periods.period_number(period_code, "first_us"))
        .groupBy(
            "block", "active_user", "filed_in", "event_date", is_last_shard, "period"
        )
        .agg(
            F.min("first_us").alias("first_us"),
            F.max("first_us").alias("last_us"),
            *sum_exprs,
        )
    )
    return (
        visit_days.withColumn(
            "visit_count",
            visit_label(F.dense_rank().over(user_shard_window("active_user"))),
        )
        .filter(F.col("counts"))
        .groupBy("visit_count", "period")
        .agg(*Grain.DAY.labels(F.min("first_us"), F.max("last_us")), *sum_exprs)
        .drop("period")
    )
