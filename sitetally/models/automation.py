"""Score cookies for automated behaviour so that monitors and bots can be filtered out."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.operators.activity import (
    ID_COLUMNS,
    aggregate_activity,
    to_activity,
    exclude_cookies,
)
from sitetally.operators.measures import CORE_MEASURES, compute_measures
from sitetally.sinks.tables import replace_table
from sitetally.sources import tables

TABLE = "cookie_scores"
THRESHOLD = 0.6

# Events that a browser sends automatically; all others require user interaction.
PASSIVE_EVENTS = ("page_view", "session_start", "first_visit", "user_engagement")
# Keywords that identify bots, and weaker keywords that can also appear in regular browser names.
BOT_PATTERN = (
    r"(?i)headless|\bbot\b|googlebot|bingbot|crawler|spider|phantomjs|selenium"
)
SUSPECTED_BOT_PATTERN = r"(?i)bot\b|probe|monitor|phantom"

_USER_COL = "user_pseudo_id"


def build_cookie_features(events: DataFrame) -> DataFrame:
    """Return one row per cookie with volume, timing and interaction features.

    The ``events`` column counts distinct timestamps, so duplicate deliveries have no effect. Events are aggregated
    per cookie and clock hour, with active minutes stored as a bitmask, so a monitor is reduced to one row per hour.
    """
    timestamp_col = "instant"
    one = F.lit(1).cast("long")
    browser = fields.dimension("browser")
    is_interaction = ~F.lower("event_name").isin(*PASSIVE_EVENTS)
    bot_weight = (
        F.when(browser.rlike(BOT_PATTERN), 1.0)
        .when(browser.rlike(SUSPECTED_BOT_PATTERN), 0.125)
        .otherwise(0.0)
    )
    hourly_df = (
        events.filter(F.col(_USER_COL).isNotNull())
        .groupBy(
            _USER_COL, clock.clamp_timestamp("event_timestamp").alias(timestamp_col)
        )
        .agg(F.max(is_interaction).alias("interacts"), F.max(bot_weight).alias("tool"))
        .groupBy(_USER_COL, clock.bucket_start(timestamp_col, clock.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("events"),
            F.count_if("interacts").alias("interactions"),
            F.sum("tool").alias("from_tool"),
            F.bit_or(
                F.call_function("shiftleft", one, clock.local_minute(timestamp_col))
            ).alias("dial"),
        )
        .withColumn("minutes", F.bit_count("dial"))
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("events", "interactions", "from_tool", "minutes")
    ]
    daily_df = (
        hourly_df.repartition(_USER_COL)
        .groupBy(_USER_COL, clock.local_day("hour"))
        .agg(*sums, F.count("*").alias("hours"), F.bit_or("dial").alias("dial"))
    )
    # Expected number of distinct minute-of-hour values if the cookie were active at random times.
    expected_minutes = 60 * (1 - F.pow(59 / 60, F.sum("minutes")))
    return daily_df.groupBy(_USER_COL).agg(
        F.sum("events").alias("events"),
        F.count("*").alias("active_days"),
        F.avg("hours").alias("hours_per_day"),
        (F.sum("events") / F.sum("minutes")).alias("events_per_minute"),
        (F.bit_count(F.bit_or("dial")) / expected_minutes).alias("minute_variety"),
        (F.sum("interactions") / F.sum("events")).alias("interaction_share"),
        (F.sum("from_tool") / F.sum("events")).alias("tool_share"),
    )


def _scale_signal(
    value: Column, human_threshold: float, bot_threshold: float
) -> Column:
    """Scale linearly from 0 at ``human_threshold`` to 1 at ``bot_threshold``, clamped to [0, 1]."""
    return F.least(
        F.lit(1.0),
        F.greatest(
            F.lit(0.0), (value - human_threshold) / (bot_threshold - human_threshold)
        ),
    )


def _build_signals() -> dict[str, Column]:
    """Return each automation signal's strength from 0 to 1. A short visit can trigger only ``tool_browser``."""
    event_count = F.col("events")
    active_hours = F.col("hours_per_day") * F.col("active_days")
    events_per_interaction = event_count / (
        event_count * F.col("interaction_share") + 1
    )
    return {
        "never_sleeps": 0.9 * _scale_signal(F.col("hours_per_day"), 8, 20),
        "too_fast": 0.9
        * _scale_signal(F.col("events_per_minute"), 30, 120)
        * _scale_signal(event_count, 100, 500),
        "clockwork": 0.8
        * _scale_signal(F.col("minute_variety"), 0.5, 0.2)
        * _scale_signal(active_hours, 12, 24),
        "never_interacts": 0.5 * _scale_signal(events_per_interaction, 30, 150),
        "tool_browser": 0.8 * F.col("tool_share"),
    }


def score_cookies(events: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extend :func:`build_cookie_features` with a ``score`` from 0 to 1, an ``automated`` flag and ``reasons``.

    Signals are combined as independent probabilities (noisy-OR). Lack of interaction is not enough on its own,
    since some users only read.
    """
    signals = _build_signals()
    score = 1 - reduce(operator.mul, (1 - strength for strength in signals.values()))
    reasons = F.concat_ws(
        ",", *(F.when(strength >= 0.25, name) for name, strength in signals.items())
    )
    return build_cookie_features(events).withColumns(
        {"score": score, "automated": score >= threshold, "reasons": reasons}
    )


def without_automated(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events from flagged cookies before reporting. Events with a null cookie are kept."""
    return exclude_cookies(events, scores.filter("automated"))


def automated_traffic_detection(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the ``cookie_scores`` table with each cookie's features, automation score, flag and reasons."""
    scores = score_cookies(tables.read_daily_events(spark, data_dir), threshold)
    return replace_table(scores, storage.resolve_output_folder(spark, output), TABLE)


def automated_traffic_impact(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the five site measures per local day, split into ``automated`` and other traffic.

    Events are pre-aggregated per cookie, session and day before the join with flagged cookies, so a
    high-volume monitor does not skew the join.
    """
    events = tables.read_daily_events(spark, data_dir)
    flagged_df = storage.stage(
        score_cookies(events, threshold)
        .filter("automated")
        .select(_USER_COL, "automated")
    )
    daily_df = aggregate_activity(
        to_activity(events), [*ID_COLUMNS, clock.local_day("first_us").alias("day")]
    )
    labelled_df = daily_df.join(flagged_df, _USER_COL, "left").fillna(
        {"automated": False}
    )
    return compute_measures(labelled_df, ["day", "automated"]).select(
        "day", "automated", *CORE_MEASURES
    )
