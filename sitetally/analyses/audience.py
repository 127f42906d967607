"""Audience analyses: visit frequency, rolling active users, cohort retention and week-over-week change.

Events are pre-aggregated per user and day or week before any window function runs, so window partition
size is bounded by the date range rather than by a cookie's event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock
from sitetally.operators.activity import started_session, to_activity
from sitetally.operators.measures import compute_measures
from sitetally.operators.visit_days import user_shard_window, visit_label
from sitetally.sources import tables

ROLLING_DAYS = (1, 7, 28)

_USER_COL = "user_pseudo_id"


def _read_active_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity for active users, with the filter pushed down to the scan."""
    return to_activity(
        tables.read_daily_events(spark, data_dir).filter(
            F.col("is_active_user") & F.isnotnull(_USER_COL)
        )
    )


def user_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit number, previous visit date, page views and sessions per active user and date shard."""
    user_days = (
        _read_active_user_activity(spark, data_dir)
        .groupBy(_USER_COL, "event_date", started_session().alias("started_session"))
        .agg(F.sum("page_views").alias("page_views"))
        .groupBy(_USER_COL, "event_date")
        .agg(
            F.sum("page_views").alias("PAGE_VIEW"),
            F.count("started_session").alias("SESSIONS"),
        )
    )
    visit_number = F.row_number().over(user_shard_window(_USER_COL))
    return user_days.select(
        _USER_COL,
        "event_date",
        visit_number.alias("visit_number"),
        visit_label(visit_number).alias("visit_count"),
        F.lag("event_date").over(user_shard_window(_USER_COL)).alias("previous_date"),
        "PAGE_VIEW",
        "SESSIONS",
    )


def visit_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly visit-count report with distinct user and session counts in each row.

    Visit numbers are computed on one row per user and date shard, then joined back on those keys. This
    avoids the skew of sending all of a cookie's sessions to a single task.
    """
    group_keys = ["week_start", "visit_count"]
    join_keys = [_USER_COL, "event_date"]
    session_views = storage.stage(
        _read_active_user_activity(spark, data_dir)
        .groupBy(
            *join_keys,
            clock.week_start("first_us").alias("week_start"),
            started_session().alias("session_id"),
        )
        .agg(F.sum("page_views").alias("page_views"))
    )
    user_days = (
        session_views.select(*join_keys)
        .distinct()
        .withColumn(
            "visit_count",
            visit_label(F.row_number().over(user_shard_window(_USER_COL))),
        )
    )
    return (
        session_views.join(user_days, join_keys)
        .groupingSets(
            [[*group_keys, _USER_COL], [*group_keys, "session_id"]],
            *group_keys,
            _USER_COL,
            "session_id",
        )
        .agg(
            F.when(F.grouping(_USER_COL) == 0, F.sum("page_views")).alias("page_views")
        )
        .groupBy(*group_keys)
        .agg(
            F.count(_USER_COL).alias("AU"),
            F.sum("page_views").alias("PAGE_VIEW"),
            F.count("session_id").alias("SESSIONS"),
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trailing 1-, 7- and 28-day active user counts for each local day with active users.

    Each user is counted through their most recent active day. Users can therefore be aggregated by day
    and gap to their next active day, and only those few counts need exploding over the following days.
    ``stickiness`` is daily active users divided by active users in the longest window.
    """
    max_window_days = max(ROLLING_DAYS)
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy(_USER_COL).orderBy("day")), "day"
    )
    return (
        _read_active_user_activity(spark, data_dir)
        .select(_USER_COL, clock.local_day("first_us").alias("day"))
        .distinct()
        .select("day", F.least(gap_days, F.lit(max_window_days)).alias("away"))
        .groupBy("day", "away")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("away") - 1)))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("users"))).alias(f"AU_{days}")
                for days in ROLLING_DAYS
            )
        )
        .filter(F.col("AU_1").isNotNull())
        .withColumn("stickiness", F.col("AU_1") / F.col(f"AU_{max_window_days}"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first active week and compute retention ``week_offset`` weeks later."""
    return (
        _read_active_user_activity(spark, data_dir)
        .select(_USER_COL, clock.week_start("first_us").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(_USER_COL)))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def channel_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly active users and started sessions with the previous week, by first-touch channel.

    A channel present in only one of the two weeks gets zeros for the other. Weeks with no events are omitted.
    """
    keys = ["week_start", "medium"]
    measure_cols = ["AU", "SESSIONS"]
    activity = to_activity(tables.read_daily_events(spark, data_dir)).withColumn(
        "week_start", clock.week_start("first_us")
    )
    current = storage.stage(
        compute_measures(activity, keys).select(*keys, *measure_cols)
    )
    previous = current.withColumn(
        "week_start", F.date_add("week_start", 7)
    ).withColumnsRenamed({name: f"previous_{name}" for name in measure_cols})
    combined = current.unionByName(previous, allowMissingColumns=True)
    return (
        combined.groupBy(*keys)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in combined.columns
                if name not in keys
            )
        )
        .join(current.select("week_start").distinct(), "week_start", "left_semi")
        .withColumn(
            "AU_change", F.try_divide(F.col("AU") - F.col("previous_AU"), "previous_AU")
        )
    )
