"""Page analyses: top pages, landing pages and navigation flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.functions.aggregates import mean_seconds, nulls_last
from sitetally.operators.activity import to_page_activity
from sitetally.operators.groups import with_group_totals
from sitetally.operators.navigation import count_transitions, rank_pages
from sitetally.operators.sessions import is_page_view, to_session_events, span_micros
from sitetally.sources import tables


def top_pages_daily(spark: SparkSession, data_dir: str, pages: int = 10) -> DataFrame:
    """Return the most viewed pages per local day, with their active users and ``share`` of the day's views.

    The daily total is included as a row with a null page, which ranks first. One ranking window then yields both
    the total and the top pages, and Spark applies the rank limit in each task before the shuffle.
    """
    views = to_page_activity(
        tables.read_daily_events(spark, data_dir).filter(fields.is_event("page_view"))
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("PAGE_VIEW"), F.asc_nulls_first("page")
    )
    return (
        views.groupBy(clock.local_day("first_us").alias("day"), "page", "active_user")
        .agg(F.count("*").alias("views"))
        .groupingSets([["day", "page"], ["day"]], "day", "page")
        .agg(F.sum("views").alias("PAGE_VIEW"), F.count("active_user").alias("AU"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= pages + 1)
        .withColumn(
            "share",
            F.col("PAGE_VIEW") / F.max("PAGE_VIEW").over(Window.partitionBy("day")),
        )
        .filter(F.col("position") > 1)
        .select(
            "day",
            (F.col("position") - 1).alias("page_rank"),
            "page",
            "PAGE_VIEW",
            "AU",
            "share",
        )
    )


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count, engagement rate and mean duration by the page and channel of the first page view."""
    landing_candidate = F.when(
        is_page_view(), F.struct("event_timestamp", "page", *nulls_last("medium"))
    )
    return (
        to_session_events(tables.read_daily_events(spark, data_dir))
        .groupBy("session_id")
        .agg(
            F.min(landing_candidate).alias("landing"),
            F.bool_or("engaged").alias("engaged"),
            span_micros().alias("span"),
        )
        .filter(F.col("landing").isNotNull())
        .groupBy(
            F.col("landing.page").alias("landing_page"),
            F.col("landing.medium").alias("medium"),
        )
        .agg(
            F.count("*").alias("SESSIONS"),
            F.count_if("engaged").alias("ENGAGED_SESSIONS"),
            (F.count_if("engaged") / F.count("*")).alias("engagement_rate"),
            mean_seconds(F.col("span"), F.count("*")).alias("DURATION"),
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page transition counts and their ``share`` per source page; a null ``to_page`` marks a session exit."""
    transitions = storage.stage(
        count_transitions(tables.read_daily_events(spark, data_dir))
    )
    transitions_with_totals = with_group_totals(
        transitions, "from_page", F.sum("moves").alias("total")
    )
    return transitions_with_totals.select(
        *transitions.columns, (F.col("moves") / F.col("total")).alias("share")
    )


def page_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the page transition graph. Scores sum to 1."""
    return rank_pages(
        count_transitions(tables.read_daily_events(spark, data_dir)), damping
    )
