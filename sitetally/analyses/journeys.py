"""User journey analyses: funnels, sessionization, conversions and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields, params
from sitetally.operators.activity import to_activity
from sitetally.operators.components import connected_components
from sitetally.operators.funnels import compute_funnel
from sitetally.operators.groups import with_group_totals
from sitetally.operators.sessions import sessionise_by_inactivity
from sitetally.plans.arguments import validate_minutes
from sitetally.sources import tables


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each ordered funnel step (start, form start, sign-up) by their first device category."""
    sessions = compute_funnel(
        tables.read_daily_events(spark, data_dir),
        "session_start",
        "form_start",
        "sign_up",
        "category",
    )
    return (
        sessions.groupBy("category")
        .agg(
            F.count("*").alias("started"),
            F.count_if("advanced").alias("reached_form"),
            F.count_if("converted").alias("signed_up"),
        )
        .withColumn("signup_rate", F.col("signed_up") / F.col("started"))
    )


def visits_by_inactivity(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events, starting a new visit after more than ``minutes`` of inactivity.

    Unlike source sessions, visits include events with no session ID and are not extended by idle tabs.
    """
    return sessionise_by_inactivity(
        tables.read_daily_events(spark, data_dir),
        validate_minutes(minutes) * clock.MINUTE,
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cookie to an identity group of cookies transitively linked by shared signed-in accounts.

    The group ID is its smallest cookie ID. Each account's cookies are linked to the smallest of them rather
    than pairwise, so even an account shared by all users adds only one edge per cookie.
    """
    user_col = "user_pseudo_id"
    events = tables.read_daily_events(spark, data_dir).filter(
        F.col(user_col).isNotNull()
    )
    with storage.scratch_folder(spark, "identities") as scratch_dir:
        user_accounts = storage.stage(
            events.select(user_col, fields.account_id().alias("account")).distinct(),
            scratch_dir,
        )
        links = user_accounts.filter(F.col("account").isNotNull())
        anchors = storage.stage(
            links.groupBy("account").agg(F.min(user_col).alias("anchor")), scratch_dir
        )
        components = connected_components(
            links.join(anchors, "account").select(user_col, "anchor"), scratch_dir
        )

        anchor_accounts = anchors.select(F.col("anchor").alias(user_col), "account")
        cookies = storage.stage(
            user_accounts.select(user_col)
            .unionByName(anchor_accounts, allowMissingColumns=True)
            .groupBy(user_col)
            .agg(F.count("account").alias("anchored"))
            .join(components.withColumnRenamed("node", user_col), user_col, "left")
            .select(
                user_col, F.coalesce("root", user_col).alias("group_id"), "anchored"
            ),
            scratch_dir,
        )
        size_aggs = [F.count("*").alias("cookies"), F.sum("anchored").alias("accounts")]
        cookies_with_totals = with_group_totals(cookies, "group_id", *size_aggs)
        return storage.stage(
            cookies_with_totals.select(user_col, "group_id", "cookies", "accounts")
        )


def cross_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active cookies (``AU``) and distinct ``people``, as resolved by :func:`visitor_identity_groups`.

    ``overcount`` is the fraction by which the cookie-based reports overstate the number of people.
    """
    user_col = "user_pseudo_id"
    return (
        to_activity(tables.read_daily_events(spark, data_dir).filter("is_active_user"))
        .select(user_col, clock.week_start("first_us").alias("week_start"))
        .distinct()
        .join(visitor_identity_groups(spark, data_dir), user_col)
        .groupBy("week_start")
        .agg(F.count("*").alias("AU"), F.count_distinct("group_id").alias("people"))
        .withColumn("overcount", (F.col("AU") - F.col("people")) / F.col("people"))
    )


def channel_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion counts and total value (``worth``) per week and first-touch channel.

    Conversions are messages, consultation calls, sign-ups and direct joins. Within each group, events are
    deduplicated by name, timestamp and cookie, keeping the highest value. Values are summed as decimals
    with a scale of 6, so the total does not depend on row order.
    """
    keys = [
        clock.week_start(clock.clamp_timestamp("event_timestamp")).alias("week_start"),
        fields.dimension("medium"),
    ]
    counts = [
        F.count_if(fields.is_event(event)).alias(measure)
        for measure, event in fields.CONVERSIONS.items()
    ]
    return (
        tables.read_daily_events(spark, data_dir)
        .filter(F.col("event_name").isin(*fields.CONVERSIONS.values()))
        .groupBy(*keys, "event_name", "event_timestamp", "user_pseudo_id")
        .agg(
            F.max(params.double_param("value").try_cast("decimal(24,6)")).alias("value")
        )
        .groupBy("week_start", "medium")
        .agg(
            *counts,
            F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("worth"),
        )
    )
