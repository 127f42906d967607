"""Count the data quality issues and late arrivals that cause reports to drop or miscount events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields, params
from sitetally.plans.concurrency import side_by_side
from sitetally.sinks.tables import replace_table
from sitetally.sources import schema, tables

ORIGINS = {"daily": tables.DAILY, "intraday": tables.INTRADAY}


def _quality_checks() -> dict[str, Column]:
    engaged_key = "session_engaged"
    clamped_ts = clock.clamp_timestamp("event_timestamp")
    return {
        "no_params": ~F.coalesce(params.has_params(), F.lit(False)),
        "repeated_key": params.has_repeated_key(),
        "no_user": F.col("user_pseudo_id").isNull(),
        "no_session_id": fields.raw_session_id().isNull(),
        "engaged_as_number": params.int_param(engaged_key).isNotNull()
        & params.string_param(engaged_key).isNull(),
        "off_day": (clamped_ts != F.col("event_timestamp"))
        | (clock.day_label(clamped_ts) != F.col("event_date")),
    }


def flag_quality_issues(events_df: DataFrame) -> DataFrame:
    """Return each event's ``origin``, shard, timestamp, quality flags and two row hashes.

    The full ``event`` is included only if it has a duplicate parameter key. Rows are hashed as JSON because
    Spark's hash functions skip nulls, so (null, 'x') and ('x', null) would collide.
    """
    checks = _quality_checks()
    hashes = [F.xxhash64(F.lit(seed), "text").alias(f"hash_{seed}") for seed in (1, 2)]
    full_event = F.when(F.col("repeated_key"), F.struct(*events_df.columns)).alias(
        "event"
    )
    flagged_df = events_df.withColumns(
        {**checks, "text": F.to_json(F.struct(*schema.EVENT.names))}
    )
    return flagged_df.select(
        "origin", "event_date", "event_timestamp", *checks, *hashes, full_event
    )


def count_quality_issues(flagged_df: DataFrame) -> DataFrame:
    """Count events, duplicates and failures of each check per ``origin`` and shard.

    Takes the output of :func:`flag_quality_issues`. Duplicates are identified by timestamp and hashes, which
    avoids shuffling full events. Partial aggregation combines heavily duplicated rows before the shuffle.
    """
    checks = _quality_checks()
    narrow_df = flagged_df.drop("event")
    return (
        narrow_df.groupBy(*narrow_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("origin", "event_date")
        .agg(
            F.sum("copies").alias("events"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(
                F.sum(F.when(F.col(name), F.col("copies")).otherwise(0)).alias(name)
                for name in checks
            ),
        )
    )


def shard_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the daily and intraday shards before their metrics are published, overwriting ``shard_audit``.

    Fails if either input does not match the event schema. Events with a duplicate parameter key have an
    ambiguous value and are copied to ``repeated_key_events`` for inspection. Both tables are built from a
    single scan, so they stay consistent even while the intraday shard is receiving events.
    """
    source_dfs = []
    for origin, name in ORIGINS.items():
        path = tables.table_path(data_dir, name)
        tables.require_event_schema(spark, path)
        source_dfs.append(
            tables.read_events(spark, path).select(F.lit(origin).alias("origin"), "*")
        )
    events_df = reduce(DataFrame.unionByName, source_dfs)

    output = storage.resolve_output_folder(spark, output)
    with storage.scratch_folder(spark, "audit") as scratch:
        flagged_df = storage.stage(flag_quality_issues(events_df), scratch)
        repeated_key_df = flagged_df.filter("repeated_key").select("event.*")
        results = {
            "shard_audit": count_quality_issues(flagged_df),
            "repeated_key_events": repeated_key_df,
        }
        return side_by_side(
            spark, lambda name: replace_table(results[name], output, name), results
        )["shard_audit"]


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by local day and shard delay (``days_late``), with the cumulative share that has arrived.

    This shows how long a published day keeps changing, and therefore the lookback window a refresh needs.
    Events with an invalid shard date have null ``days_late`` and are counted last in the cumulative share.
    """
    day = clock.local_day(clock.clamp_timestamp("event_timestamp")).alias("day")
    day_window = Window.partitionBy("day")
    cumulative_window = day_window.orderBy(F.asc_nulls_last("days_late"))
    return (
        tables.read_daily_events(spark, data_dir)
        .groupBy(day, "event_date")
        .count()
        .groupBy(
            "day",
            F.datediff(clock.parse_shard_date(F.col("event_date")), "day").alias(
                "days_late"
            ),
        )
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "share_arrived",
            F.sum("events").over(cumulative_window) / F.sum("events").over(day_window),
        )
    )
