"""Flattened tables derived from the nested events, for consumers that need a flat schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields, params
from sitetally.operators.sessions import summarise_sessions
from sitetally.sinks.tables import split_by_shard_range, replace_shards, replace_table
from sitetally.sources import tables


def _read_events_by_shard_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily events split by shard range for a partitioned write. Shard discovery scans only ``event_date``."""
    events_df = tables.read_daily_events(spark, data_dir)
    observation = Observation()
    dates_df = events_df.select("event_date").observe(
        observation, F.collect_set("event_date").alias("shards")
    )
    dates_df.write.format("noop").mode("overwrite").save()
    return split_by_shard_range(events_df, observation.get["shards"])


def event_params_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``event_params``, partitioned by shard: one row per parameter entry, including duplicates and nulls."""
    event_cols = ("event_date", "event_timestamp", "event_name", "user_pseudo_id")
    params_df = (
        _read_events_by_shard_range(spark, data_dir)
        .select(*event_cols, F.posexplode("event_params").alias("param_index", "entry"))
        .select(
            *event_cols,
            "param_index",
            F.col("entry.key").alias("param_key"),
            "entry.value.*",
        )
    )
    return replace_shards(
        params_df, storage.resolve_output_folder(spark, output), "event_params"
    )


def event_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``event_features``, partitioned by shard: the derived report columns for each event with parameters."""
    features_df = (
        _read_events_by_shard_range(spark, data_dir)
        .filter(params.has_params())
        .select(
            "event_date",
            "event_name",
            clock.local_time(clock.clamp_timestamp("event_timestamp")).alias(
                "local_time"
            ),
            fields.active_user().alias("active_user"),
            fields.session_id().alias("session_id"),
            fields.is_engaged().alias("engaged"),
            fields.page().alias("page"),
            fields.page_views().alias("page_views"),
            fields.visitor_type(fields.is_first_session()).alias("newVSreturn"),
            *map(fields.dimension, fields.DIMENSIONS),
        )
    )
    return replace_shards(
        features_df, storage.resolve_output_folder(spark, output), "event_features"
    )


def session_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``sessions``: one row per session across all shards, with duration, counts, landing and exit page."""
    sessions_df = summarise_sessions(tables.read_daily_events(spark, data_dir))
    return replace_table(
        sessions_df, storage.resolve_output_folder(spark, output), "sessions"
    )
