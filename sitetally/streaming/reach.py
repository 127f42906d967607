"""Streaming estimate of the day's cumulative distinct users, with state size independent of the user count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitetally import storage
from sitetally.functions.aggregates import distinct_sketch
from sitetally.operators.activity import to_activity
from sitetally.plans.arguments import (
    DEFAULT_LIVE_DAY,
    DEFAULT_MINUTES,
    resolve_publish_day,
)
from sitetally.plans.catalog import resolve_request
from sitetally.plans.realtime import DEVICE
from sitetally.sinks.tables import has_table, create_empty_df, read_table, replace_table
from sitetally.sources.tables import filter_shard_range
from sitetally.streaming.runner import (
    read_intraday_stream,
    run_daily_stream,
    stream_folder,
)

TABLE = "users_so_far_live"


def _build_user_sketches(events_df: DataFrame, minutes: int) -> DataFrame:
    bucketed_df = DEVICE.bucketed(to_activity(events_df), minutes)
    return bucketed_df.groupBy(*DEVICE.keys).agg(
        distinct_sketch("user_pseudo_id").alias("users")
    )


def _estimate_cumulative_users(sketches_df: DataFrame, minutes: int) -> DataFrame:
    cumulative_sketch = F.hll_union_agg("users").over(
        Window.partitionBy("category").orderBy("bucket")
    )
    estimates_df = sketches_df.select(
        *DEVICE.keys, F.hll_sketch_estimate(cumulative_sketch).alias("users_so_far")
    )
    return DEVICE.finish(estimates_df, minutes).drop("fromTIME")


def real_users_approx_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the day's approximate cumulative users by device category as of the end of each completed interval.

    The state is one HyperLogLog sketch per interval and category. A late event is merged into its
    interval's sketch, which also corrects all later rows.
    """
    day = resolve_publish_day(day, output)
    _, arguments = resolve_request(DEVICE.name, (minutes,), day)
    minutes, output = arguments.minutes, storage.resolve_output_folder(spark, output)
    events_df = read_intraday_stream(spark, data_dir, every)

    def plan_stream(shard: str) -> tuple[DataStreamWriter, str]:
        folder = stream_folder(output, TABLE, shard, minutes)

        def publish(batch_df: DataFrame, batch_id: int) -> None:
            replace_table(
                _estimate_cumulative_users(
                    replace_table(batch_df, folder, "sketches"), minutes
                ),
                output,
                TABLE,
            )

        sketches_df = _build_user_sketches(
            filter_shard_range(events_df, shard, shard), minutes
        )
        return (
            sketches_df.writeStream.outputMode("complete").foreachBatch(publish),
            folder,
        )

    run_daily_stream(spark, plan_stream, day, every)
    if not has_table(spark, output, TABLE):
        return _estimate_cumulative_users(
            _build_user_sketches(create_empty_df(spark, events_df.schema), minutes),
            minutes,
        )
    return read_table(spark, output, TABLE)
