"""Streaming versions of the five near-real-time reports, written to tables named ``<report>_live``.

After each micro-batch a table matches the batch report over the events received so far: an interval
is emitted once a later one has events, and late events update it. Each stream covers one day, which bounds
its state. Unless ``day`` is given, a stream with an ``output`` rolls over to the next local day after midnight.
If ``connection`` provides JDBC options, the table is also synced to that database.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sitetally import storage
from sitetally.operators import live
from sitetally.operators.activity import to_activity
from sitetally.plans import realtime
from sitetally.plans.arguments import DEFAULT_LIVE_DAY, resolve_publish_day
from sitetally.plans.catalog import build, resolve_request
from sitetally.reports.database import copy_reports
from sitetally.sinks.tables import has_table, create_empty_df, read_table, replace_table
from sitetally.sources.tables import filter_shard_range
from sitetally.streaming import increments
from sitetally.streaming.runner import (
    read_intraday_stream,
    run_daily_stream,
    stream_folder,
)

LIVE_MINUTES = 120


def _panel_writer(
    panel: realtime.Panel,
    bucketed_df: DataFrame,
    folder: str,
    publish: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes the running counts to ``publish`` after each micro-batch."""
    if panel.counting:
        merge_visits = partial(live.visits, keys=panel.keys)
        visits_table = increments.SlicedTable(
            f"{folder}/visits", f"{folder}/journal", "bucket", merge_visits
        )
        stream_df = bucketed_df.select(merge_visits(bucketed_df).columns)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with visits_table.condensed(batch_df) as updates_df:
                updated_counts_df = panel.count(visits_table.add(updates_df, batch_id))
            publish(
                increments.Tally(f"{folder}/counts", batch_id).replace_buckets(
                    updated_counts_df
                )
            )

    else:
        stream_df = increments.sightings(bucketed_df, panel.keys, panel.measures)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            publish(
                increments.add_new_sightings(
                    batch_df, batch_id, folder, panel.keys, panel.measures
                )
            )

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_panel(
    panel: realtime.Panel,
    spark: SparkSession,
    data_dir: str,
    minutes: int | None,
    day: str | None,
    output: str | None,
    every: str | None,
    connection: Mapping[str, str] | None,
) -> DataFrame:
    """Update a panel's table from the intraday event stream and return the stored table."""
    day = resolve_publish_day(day, output, connection)
    report, arguments = resolve_request(panel.name, (minutes,), day)
    events_df = read_intraday_stream(spark, data_dir, every)
    table_name = f"{panel.name}_live"
    output = storage.resolve_output_folder(spark, output)

    def publish(counts_df: DataFrame) -> None:
        copy_reports(
            {
                table_name: replace_table(
                    panel.finish(counts_df, arguments.minutes), output, table_name
                )
            },
            connection,
        )

    def plan_stream(shard: str) -> tuple[DataStreamWriter, str]:
        folder = stream_folder(output, table_name, shard, arguments.minutes)
        bucketed_df = panel.bucketed(
            to_activity(filter_shard_range(events_df, shard, shard)), arguments.minutes
        )
        return _panel_writer(panel, bucketed_df, folder, publish), folder

    run_daily_stream(spark, plan_stream, day, every)
    if not has_table(spark, output, table_name):
        return build(report, create_empty_df(spark, events_df.schema), arguments)
    return report.in_order(read_table(spark, output, table_name))


def real_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream counts of users, page views and started sessions per completed hour."""
    return stream_panel(
        realtime.DASHBOARD, spark, data_dir, None, day, output, every, connection
    )


def real_device_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = LIVE_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream user counts by device category per completed interval."""
    return stream_panel(
        realtime.DEVICE, spark, data_dir, minutes, day, output, every, connection
    )


def real_region_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = LIVE_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream home-country user counts by region per completed interval."""
    return stream_panel(
        realtime.REGION, spark, data_dir, minutes, day, output, every, connection
    )


def real_session_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = LIVE_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream counts of started sessions per completed interval."""
    return stream_panel(
        realtime.SESSION, spark, data_dir, minutes, day, output, every, connection
    )


def real_visitor_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = LIVE_MINUTES,
    day: str | None = DEFAULT_LIVE_DAY,
    output: str | None = None,
    every: str | None = None,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream user, page view and session counts and session duration for new and returning visitors."""
    return stream_panel(
        realtime.VISITOR, spark, data_dir, minutes, day, output, every, connection
    )
