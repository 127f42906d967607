"""An append-only log of closed intervals, for consumers such as alerts that cannot handle retractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock
from sitetally.operators.activity import to_activity
from sitetally.operators.live import interval_labels, with_bucket
from sitetally.plans.arguments import DEFAULT_MINUTES, validate_minutes
from sitetally.sinks.tables import table_location, read_path, replace_partitions
from sitetally.streaming.increments import SlicedTable, Tally
from sitetally.streaming.runner import read_intraday_stream, run_stream, stream_folder

TABLE = "closed_intervals"

_GROUP_KEYS = ("bucket", "category")
_MEASURES = ("AU", "PAGE_VIEW")


def closed_intervals_stream(
    spark: SparkSession,
    data_dir: str,
    minutes: int = DEFAULT_MINUTES,
    lateness: int = 60,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log each interval's users and page views by device category and return the logged totals per interval.

    An interval is emitted once event time is ``lateness`` minutes past its end. Events that arrive after that are
    appended as deltas in ``correction`` rows, so the totals are exact regardless of file arrival order.
    An event timestamped after its shard's date is counted in its own interval but does not close any interval.
    """
    minutes, lateness = validate_minutes(minutes), validate_minutes(lateness)
    output = storage.resolve_output_folder(spark, output)
    table = f"{TABLE}_{minutes}"
    path = table_location(output, table)
    state_dir = stream_folder(output, table)
    visitor_state = SlicedTable(
        f"{state_dir}/visitors", f"{state_dir}/journal", "bucket", _merge_visitors
    )

    has_valid_timestamp = clock.local_day("first_us") <= clock.parse_shard_date(
        F.col("event_date")
    )
    cutoff = F.when(
        has_valid_timestamp, F.col("first_us") - (minutes + lateness) * clock.MINUTE
    ).alias("closes_up_to")
    stream = with_bucket(
        to_activity(read_intraday_stream(spark, data_dir, every)), minutes
    )
    stream = stream.select(
        *_GROUP_KEYS, "user_pseudo_id", F.col("page_views").alias("PAGE_VIEW"), cutoff
    )

    def build_closed_filter(rows: DataFrame) -> Column:
        latest_cutoff = rows.select(F.max("closes_up_to")).first()[0]
        return (
            F.lit(False) if latest_cutoff is None else F.col("bucket") <= latest_cutoff
        )

    def to_log_entries(rows: DataFrame, is_correction: Column) -> DataFrame:
        return rows.select(
            *interval_labels(minutes),
            "category",
            *_MEASURES,
            is_correction.alias("correction"),
        )

    def emit_closed_intervals(deltas: DataFrame, batch_id: int) -> None:
        """Add the deltas to the pending state and write the closed intervals to the log.

        The state holds the totals not logged before its batch. Its latest row is never closed.
        """
        pending_state = Tally(f"{state_dir}/unlogged", batch_id)
        previous = pending_state.before(deltas)
        was_closed = build_closed_filter(previous)
        pending = pending_state.store(
            _sum_measures(
                previous.filter(~was_closed).unionByName(deltas), *_GROUP_KEYS
            )
        )
        entries = to_log_entries(
            pending.filter(build_closed_filter(pending)), was_closed
        )
        replace_partitions(entries.withColumn("batch", F.lit(batch_id)), path, "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with visitor_state.condensed(batch_df) as batch_visitors:
            if not visitor_state.has_journaled(batch_visitors, batch_id):
                emit_closed_intervals(
                    _compute_batch_deltas(
                        batch_visitors, visitor_state.touched_by(batch_visitors)
                    ),
                    batch_id,
                )
            visitor_state.add(batch_visitors, batch_id)

    run_stream(spark, stream.writeStream.foreachBatch(process_batch), state_dir, every)
    logged = read_path(
        spark,
        path,
        to_log_entries(
            stream.withColumn("AU", F.col("PAGE_VIEW")), F.lit(False)
        ).schema,
    )
    return logged.groupBy("fromTIME", "toTIME", "category").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def _sum_measures(rows: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _MEASURES if name in rows.columns]
    return rows.groupBy(*keys).agg(*sums, F.max("closes_up_to").alias("closes_up_to"))


def _merge_visitors(rows: DataFrame) -> DataFrame:
    return _sum_measures(rows, *_GROUP_KEYS, "user_pseudo_id")


def _compute_batch_deltas(
    batch_visitors: DataFrame, known_visitors: DataFrame
) -> DataFrame:
    """Return a batch's deltas per interval and category: all its page views, and users new to that group."""
    visitor_keys = [*_GROUP_KEYS, "user_pseudo_id"]
    rows = batch_visitors.unionByName(
        known_visitors.select(*visitor_keys, F.lit(True).alias("known")),
        allowMissingColumns=True,
    )
    rows = rows.groupBy(*visitor_keys).agg(
        *(F.max(name).alias(name) for name in ("PAGE_VIEW", "closes_up_to", "known"))
    )
    is_new = F.col("known").isNull() & F.col("user_pseudo_id").isNotNull()
    return _sum_measures(
        rows.filter(F.isnotnull("PAGE_VIEW")).withColumn("AU", is_new.cast("long")),
        *_GROUP_KEYS,
    )
