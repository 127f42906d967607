"""Repair the data quality issues found by the audit, writing a new event store that reports can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields, params
from sitetally.operators.sizing import tasks_for_events
from sitetally.sinks.tables import replace_store, replace_table
from sitetally.sources import schema, tables

STORE = "repaired"
QUARANTINE = "unrepairable_events"


def repair_events(events: DataFrame) -> DataFrame:
    """Correct ``event_date``, normalize parameters and deduplicate events, counting occurrences in ``copies``.

    Parameters with a null key are dropped, the first entry per key is kept, and entries are sorted by key. A session
    ID sent as a string, or an engagement flag sent as an integer, is moved to the field that reports expect.

    Duplicates share a timestamp, so one range partitioning by time co-locates them and also limits the shards each
    task writes. Only events with a skewed timestamp, which would overfill a partition, are aggregated before a shuffle.
    """
    event_count = events.count()
    num_partitions = tasks_for_events(events.sparkSession, event_count)
    hot_keys = (
        events.groupBy("event_timestamp")
        .count()
        .filter(F.col("count") > event_count / num_partitions)
    )
    is_skewed = (
        F.col("event_timestamp")
        .isin([row.event_timestamp for row in hot_keys.collect()])
        .eqNullSafe(True)
    )
    range_partitioned = events.filter(~is_skewed).repartitionByRange(
        num_partitions, "event_timestamp"
    )
    return _repair_and_deduplicate(range_partitioned).unionByName(
        _repair_and_deduplicate(events.filter(is_skewed))
    )


def _repair_and_deduplicate(events: DataFrame) -> DataFrame:
    keys = F.col(params.KEYS)
    unique_params = F.filter(
        "event_params",
        lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
    )
    cleaned_params = F.coalesce(
        F.sort_array(F.transform(unique_params, _normalize_param_value)), F.array()
    )
    repaired = events.withColumns(
        {
            "event_date": clock.day_label("event_timestamp"),
            "event_params": cleaned_params,
        }
    )
    return repaired.groupBy(*schema.EVENT.names).agg(F.count("*").alias("copies"))


def event_store_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the repaired daily events to the data folder ``<output>/repaired`` and return their main fields.

    Events outside the local years 1970 to 9999 are quarantined unchanged in the ``unrepairable_events`` table.
    """
    output = storage.resolve_output_folder(spark, output)
    path = tables.store_path(output, STORE)
    if storage.is_same_path(spark, path, tables.table_path(data_dir, tables.DAILY)):
        raise ValueError(
            "the repaired store would replace its own input; choose another output"
        )
    events = tables.read_daily_events(spark, data_dir)
    has_valid_timestamp = F.col("event_timestamp").between(
        clock.start_of_day("19700101"), clock.MAX_TIMESTAMP
    )
    replace_table(events.filter(~has_valid_timestamp), output, QUARANTINE)
    return replace_store(
        repair_events(events.filter(has_valid_timestamp)), path
    ).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.array_join(params.KEYS, ",").alias("param_keys"),
        fields.raw_session_id().alias("ga_session_id"),
        params.string_param("session_engaged").alias("session_engaged"),
        "copies",
    )


def _normalize_param_value(entry: Column) -> Column:
    string_value = entry["value"]["string_value"]
    int_value = entry["value"]["int_value"]
    is_string_id = (
        (entry["key"] == "ga_session_id")
        & int_value.isNull()
        & string_value.rlike(r"\A[0-9]{1,18}\z")
    )
    is_numeric_flag = (entry["key"] == "session_engaged") & string_value.isNull()
    swapped = entry.withField("value.string_value", int_value.cast("string"))
    swapped = swapped.withField("value.int_value", string_value.try_cast("long"))
    return F.when(is_string_id | is_numeric_flag, swapped).otherwise(entry)
