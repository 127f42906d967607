"""Scalability tests that check physical plans and per-task row counts from the Spark event log."""

import datetime as dt
import json
import random
import re
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sitetally import cli, storage
from sitetally.analyses import overviews
from sitetally.analyses import sql as analysis_sql
from sitetally.functions import clock
from sitetally.operators import sizing
from sitetally.operators.groups import with_group_totals
from sitetally.operators.navigation import rank_pages
from sitetally.reports import periods, ranges, realtime, suites, volumes
from sitetally.sinks.tables import OPEN_SHARDS
from sitetally.sources import tables
from sitetally.store import derived, erasure, repair, restatement
from sitetally.store import sql as store_sql
from sitetally.streaming import sessions
from tests.builders import (
    add_file,
    make_reexport,
    event,
    list_data_files,
    to_micros,
    write_tables,
)
from tests.comparing import assert_matches_sql

HOT_KEY_ROWS = 8000
EVENTS = 3 * HOT_KEY_ROWS

REPORTS = [
    periods.browser_period,
    periods.page_period,
    ranges.visitor_set,
    ranges.day_of_week_set,
    volumes.region_sum,
    volumes.page_sum,
    realtime.real_dashboard,
    realtime.real_region,
    realtime.real_session,
    realtime.real_visitor,
    realtime.real_conversions,
]
OTHER_JOBS = [periods.visit_count, *(job for job in cli.JOBS if job not in REPORTS)]


@dataclass
class JobMetrics:
    plans: str
    scanned_rows: int
    written_rows: int
    shuffled_rows: int
    most_shuffled_rows_in_a_task: int
    most_rows_shuffled_by_a_task: int


@pytest.fixture(scope="module")
def extra_settings(tmp_path_factory):
    """Simulate large tables by disabling broadcast joins and partition coalescing and lowering skew thresholds."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("log")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }


@pytest.fixture
def work_of(spark, extra_settings):
    (log_path,) = Path(extra_settings["spark.eventLog.dir"]).glob("local-*")

    def flush_and_get_log_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    def collect_metrics(build_df):
        with log_path.open() as log_file:
            log_file.seek(flush_and_get_log_size())
            build_df().write.format("noop").mode("overwrite").save()
            flush_and_get_log_size()
            log_entries = [
                json.loads(line)
                for line in log_file
                if line.startswith('{"Event"') and line.endswith("\n")
            ]
        task_metrics = [
            entry["Task Metrics"] for entry in log_entries if "Task Metrics" in entry
        ]
        return JobMetrics(
            "\n".join(
                entry.get("physicalPlanDescription", "") for entry in log_entries
            ),
            sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
            sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
            max(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
        )

    return collect_metrics


def skewed_events(day):
    """Generate three equal groups of events: one session on one page, duplicates of one row, and normal traffic."""
    rng = random.Random(1)
    event_names = ["page_view", "page_view", "session_start", "form_start", "sign_up"]

    def derive_event(row, offset_micros):
        return row | {
            "event_timestamp": row["event_timestamp"] + offset_micros,
            "event_name": rng.choice(event_names),
        }

    rows = [
        derive_event(event(day, "monitor", engaged=True), i * 10 * clock.SECOND)
        for i in range(HOT_KEY_ROWS)
    ]
    rows += [event(day, "copied")] * HOT_KEY_ROWS
    for i in range(HOT_KEY_ROWS):
        user = i % 100
        rows.append(
            derive_event(
                event(
                    day, f"user{user}", page=f"/{rng.randrange(9)}", user_id="shared"
                ),
                i * clock.SECOND,
            )
        )
    return rows


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    report_request = {
        "request_id": 1,
        "report": "visitor_SET",
        "args": ["20250101", "20250131"],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"), report_requests=[report_request]
    )
    daily_events = skewed_events("2025-01-10")
    rows_by_table = {
        "events_daily": daily_events,
        "events_intraday": skewed_events("2025-02-03"),
        "events_reexport": make_reexport("2025-01-12", *daily_events),
    }
    for table, rows in rows_by_table.items():
        for file_index in range(4):
            add_file(data_dir, table, rows[file_index::4])
    return data_dir


@pytest.fixture(scope="module")
def mixed_days(tmp_path_factory):
    """Write ``HOT_KEY_ROWS`` distinct events, four per cookie and timestamp, interleaving eight dates in one file."""

    def make_visit_events(index):
        time = f"2024-12-{index % 8 + 1:02} 10:{index // 60:02}:{index % 60:02}"
        return [event(time, f"user{index}", page=f"/{page}") for page in range(4)]

    events = [
        row for index in range(HOT_KEY_ROWS // 4) for row in make_visit_events(index)
    ]
    reexport_rows = make_reexport(
        "2024-12-20", *(row for row in events if row["event_date"] < "20241203")
    )
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        events_daily=events,
        events_reexport=reexport_rows,
    )


def assert_no_skew(metrics):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|EvalPython",
        metrics.plans,
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", metrics.plans
    )
    assert metrics.most_shuffled_rows_in_a_task < HOT_KEY_ROWS / 2


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_scans_events_once_without_skew(spark, skewed, work_of, job):
    metrics = work_of(lambda: job(spark, skewed))
    assert_no_skew(metrics)
    assert EVENTS <= metrics.scanned_rows < 1.1 * EVENTS


@pytest.mark.parametrize("job", OTHER_JOBS, ids=lambda job: job.__name__)
def test_hot_keys_do_not_cause_skew(spark, skewed, work_of, job):
    assert_no_skew(work_of(lambda: job(spark, skewed)))


@pytest.mark.parametrize(
    "job", [suites.report_suite_refresh, overviews.dimension_scorecard]
)
def test_null_user_and_session_keys_do_not_cause_skew(spark, tmp_path, work_of, job):
    def make_anonymous_event(index):
        dimensions = dict(
            zip(("browser", "category", "country", "medium"), f"{index:04}")
        )
        return event(
            f"2025-01-{index % 3 + 1:02} {index % 23:02}:00",
            None,
            None,
            is_active_user=False,
            **dimensions,
        )

    data_dir = write_tables(
        tmp_path, events_daily=map(make_anonymous_event, range(HOT_KEY_ROWS))
    )
    assert_no_skew(work_of(lambda: job(spark, data_dir)))


def test_repair_shuffles_each_event_once(spark, mixed_days, work_of):
    assert (
        work_of(lambda: repair.event_store_repair(spark, mixed_days)).shuffled_rows
        < 1.5 * HOT_KEY_ROWS
    )


def test_repair_parallelism_scales_with_event_count(
    spark, mixed_days, work_of, monkeypatch
):
    monkeypatch.setattr(sizing, "EVENTS_PER_TASK", 200)
    assert (
        work_of(
            lambda: repair.event_store_repair(spark, mixed_days)
        ).most_shuffled_rows_in_a_task
        < 300
    )


def test_repair_deduplicates_events_at_hot_and_normal_timestamps(spark, tmp_path):
    duplicates = [
        event(f"2025-01-01 10:{minute:02}", event_date=shard)
        for minute in range(60)
        for shard in ("1", "2")
    ]
    hot_timestamp_events = [
        event("2025-01-01 10:30", f"user{i % 3}") for i in range(60)
    ]
    data_dir = write_tables(tmp_path, events_daily=[*duplicates, *hot_timestamp_events])
    assert_matches_sql(
        repair.event_store_repair(spark, data_dir), data_dir, store_sql.REPAIRED_EVENTS
    )


def test_restatement_writes_shards_without_sort(spark, mixed_days, work_of):
    metrics = work_of(lambda: restatement.shard_restatement(spark, mixed_days).limit(0))
    assert metrics.written_rows == HOT_KEY_ROWS + HOT_KEY_ROWS / 4
    assert "Sort" not in metrics.plans


@pytest.mark.parametrize(
    "job", [overviews.visitor_all_periods, overviews.geo_device_subtotals]
)
def test_member_explode_parallelism_scales_with_event_count(
    spark, mixed_days, work_of, monkeypatch, job
):
    monkeypatch.setattr(sizing, "EVENTS_PER_TASK", HOT_KEY_ROWS // 40)
    metrics = work_of(lambda: job(spark, mixed_days))
    assert re.search(
        r"hashpartitioning\(part#\w+, 40\), REPARTITION_BY_NUM", metrics.plans
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (derived.event_params_flatten, 4 * HOT_KEY_ROWS),
        (derived.event_features, HOT_KEY_ROWS),
    ],
)
def test_flat_tables_are_written_without_sort_or_shuffle(
    spark, mixed_days, work_of, job, rows
):
    metrics = work_of(lambda: job(spark, mixed_days))
    assert (metrics.written_rows, metrics.shuffled_rows) == (rows, 0)
    assert "Sort" not in metrics.plans


def daily_visits(num_days):
    return [
        event(f"{dt.date(2025, 1, 1) + dt.timedelta(day)} 10:00")
        for day in range(num_days)
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (derived.event_params_flatten, store_sql.EVENT_PARAMS),
        (derived.event_features, store_sql.EVENT_FEATURES),
        (restatement.shard_restatement, store_sql.RESTATED_SHARDS),
        (erasure.dormant_visitor_erasure, store_sql.ERASED_SHARDS),
    ],
    ids=["parameters", "features", "restatement", "erasure"],
)
def test_shards_per_task_stay_below_open_writer_limit(
    spark, tmp_path, output, job, statement
):
    events = daily_visits(2 * OPEN_SHARDS)
    reexport_rows = make_reexport("2026-01-01", *events[:OPEN_SHARDS])
    data_dir = write_tables(
        tmp_path / "data", events_daily=events, events_reexport=reexport_rows
    )
    assert_matches_sql(job(spark, data_dir, output=output), data_dir, statement)
    # A task uses the same file name in every shard, so counting names gives the number of shards per task.
    assert (
        max(Counter(Path(path).name for path in list_data_files(output)).values())
        < OPEN_SHARDS
    )


def test_writing_by_shard_range_keeps_events_with_unexpected_shard_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sitetally.sinks.tables.OPEN_SHARDS", 4)
    events = [
        *daily_visits(7),
        *(
            event("2024-01-01 10:00", event_date=shard)
            for shard in (None, "", "1", "later")
        ),
    ]
    assert derived.event_params_flatten(
        spark, write_tables(tmp_path, events_daily=events)
    ).count() == 4 * len(events)


@pytest.mark.parametrize("threshold, shuffles", [("10m", 0), ("-1", 1)])
def test_erasure_shuffles_full_event_rows_at_most_once(
    spark, mixed_days, work_of, threshold, shuffles
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    metrics = work_of(lambda: erasure.dormant_visitor_erasure(spark, mixed_days))
    assert (
        len(
            set(
                re.findall(
                    r"\) Exchange\nInput .*event_params.*\nArguments: (.*?\))",
                    metrics.plans,
                )
            )
        )
        == shuffles
    )


def test_scorecard_parallelism_scales_with_event_count(
    spark, mixed_days, work_of, monkeypatch
):
    monkeypatch.setattr(sizing, "EVENTS_PER_TASK", HOT_KEY_ROWS // 40)
    scorecard_df = overviews.dimension_scorecard(spark, mixed_days)
    assert re.search(
        r"hashpartitioning\(part#\w+, 40\), REPARTITION_BY_NUM",
        work_of(lambda: scorecard_df).plans,
    )
    assert_matches_sql(scorecard_df, mixed_days, analysis_sql.DIMENSION_SCORECARD)


def test_scorecard_aggregation_parallelism_scales_with_event_count(
    spark, tmp_path, work_of, monkeypatch
):
    for file_index in range(40):
        add_file(
            tmp_path,
            tables.DAILY,
            [
                event("2025-01-10 10:00", f"user{file_index}.{user}")
                for user in range(200)
            ],
        )
    monkeypatch.setattr(sizing, "EVENTS_PER_TASK", 200)
    monkeypatch.setattr(
        overviews,
        "regroup",
        lambda rows, groups, tasks: rows.select("*", F.inline(groups)),
    )
    metrics = work_of(lambda: overviews.dimension_scorecard(spark, str(tmp_path)))
    # Each event has a distinct session and user, so an even split is 400 rows per task.
    assert metrics.most_rows_shuffled_by_a_task <= 800
    assert metrics.most_shuffled_rows_in_a_task < 600


def test_scorecard_explode_parallelism_scales_with_member_count(
    spark, mixed_days, work_of, monkeypatch
):
    monkeypatch.setattr(sizing, "MEMBERS_PER_TASK", HOT_KEY_ROWS // 2 // 50)
    scorecard_df = overviews.dimension_scorecard(spark, mixed_days)
    assert re.search(
        r"hashpartitioning\(part#\w+, 50\), REPARTITION_BY_NUM",
        work_of(lambda: scorecard_df).plans,
    )
    assert_matches_sql(scorecard_df, mixed_days, analysis_sql.DIMENSION_SCORECARD)
    assert scorecard_df.sparkSession is spark


def test_session_with_parallelism_inherits_caller_config_without_modifying_it(spark):
    spark = spark.newSession()
    spark.conf.set("fs.example.endpoint", "here")
    original_conf = spark.conf.getAll
    parallelism_conf = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.minPartitionNum": "99",
    }
    assert (
        sizing.session_with_parallelism(spark, 99).conf.getAll
        == original_conf | parallelism_conf
    )
    assert spark.conf.getAll == original_conf


def test_visit_count_shuffles_fewer_than_three_rows_per_two_events(
    spark, sample, work_of
):
    metrics = work_of(lambda: periods.visit_count(spark, sample))
    assert metrics.shuffled_rows < 1.5 * tables.read_daily_events(spark, sample).count()
    assert "ObjectHashAggregate" not in metrics.plans


@pytest.mark.parametrize(
    "job", [sessions.live_sessions_stream, sessions.engaged_sessions_stream]
)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, work_of, job):
    def make_engaged_event(time, user):
        return event(time, user, to_micros(time) // clock.SECOND, engaged=True)

    def measure_last_batch(days):
        data_dir = str(tmp_path / f"data{days}")
        output = str(tmp_path / f"output{days}")
        history = [
            make_engaged_event(f"2025-01-{31 - day:02} 10:00", f"user{user}")
            for day in range(days)
            for user in range(20)
        ]
        add_file(data_dir, "events_intraday", history)
        job(spark, data_dir, output)
        add_file(
            data_dir,
            "events_intraday",
            [make_engaged_event("2025-01-31 10:05", "last")],
        )
        metrics = work_of(lambda: job(spark, data_dir, output).limit(0))
        return metrics.scanned_rows, metrics.written_rows

    assert measure_last_batch(30) == measure_last_batch(1)


def test_pagerank_iterations_do_not_shuffle_edges(spark, work_of):
    num_pages = 150
    endpoint_exprs = (
        f"string(id div {num_pages}) AS from_page",
        f"string(id % {num_pages}) AS to_page",
    )
    edges_df = spark.range(num_pages**2).selectExpr(
        *endpoint_exprs, f"1 + pmod(xxhash64(id), 1 + id % {num_pages}) AS moves"
    )
    metrics = work_of(lambda: rank_pages(edges_df, tolerance=1e-6))
    # Indexing both endpoints and partitioning the edges takes three shuffles; each iteration adds only per-page rows.
    assert metrics.shuffled_rows < 4.5 * num_pages**2


def test_group_totals_join_splits_skewed_partition(spark, work_of):
    skewed_df = storage.stage(
        spark.range(EVENTS, numPartitions=8).withColumn(
            "key", F.least("id", F.lit(100))
        )
    )
    metrics = work_of(lambda: with_group_totals(skewed_df, "key", F.sum("id")))
    assert "skew=true" in metrics.plans
    assert_no_skew(metrics)


def test_report_prunes_partitions_and_columns(spark, tmp_path, work_of):
    events = [event(f"2025-01-{day:02} 10:00") for day in range(1, 11)] * 10
    events_df = tables.read_daily_events(
        spark, write_tables(tmp_path / "plain", events_daily=events)
    )
    events_df.write.partitionBy("event_date").parquet(
        tables.table_path(tmp_path, tables.DAILY)
    )
    metrics = work_of(
        lambda: ranges.search_engine_set(spark, str(tmp_path), "20250102", "20250103")
    )
    assert metrics.scanned_rows == 2 * 10 + 1
    assert "In(traffic_source.medium, [brandsearch,organic])" in metrics.plans
    (read_schema,) = set(re.findall("ReadSchema: .*event_params.*", metrics.plans))
    assert not re.search("string_value|double_value|device|geo|event_name", read_schema)
