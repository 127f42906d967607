"""Tests for store job outputs, idempotent reruns and recovery after failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.reports import volumes
from sitetally.sinks.progress import Progress
from sitetally.sinks.tables import table_location, read_path, read_table
from sitetally.sources import schema, tables
from sitetally.store import (
    audit,
    backfill,
    derived,
    erasure,
    profiles,
    repair,
    restatement,
    sql,
    upsert,
)
from tests.builders import (
    add_file,
    make_reexport,
    event,
    list_data_files,
    param,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def get_rewritten_partitions(table_path, files_before):
    """Return the values of the partitions with files added or removed since the ``files_before`` listing."""
    return {
        path.split("/")[0].split("=")[1]
        for path in list_data_files(table_path) ^ files_before
    }


def test_audit_quarantines_events_with_duplicate_keys(spark, messy, output):
    duplicate_count = (
        audit.shard_quality_audit(spark, messy, output)
        .agg(F.sum("repeated_key"))
        .first()[0]
    )
    quarantined_df = read_table(spark, output, "repeated_key_events")
    assert quarantined_df.columns == ["origin", *schema.EVENT.names]
    assert quarantined_df.count() == duplicate_count > 0


def test_audit_distinguishes_rows_differing_only_in_null_position(spark, tmp_path):
    events = [
        event("2025-01-01", country=None, region="x"),
        event("2025-01-01", country="x", region=None),
    ]
    assert (
        audit.shard_quality_audit(spark, write_tables(tmp_path, events_daily=events))
        .first()
        .repeated_rows
        == 0
    )


def test_audit_rejects_schema_mismatch(spark, messy, tmp_path):
    overrides = {
        "device": F.col("device").dropFields("web_info.browser"),
        "event_timestamp": F.lit("noon"),
    }
    tables.read_daily_events(spark, messy).withColumns(overrides).write.parquet(
        tables.table_path(tmp_path, tables.DAILY)
    )
    with pytest.raises(
        schema.SchemaMismatch,
        match="event_timestamp is string.*device.web_info.browser is missing",
    ):
        audit.shard_quality_audit(spark, str(tmp_path))


def test_audit_and_report_handle_extreme_timestamps(spark, tmp_path):
    events = [
        event("2025-01-01", event_timestamp=ts) for ts in (2**63 - 1, -(2**63))
    ] + [event("2025-01-01")]
    data_dir = write_tables(tmp_path, events_daily=events)
    assert audit.shard_quality_audit(spark, data_dir).first().off_day == 2
    days = sorted(
        row.fromTIME for row in volumes.browser_sum(spark, data_dir).collect()
    )
    assert days == ["000101010000", "202501010000", "999912310000"]


RERUN_CASES = {
    restatement.shard_restatement: (
        f"restated/{tables.DAILY}.parquet",
        {"20250102", "20250103", "20250105"},
    ),
    upsert.browser_report_upsert: (
        f"table={upsert.TABLE}",
        {f"{day}0000" for day in (20241230, 20250103, 20250105)},
    ),
    profiles.visitor_profile_upsert: (f"table={profiles.TABLE}", None),
    derived.event_features: ("table=event_features", None),
    derived.event_params_flatten: ("table=event_params", None),
    repair.event_store_repair: (f"{repair.STORE}/{tables.DAILY}.parquet", None),
}


@pytest.mark.parametrize("job", RERUN_CASES, ids=lambda job: job.__name__)
def test_rerun_handles_added_changed_and_emptied_shards(spark, tmp_path, output, job):
    unchanged = event("2025-01-01 10:00")
    duplicated = event("2025-01-03 10:00")
    deleted = event("2024-12-30 10:00", "gone", event_date="20250102")
    table_subdir, expected_partitions = RERUN_CASES[job]
    job(
        spark,
        write_tables(
            tmp_path / "before", events_daily=[unchanged, deleted, duplicated]
        ),
        output=output,
    )
    files_before = list_data_files(f"{output}/{table_subdir}")

    data_dir = write_tables(
        tmp_path / "after",
        events_daily=[
            unchanged,
            duplicated,
            duplicated,
            event("2025-01-05 10:00", "new"),
        ],
    )
    for output_dir in (output, tmp_path / "fresh"):
        job(spark, data_dir, output=str(output_dir))
    assert_same_rows(
        *(
            collect_rows(spark.read.parquet(f"{output_dir}/{table_subdir}"))
            for output_dir in (output, tmp_path / "fresh")
        )
    )
    assert (
        expected_partitions is None
        or get_rewritten_partitions(f"{output}/{table_subdir}", files_before)
        == expected_partitions
    )


def test_shard_versions_are_derived_from_file_listing(spark, tmp_path):
    for shard, content in (("20250101", "a"), ("20250102", "b")):
        (tmp_path / f"event_date={shard}").mkdir()
        (tmp_path / f"event_date={shard}" / "part.parquet").write_text(content)
    before = tables.get_shard_versions(spark, str(tmp_path))
    (tmp_path / "event_date=20250102" / "part.parquet").write_text("longer")
    after = tables.get_shard_versions(spark, str(tmp_path))
    assert (
        before["20250101"] == after["20250101"]
        and before["20250102"] != after["20250102"]
    )


def test_profile_upsert_recovers_after_failure(spark, tmp_path, output, monkeypatch):
    def fail_write(*args):
        raise OSError("stopped")

    data_dir = write_tables(
        tmp_path,
        events_daily=[event("2025-01-01 10:00"), event("2025-01-02 10:00", "v")],
    )
    profiles.visitor_profile_upsert(spark, data_dir, output)
    contributions_path = table_location(output, profiles.CONTRIBUTIONS)
    files_before = list_data_files(contributions_path)
    add_file(
        data_dir,
        "events_reexport",
        make_reexport("2025-01-05", event("2025-01-02 11:00", "passing")),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(profiles, "replace_values", fail_write)
        profiles.visitor_profile_upsert(spark, data_dir, output)
    add_file(
        data_dir,
        "events_reexport",
        make_reexport("2025-01-06", event("2025-01-02 12:00", session=2)),
    )
    assert_matches_sql(
        profiles.visitor_profile_upsert(spark, data_dir, output),
        data_dir,
        sql.VISITOR_PROFILES,
    )
    assert get_rewritten_partitions(contributions_path, files_before) == {"20250102"}


def test_erasure_rewrites_only_shards_with_expired_identifiers(spark, tmp_path, output):
    identifiers = {"user_id": "account", "user_first_touch_timestamp": 1}
    old_events = [
        event("2024-12-01", "dormant", **identifiers),
        event("2024-12-02", None, **identifiers),
        event("2024-12-03", **identifiers),
    ]
    data_dir = write_tables(
        tmp_path, events_daily=[*old_events, event("2025-01-03 00:00")]
    )
    store_path = tables.store_path(output, erasure.STORE)
    erasure.dormant_visitor_erasure(spark, data_dir, limit_days=999, output=output)
    files_before = list_data_files(store_path)
    assert_matches_sql(
        erasure.dormant_visitor_erasure(spark, data_dir, output=output),
        data_dir,
        sql.ERASED_SHARDS,
    )
    assert get_rewritten_partitions(store_path, files_before) == {
        "20241201",
        "20241202",
    }

    files_after_erasure = list_data_files(output)
    assert_matches_sql(
        erasure.dormant_visitor_erasure(spark, data_dir, output=output),
        data_dir,
        sql.ERASED_SHARDS,
    )
    assert (
        list_data_files(output) == files_after_erasure
        and len(list_data_files(store_path)) == 4
    )
    erased_df, original_df = (
        tables.read_daily_events(spark, path) for path in (f"{output}/erased", data_dir)
    )
    assert_same_rows(
        *(
            collect_rows(df.drop(*erasure.IDENTIFIERS))
            for df in (erased_df, original_df)
        )
    )


def test_batched_erasure_resumes_after_failure(spark, tmp_path, output, monkeypatch):
    cookies_by_day = {"01": "a", "02": [None], "03": "abc", "04": "bu", "05": "u"}
    old_events = [
        event(f"2024-12-{day}", user, user_id="account")
        for day, users in cookies_by_day.items()
        for user in users
    ]
    data_dir = write_tables(tmp_path, events_daily=[*old_events, event("2025-01-20")])
    store_path = tables.store_path(output, erasure.STORE)
    original_replace = erasure.replace_partitions
    batches = []

    def fail_on_second_batch(df, *args):
        batches.append(tables.list_shard_dates(df))
        if len(batches) == 2:
            raise OSError("stopped")
        original_replace(df, *args)

    monkeypatch.setattr(erasure, "COOKIES_PER_STEP", 2)
    monkeypatch.setattr(erasure, "replace_partitions", fail_on_second_batch)
    with pytest.raises(OSError, match="stopped"):
        erasure.dormant_visitor_erasure(spark, data_dir, output=output)
    files_at_failure = list_data_files(store_path)
    assert_matches_sql(
        erasure.dormant_visitor_erasure(spark, data_dir, output=output),
        data_dir,
        sql.ERASED_SHARDS,
    )
    assert batches == [
        ["20241201", "20241202"],
        ["20241203"],
        ["20241203"],
        ["20241204"],
    ]
    assert get_rewritten_partitions(store_path, files_at_failure) == {
        "20241203",
        "20241204",
    }


@pytest.mark.parametrize(
    "arguments", [{"as_of": "20250230"}, {"limit_days": 0}, {"limit_days": -3}]
)
def test_erasure_validates_arguments_before_writing(spark, messy, tmp_path, arguments):
    with pytest.raises(ValueError):
        erasure.dormant_visitor_erasure(spark, messy, output=str(tmp_path), **arguments)
    assert not list(tmp_path.iterdir())


def test_repair_quarantines_invalid_timestamps_and_is_idempotent(
    spark, tmp_path, output
):
    mistyped_params = [
        param("session_engaged", 1),
        None,
        param("ga_session_id", "007"),
        param("ga_session_id", 8),
    ]
    valid_params = [param("ga_session_id", 7), param("session_engaged", "1")]
    late_event = event(
        "2025-01-01", event_params=mistyped_params, event_date="20250103"
    )
    events = [late_event, event("2025-01-01", event_params=valid_params)]
    data_dir = write_tables(
        tmp_path, events_daily=[*events, event("2025-01-01", event_timestamp=2**63 - 1)]
    )
    (row,) = repair.event_store_repair(spark, data_dir, output).collect()
    assert (row.event_date, *row[4:]) == (
        "20250101",
        "ga_session_id,session_engaged",
        7,
        "1",
        2,
    )
    assert (
        read_table(spark, output, repair.QUARANTINE).first().event_timestamp
        == 2**63 - 1
    )

    repair.event_store_repair(spark, f"{output}/repaired", f"{output}/again")
    first_run_df, second_run_df = (
        tables.read_daily_events(spark, f"{output}/{subdir}")
        for subdir in ("repaired", "again/repaired")
    )
    assert_same_rows(collect_rows(first_run_df), collect_rows(second_run_df))
    with pytest.raises(ValueError, match="its own input"):
        repair.event_store_repair(spark, f"{output}/repaired", output)


def test_restatement_writes_only_shards_with_newer_export(spark, tmp_path, output):
    events = [event(f"2025-01-0{day} 10:00") for day in (1, 2)]
    data_dir = write_tables(tmp_path / "all", events_daily=events)
    store_path = tables.store_path(output, restatement.STORE)
    restatement.shard_restatement(spark, data_dir, output)
    files_before = list_data_files(store_path)

    add_file(
        data_dir,
        "events_reexport",
        make_reexport("2025-01-06", events[1], events[1], event("2025-01-03 10:00")),
    )
    assert_matches_sql(
        restatement.shard_restatement(spark, data_dir, output),
        data_dir,
        sql.RESTATED_SHARDS,
    )
    assert get_rewritten_partitions(store_path, files_before) == {
        "20250102",
        "20250103",
    }

    files_after_restatement = list_data_files(store_path)
    stale_dir = write_tables(
        tmp_path / "older",
        events_daily=events,
        events_reexport=make_reexport("2025-01-05", events[1]),
    )
    for source_dir in (data_dir, stale_dir):
        assert_matches_sql(
            restatement.shard_restatement(spark, source_dir, output),
            data_dir,
            sql.RESTATED_SHARDS,
        )
    assert list_data_files(store_path) == files_after_restatement
    assert tables.read_daily_events(spark, f"{output}/restated").count() == 4


def test_upsert_writes_only_changed_partitions(spark, tmp_path, output):
    untouched, unchanged, deleted, duplicated = (
        event(f"2025-01-0{day} 10:00", browser=None) for day in (1, 2, 3, 4)
    )
    late_event = event("2024-11-05 10:00", event_date="20250104")
    reexport = make_reexport(
        "2025-01-09",
        unchanged,
        deleted | {"event_params": []},
        duplicated,
        duplicated,
        late_event,
    )
    data_dir = write_tables(
        tmp_path, events_daily=[untouched, unchanged, deleted, duplicated]
    )
    table_path = table_location(output, upsert.TABLE)
    upsert.browser_report_upsert(spark, data_dir, output)
    files_before = list_data_files(table_path)

    add_file(data_dir, "events_reexport", reexport)
    changes_df = upsert.browser_report_upsert(spark, data_dir, output)
    assert_matches_sql(changes_df, data_dir, sql.BROWSER_CHANGES)
    assert {row.change for row in changes_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert get_rewritten_partitions(table_path, files_before) == {
        "202411050000",
        "202501030000",
        "202501040000",
    }
    expected_df = changes_df.filter("change != 'deleted'").drop("change")
    assert_same_rows(
        collect_rows(read_path(spark, table_path, expected_df.schema)),
        collect_rows(expected_df),
    )

    files_after_upsert = list_data_files(table_path)
    assert {
        row.change
        for row in upsert.browser_report_upsert(spark, data_dir, output).collect()
    } == {"unchanged"}
    assert list_data_files(table_path) == files_after_upsert


def test_upsert_handles_late_events_across_many_days(spark, tmp_path):
    timestamps = [
        f"2024-{month:02}-{day:02} 10:00"
        for month in range(1, 13)
        for day in (1, 3, 6, 10, 20, 21)
    ]
    late_events = make_reexport(
        "2025-01-09", *(event(ts, event_date="20250101") for ts in timestamps[::2])
    )
    data_dir = write_tables(
        tmp_path, events_daily=map(event, timestamps), events_reexport=late_events
    )
    assert_matches_sql(
        upsert.browser_report_upsert(spark, data_dir), data_dir, sql.BROWSER_CHANGES
    )


def test_failed_backfill_resumes_from_unfinished_shards(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_tables(
        tmp_path, events_daily=[event(f"2025-01-0{day} 10:00") for day in range(1, 6)]
    )
    table_path = table_location(output, backfill.TABLE)
    original_mark = Progress.mark

    def fail_on_third_shard(progress, step):
        if step == "20250103":
            raise OSError("stopped")
        original_mark(progress, step)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Progress, "mark", fail_on_third_shard)
        backfill.daily_totals_backfill(spark, data_dir, 2, output)
    files_at_failure = list_data_files(table_path)
    assert_matches_sql(
        backfill.daily_totals_backfill(spark, data_dir, 2, output),
        data_dir,
        sql.DAILY_TOTALS,
    )
    assert get_rewritten_partitions(table_path, files_at_failure) == {
        "20250103",
        "20250104",
        "20250105",
    }


@pytest.mark.parametrize("job", [derived.event_features, derived.event_params_flatten])
def test_flat_tables_are_partitioned_and_not_duplicated_on_rerun(
    spark, messy, output, job
):
    row_count = job(spark, messy, output).count()
    assert job(spark, messy, output).count() == row_count
    assert all("/event_date=" in path for path in list_data_files(output))


def test_staging_writes_under_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with storage.scratch_folder(spark, "trial") as scratch_dir:
        assert storage.stage(spark.range(5), scratch_dir).count() == 5
        assert Path(scratch_dir).is_relative_to(checkpoint_dir) and list_data_files(
            scratch_dir
        )
    assert checkpoint_dir.exists() and not Path(scratch_dir).exists()
