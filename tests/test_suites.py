import shutil

import pytest

from sitetally.functions import clock
from sitetally.plans.arguments import RefusedRequest
from sitetally.plans.realtime import PANELS
from sitetally.reports import periods, realtime, sql, suites
from sitetally.sinks.progress import Progress
from sitetally.sinks.tables import table_location, read_table, replace_table
from tests.builders import add_file, event, list_data_files
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("on_the_live_day")


@pytest.fixture
def data_dir(messy, tmp_path):
    return shutil.copytree(messy, str(tmp_path / "data"))


def test_failed_refresh_resumes_from_same_snapshot(
    spark, messy, data_dir, output, monkeypatch
):
    replace_table(spark.range(3), output, "page_SET")

    def fail_on_page_table(df, output_dir, table_name):
        if table_name == "page_SET":
            raise OSError("stopped")
        return replace_table(df, output_dir, table_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(suites, "replace_table", fail_on_page_table)
        suites.report_suite_refresh(spark, data_dir, output=output)
    assert read_table(spark, output, "page_SET").count() == 3
    files_at_failure = list_data_files(table_location(output, "visitor_SET"))

    add_file(
        data_dir,
        "events_daily",
        [event("2025-01-15 10:00", user="latecomer", page="/new")],
    )
    assert_matches_sql(
        suites.report_suite_refresh(spark, data_dir, output=output),
        messy,
        sql.REPORT_SUITE_SUMMARY,
    )
    assert list_data_files(table_location(output, "visitor_SET")) == files_at_failure
    for table_name, query in sql.HISTORICAL_TABLES.items():
        assert_matches_sql(read_table(spark, output, table_name), messy, query)

    assert run_sql(data_dir, sql.VISITOR_SET) != run_sql(messy, sql.VISITOR_SET)
    assert_matches_sql(
        suites.report_suite_refresh(spark, data_dir, output=output),
        data_dir,
        sql.REPORT_SUITE_SUMMARY,
    )


def test_refresh_preserves_minute_granularity_and_deletes_snapshot(
    spark, messy, output
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    suites.report_suite_refresh(spark, messy, codes={"browser": "%H%M"}, output=output)
    assert list_data_files(checkpoint_dir) == files_before
    standalone_df = periods.browser_period(spark, messy, code="%H%M")
    assert_same_rows(
        collect_rows(read_table(spark, output, "browser")), collect_rows(standalone_df)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"end": "20250132"},
        {"codes": {"page": "%x"}},
        {"codes": {"pages": "%F"}},
        {"codes": {"REAL_dashboard": "%F"}},
    ],
)
def test_refresh_validates_arguments_before_writing(spark, messy, tmp_path, arguments):
    with pytest.raises(RefusedRequest):
        suites.report_suite_refresh(spark, messy, output=str(tmp_path), **arguments)
    assert not list(tmp_path.iterdir())


def test_live_tables_are_replaced_only_after_all_are_computed(
    spark, data_dir, output, monkeypatch
):
    suites.real_suite_refresh(spark, data_dir, minutes=45, output=output)
    reference_queries = {
        "REAL_dashboard": sql.REAL_DASHBOARD,
        "REAL_device": sql.live_users_sql(45, "category"),
        "REAL_region": sql.live_users_sql(45, "region", sql.HOME_COUNTRY_FILTER),
        "REAL_session": sql.live_sessions_sql(45),
        "REAL_visitor": sql.live_visitors_sql(45),
    }
    for table_name, query in reference_queries.items():
        assert_matches_sql(read_table(spark, output, table_name), data_dir, query)

    def fail_computation(*args):
        raise OSError("stopped")

    files_before = list_data_files(output)
    monkeypatch.setattr("sitetally.operators.live.visits", fail_computation)
    with pytest.raises(OSError, match="stopped"):
        suites.real_suite_refresh(spark, data_dir, output=output)
    assert list_data_files(output) == files_before


def test_failed_write_leaves_all_live_tables_unchanged(
    spark, messy, output, monkeypatch
):
    def fail_on_visitor_table(df, output_dir, table_name):
        if table_name == "REAL_visitor":
            raise OSError("stopped")
        return replace_table(df, output_dir, table_name)

    suites.real_suite_refresh(spark, messy, day="20250202", output=output)
    rows_before = {
        table_name: collect_rows(read_table(spark, output, table_name))
        for table_name in PANELS
    }
    monkeypatch.setattr("sitetally.sinks.tables.replace_table", fail_on_visitor_table)
    with pytest.raises(OSError, match="stopped"):
        suites.real_suite_refresh(spark, messy, output=output)
    for table_name, rows in rows_before.items():
        assert_same_rows(collect_rows(read_table(spark, output, table_name)), rows)


@pytest.mark.parametrize("job", [realtime.real_dashboard, realtime.real_conversions])
def test_publishing_live_table_uses_current_day_and_cleans_up_staging(
    spark, messy, output, monkeypatch, job
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    expected_rows = collect_rows(job(spark, messy, day="20250202"))
    files_before = list_data_files(checkpoint_dir)
    monkeypatch.setattr(clock, "today", lambda: "20250202")
    assert_same_rows(collect_rows(job(spark, messy, output=output)), expected_rows)
    assert list_data_files(checkpoint_dir) == files_before


def test_interrupted_run_restarts_when_snapshot_is_missing(spark, tmp_path):
    progress = Progress.of_open_run(spark, str(tmp_path))
    progress.mark("snapshot", str(tmp_path / "expired"))
    progress.mark("browser")
    assert suites._load_resumable_progress(spark, str(tmp_path)).finished() == set()
