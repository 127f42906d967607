"""Tests for reports built from shard summaries and for incremental summary refresh."""

from pathlib import Path

import pytest

from sitetally.plans import catalog
from sitetally.plans.arguments import DEFAULT_END, DEFAULT_START, RefusedRequest
from sitetally.plans.historical import DEFAULT_PERIOD_CODES
from sitetally.reports import sql
from sitetally.sinks.tables import table_location
from sitetally.store import summaries
from tests.builders import add_file, event, list_data_files, write_tables
from tests.comparing import assert_matches_sql


def test_each_report_type_from_summaries_matches_reference_sql(spark, messy, output):
    activity = summaries.refresh_summaries(
        spark, messy, DEFAULT_START, DEFAULT_END, output
    )
    for name in (
        "visitor",
        "newVSreturn",
        "searchEngine_SET",
        "visitingTime_SET",
        "newVSreturn_SUM",
    ):
        report, arguments = catalog.resolve_request(
            name, (DEFAULT_START, DEFAULT_END, DEFAULT_PERIOD_CODES.get(name))
        )
        assert_matches_sql(
            report.build(activity, arguments), messy, sql.HISTORICAL_TABLES[name]
        )


def test_refresh_recomputes_only_added_changed_and_deleted_shards(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path)
    table_path = table_location(output, summaries.TABLE)

    def refresh_and_get_rewritten_shards():
        files_before = list_data_files(table_path)
        assert_matches_sql(
            summaries.report_from_summaries(spark, data_dir, output=output),
            data_dir,
            sql.REGION_SUM,
        )
        return {
            path.split("/")[0].removeprefix("event_date=")
            for path in list_data_files(table_path) ^ files_before
        }

    for day in ("2025-01-01", "2025-01-02", "2025-03-01"):
        add_file(data_dir, "events_daily", [event(f"{day} 10:00", engaged=True)])
    assert refresh_and_get_rewritten_shards() == {"20250101", "20250102"}
    assert refresh_and_get_rewritten_shards() == set()
    add_file(
        data_dir,
        "events_daily",
        [event("2025-01-02 11:00", "v"), event("2025-01-03 10:00", event_params=[])],
    )
    assert refresh_and_get_rewritten_shards() == {"20250102", "20250103"}
    Path(data_dir, "events_daily.parquet", "part-1.parquet").unlink()
    assert refresh_and_get_rewritten_shards() == {"20250101"}
    assert refresh_and_get_rewritten_shards() == set()


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("page_SET", (DEFAULT_START, DEFAULT_END)),
        ("browser", (DEFAULT_START, DEFAULT_END, "%H%M")),
        ("REAL_dashboard", ()),
    ],
)
def test_rejects_reports_requiring_event_level_data(
    spark, messy, tmp_path, name, values
):
    with pytest.raises(RefusedRequest, match="needs_events"):
        summaries.report_from_summaries(spark, messy, name, values, str(tmp_path))
    assert not list(tmp_path.iterdir())
