"""Tests for the request queue and the CLI, which must apply the same validation rules."""

import json
import re

import pytest

from sitetally import cli
from sitetally.plans.arguments import RefusedRequest
from sitetally.plans.catalog import REPORTS, resolve_request
from sitetally.reports import requests, sql
from sitetally.sinks.tables import read_table
from sitetally.sources import tables
from tests.builders import event, write_tables


def get_cli_status(report_name, args):
    try:
        resolve_request(report_name, args)
    except RefusedRequest as error:
        return error.status
    return "ok"


def test_catalog_has_37_reports():
    assert len(REPORTS) == 37


@pytest.mark.parametrize("tables_name", ["sample", "messy"])
def test_queue_and_cli_return_same_validation_status(spark, request, tables_name):
    rows = requests.validate_requests(
        tables.report_requests(spark, request.getfixturevalue(tables_name))
    ).collect()
    assert len({row.status for row in rows}) == 7
    assert [row.status for row in rows] == [
        get_cli_status(row.report, row.args) for row in rows
    ]


def test_rejected_requests_are_stored_verbatim(spark, sample, output):
    rejected_df = requests.report_request_check(spark, sample, output).filter(
        "status != 'ok'"
    )
    stored_df = read_table(spark, output, "refused_requests")
    expected_df = rejected_df.join(
        tables.report_requests(spark, sample), "request_id"
    ).select(stored_df.columns)
    assert sorted(stored_df.collect()) == sorted(expected_df.collect())


def test_requested_range_without_active_users_reports_zero(spark, tmp_path):
    report_request = {
        "request_id": 1,
        "report": "visitor_SET",
        "args": ["20250101", "20250131"],
    }
    data_dir = write_tables(
        tmp_path,
        events_daily=[event("2025-01-02", is_active_user=None)],
        report_requests=[report_request],
    )
    assert requests.requested_range_report(spark, data_dir).first().AU == 0


def test_cli_rejects_invalid_request_and_prints_status(tmp_path, capsys):
    # Simulate a SQL injection attempt.
    args = ["20250101", "20250131", "%F'); DROP TABLE browser; --"]
    assert (
        cli.main(
            [
                "report",
                "browser",
                *args,
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
        == 2
    )
    assert capsys.readouterr().err.startswith("bad_code")
    assert not list(tmp_path.iterdir())


def test_cli_passes_options_to_job_and_writes_result(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, events_daily=[event("2025-01-01 10:00"), event("2025-01-01 10:06")]
    )
    assert (
        cli.main(
            [
                "job",
                "visits_by_inactivity",
                "--minutes",
                "5",
                "--data",
                data_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert read_table(spark, output, "visits_by_inactivity").count() == 2


def test_cli_excludes_automated_traffic_from_report(spark, tmp_path, output):
    events = [event("2025-01-01 10:00", user) for user in ("u", None)]
    data_dir = write_tables(
        tmp_path,
        events_daily=[*events, event("2025-01-01 10:00", "probe", browser="Headless")],
    )
    common_args = ["--data", data_dir, "--output", output, "--show", "0"]
    assert cli.main(["job", "automated_traffic_detection", *common_args]) == 0
    assert (
        cli.main(
            [
                "report",
                "visitor_SUM",
                "20250101",
                "20250101",
                "--without-automated",
                *common_args,
            ]
        )
        == 0
    )
    assert read_table(spark, output, "visitor_SUM").first().PAGE_VIEW == 2


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_no_command_defaults_to_hardcoded_date(job, capsys):
    try:
        args = cli._build_parser().parse_args(
            ["job", job.__name__, "--data", "in", "--output", "out"]
        )
    except SystemExit:
        assert "arguments are required" in capsys.readouterr().err
    else:
        assert not re.search(
            "[0-9]{8}",
            str([value for value in vars(args).values() if not callable(value)]),
        )


@pytest.mark.parametrize(
    "command",
    [[], ["report"], ["job"], *(["job", job.__name__] for job in cli.JOBS)],
    ids=str,
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: sitetally" in capsys.readouterr().out
