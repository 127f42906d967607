"""Build small input tables. All users, accounts and addresses in the tests are synthetic."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitetally.sources import schema

SITE_ZONE = dt.timezone(dt.timedelta(hours=9))

SCHEMAS = {
    "events_daily": schema.EVENT,
    "events_intraday": schema.EVENT,
    "events_reexport": schema.DELIVERED_EVENT,
    "export_lines": schema.EXTRACT_LINE,
    "report_requests": schema.REPORT_REQUEST,
}


def to_micros(local_time):
    timestamp = dt.datetime.fromisoformat(local_time).replace(tzinfo=SITE_ZONE)
    return (
        timestamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ) // dt.timedelta(microseconds=1)


def param(key, value):
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {field: value} if field else None}


def event(
    local_time,
    user="u",
    session=1,
    name="page_view",
    page="/",
    engaged=False,
    number=1,
    **others,
):
    """Build an active user's event row, dated in local time. ``others`` sets dimensions or overrides columns."""
    event_params = {
        "ga_session_id": session,
        "ga_session_number": number,
        "session_engaged": "1" if engaged else "0",
        "page_location": page,
    }
    row = {
        "event_date": local_time[:10].replace("-", ""),
        "event_timestamp": to_micros(local_time),
        "event_name": name,
        "event_params": [
            param(key, value)
            for key, value in event_params.items()
            if value is not None
        ],
        "user_pseudo_id": user,
        "is_active_user": True,
        "device": {
            "category": others.pop("category", "desktop"),
            "operating_system": "Linux",
            "web_info": {"browser": others.pop("browser", "Chrome")},
        },
        "geo": {
            "country": others.pop("country", "South Korea"),
            "region": others.pop("region", "North"),
        },
        "traffic_source": {
            "medium": others.pop("medium", "organic"),
            "source": "finder",
        },
    }
    return row | others


def make_reexport(export_day, *events):
    export_time = dt.datetime.fromisoformat(export_day).replace(tzinfo=dt.timezone.utc)
    return [row | {"export_time": export_time} for row in events]


def make_extract_lines(file_name, *lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def add_file(data_dir, table_name, rows):
    """Append the rows to a table as a new Parquet file."""
    folder = Path(data_dir) / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def write_tables(data_dir, **rows):
    """Write all five tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, ()))
    return str(data_dir)


def list_data_files(folder):
    """Return the relative paths of the Parquet files under a folder. Spark generates new names on every write."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}
