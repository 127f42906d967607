import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitetally.functions import clock, fields, params, periods
from sitetally.functions.aggregates import mean_seconds
from sitetally.sources.schema import EVENT
from tests.builders import SITE_ZONE, event, to_micros, param


@pytest.fixture(scope="module")
def instants(spark):
    """Return timestamps every 1,013 minutes over twelve years, plus a few before 1970 or a century apart."""
    regular = range(
        to_micros("2019-12-20"), to_micros("2032-01-10"), 1013 * clock.MINUTE
    )
    edge_cases = [
        -1,
        -clock.UTC_OFFSET - 1,
        to_micros("1925-03-01 10:00"),
        to_micros("2025-03-01 10:00"),
    ]
    return spark.createDataFrame(
        [(value,) for value in [*regular, *edge_cases]], "at long"
    )


def to_site_time(micros):
    return (
        dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        + dt.timedelta(microseconds=micros)
    ).astimezone(SITE_ZONE)


@pytest.mark.parametrize(
    "code",
    [
        "%F",
        "%D",
        "%Y",
        "%m",
        "%U",
        "%V",
        "%H",
        "%M",
        "%F%H",
        "%Y%V",
        "%D%Y%m%U%V%H%M%F%F",
    ],
)
def test_periods_match_strftime(instants, code):
    rows = instants.select(
        "at", periods.format_period(code, "at"), periods.period_number(code, "at")
    ).collect()
    assert [text for _, text, _ in rows] == [
        to_site_time(micros).strftime(code) for micros, _, _ in rows
    ]
    pairs = {(text, number) for _, text, number in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({number for _, number in pairs})
    )


@pytest.mark.parametrize("code", ["", "F", "%f", "%F ", "%F\n", "%F-%H"])
def test_rejects_unknown_period_codes(spark, code):
    with pytest.raises(ValueError, match="period code"):
        periods.period_number(code, "at")


def test_local_time_is_utc_plus_nine_regardless_of_session_time_zone(instants):
    column_fns = [
        clock.local_time,
        clock.minute_label,
        clock.week_start,
        clock.weekday_name,
    ]
    for micros, time, label, monday, weekday in instants.select(
        "at", *(column_fn("at") for column_fn in column_fns)
    ).collect():
        expected = to_site_time(micros)
        assert time == expected.replace(tzinfo=None)
        assert label == f"{expected:%Y%m%d%H%M}"
        assert monday == expected.date() - dt.timedelta(days=expected.weekday())
        assert weekday == "월화수목금토일"[expected.weekday()]


def test_buckets_align_to_local_midnight(spark):
    start = clock.bucket_start(
        F.lit(to_micros("2025-02-03 01:59:59")), 120 * clock.MINUTE
    )
    assert spark.range(1).select(clock.minute_label(start)).first()[0] == "202502030000"


def test_today_returns_local_date():
    before = dt.datetime.now(SITE_ZONE)
    today = clock.today()
    after = dt.datetime.now(SITE_ZONE)
    assert today in {f"{before:%Y%m%d}", f"{after:%Y%m%d}"}


def test_duplicate_param_key_uses_first_entry(spark):
    entries = [None, param("ga_session_id", None), param("ga_session_id", 5)]
    entries += [param("page_location", "/a?b?c"), param("page_location", None)]
    events = spark.createDataFrame([event("2025-01-01", event_params=entries)], EVENT)
    row = events.select(
        fields.session_id(),
        fields.page(),
        fields.page_views(),
        params.has_repeated_key(),
    ).first()
    assert tuple(row) == (None, "/a", 2, True)


def test_mean_seconds_handles_sum_exceeding_int64(spark):
    mean = spark.range(4).select(mean_seconds(F.lit(2**62), F.count("*"))).first()[0]
    assert mean == 2**62 / 1e6
