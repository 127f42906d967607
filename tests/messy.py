"""Synthetic tables that oversample the export's rare data quality issues: ties, duplicates, nulls and id collisions."""

import datetime as dt
import json
import random

from sitetally.plans.catalog import REPORTS
from tests.builders import make_reexport, make_extract_lines, to_micros, param

# "u1" + 11 and "u11" + 1 concatenate to the same session key; the last two ids sort differently in UTF-8 and UTF-16.
USERS = [
    "u1",
    "u11",
    "u",
    "",
    None,
    "monitor",
    "monitor",
    "monitor",
    "～",
    "\U0001f600",
]
SESSION_IDS = [1, 11, 111, 2, -5, 1733000000, None]
EVENT_NAMES = (
    ["page_view"] * 5
    + ["session_start"] * 2
    + ["form_start", "sign_up", "message_send", "Page_View", "scroll"]
)
PAGE_URLS = [
    "/",
    "/?a=1",
    "/a",
    "/A",
    "/a ",
    "/b?x?y",
    "?only",
    "",
    "/가격",
    "/" + "x" * 4000,
    None,
]
TIMES = [
    "00:00:00",
    "00:29:59.999999",
    "00:30:00",
    "01:00:00.000001",
    "08:59:59",
    "09:00:00",
    "13:07:30",
    "23:59:59.5",
]


def _random_event(rng, days):
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def choose_or_null(*values):
        return maybe_null(rng.choice(values))

    day = rng.choice(days)
    entries = [
        *(
            param("ga_session_id", rng.choice([*SESSION_IDS, "1"]))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ),
        *(
            param("ga_session_number", choose_or_null(1, 1, 2, 3, 0))
            for _ in range(rng.choice([0, 1, 1, 2]))
        ),
        *(
            param("session_engaged", choose_or_null("1", "1", "0", 1, " 1"))
            for _ in range(rng.choice([0, 1, 1, 2]))
        ),
        *(
            param("page_location", rng.choice(PAGE_URLS))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ),
        *rng.choice(
            [
                [],
                [],
                [],
                [None],
                [param(None, "a"), param(None, "b")],
                [param("value", 1.5)],
            ]
        ),
    ]
    rng.shuffle(entries)
    return {
        "event_date": f"{day + dt.timedelta(days=rng.choice([0, 0, 0, 0, 1, 3, -1])):%Y%m%d}",
        "event_timestamp": to_micros(f"{day} {rng.choice(TIMES)}"),
        "event_name": rng.choice(EVENT_NAMES),
        "event_params": rng.choice([entries] * 12 + [[], None]),
        "user_id": rng.choice([None] * 20 + ["", "u1", f"account{rng.randrange(25)}"]),
        "user_pseudo_id": rng.choice(
            [rng.choice(USERS), rng.choice(USERS), f"guest{rng.randrange(150)}"]
        ),
        "is_active_user": choose_or_null(True, True, True, False),
        "device": maybe_null(
            {
                "category": choose_or_null("desktop", "mobile", "Mobile", ""),
                "operating_system": choose_or_null("Linux", "iOS"),
                "web_info": maybe_null(
                    {"browser": choose_or_null("Chrome", "chrome", "Safari ", "")}
                ),
            }
        ),
        "geo": maybe_null(
            {
                "country": choose_or_null("South Korea", "South Korea", "south korea"),
                "region": choose_or_null("North", "남"),
            }
        ),
        "traffic_source": maybe_null(
            {
                "medium": choose_or_null("organic", "brandsearch", "cpc"),
                "source": choose_or_null("finder", ""),
            }
        ),
    }


def _random_events(rng, days, count):
    events = [_random_event(rng, days) for _ in range(count)]
    events += rng.choices(events, k=count // 10)
    rng.shuffle(events)
    return events


def _date_range(start_date, num_days):
    return [
        dt.date.fromisoformat(start_date) + dt.timedelta(days=offset)
        for offset in range(num_days)
    ]


def _random_shard_delivery(rng, shard_date, export_day):
    events = _random_events(
        rng,
        [
            dt.date.fromisoformat(shard_date) - dt.timedelta(days=days_late)
            for days_late in (0, 0, 2, 40)
        ],
        25,
    )
    return make_reexport(
        export_day,
        *(row | {"event_date": shard_date.replace("-", "")} for row in events),
    )


def _random_json_line(rng, row):
    """Serialize the event as a JSON line, deliberately corrupting it in some cases."""
    corruptions = [
        {"event_timestamp": value}
        for value in (str(row["event_timestamp"]), None, "noon", "9" * 20)
    ]
    corruptions += [
        {"event_date": "20240230"},
        {"event_date": None},
        {"event_name": ""},
        {"unknown": [1]},
    ]
    text = json.dumps(
        row | rng.choice([{}] * 8 + corruptions), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 12
        + [
            f"  {text} ",
            text[: len(text) // 2],
            text + text,
            f"[{text}]",
            "",
            " \t",
            "null",
        ]
    )


def _random_request(rng, request_id):
    days = [
        "20241201",
        "20241203",
        "20241229",
        "20241231",
        "20250101",
        "20250104",
        "20250131",
        "00010101",
        "99991231",
    ]
    if request_id % 3 == 0:
        report = "visitor_SET"
        args = sorted(rng.choices(days, k=2))
    else:
        # The last value simulates a SQL injection attempt.
        invalid_args = [
            None,
            "",
            "20240230",
            "00000101",
            "２０２４１２０１",
            "20241201\n",
            "0",
            "12345",
            "%f",
            "1' OR '1'='1",
        ]
        report = rng.choice([*REPORTS, "Browser", "browser ", "dayOfWeek", None])
        valid_args = (
            [["30", "007"], [], []]
            if str(report).startswith("REAL")
            else [days, days, ["%F", "%Y%m%D"]]
        )
        args = [rng.choice(choices * 4 + invalid_args) for choices in valid_args][
            : rng.choice([0, 1, 2, 3, 3, 3, 3])
        ] or None
    return {
        "request_id": request_id,
        "requested_at": dt.datetime(2025, 2, 1),
        "report": report,
        "args": args,
    }


def generate_messy_tables(seed):
    rng = random.Random(seed)
    history_days = (
        _date_range("2024-11-29", 6)
        + _date_range("2024-12-27", 11)
        + _date_range("2025-01-29", 4)
    )
    json_lines = [
        _random_json_line(rng, row)
        for row in _random_events(rng, _date_range("2024-11-23", 2), 200)
    ]
    return {
        "events_daily": _random_events(rng, history_days, 2500),
        "events_intraday": _random_events(
            rng, _date_range("2025-02-02", 2) + _date_range("2025-02-03", 1), 900
        ),
        "events_reexport": [
            *_random_shard_delivery(rng, "2024-12-31", "2025-01-03"),
            *_random_shard_delivery(rng, "2024-12-31", "2025-01-02"),
            *_random_shard_delivery(rng, "2025-02-09", "2025-02-10"),
        ],
        "export_lines": make_extract_lines("first.json", *json_lines[:120])
        + make_extract_lines("second.json", *json_lines[120:]),
        "report_requests": [
            _random_request(rng, request_id) for request_id in range(400)
        ],
    }
