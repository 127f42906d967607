"""Report arguments and their validation rules.

Argument strings are only matched against these patterns and then used as literal values. They are
never interpolated into query text.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from sitetally.functions import clock, periods

MINUTES_PATTERN = "[0-9]{1,4}"


class _DefaultDay(str):
    """Sentinel type for a day that the caller did not specify; see :func:`resolve_publish_day`."""


# Default range, day and interval for the Python API. The dates are fixed so that calls are
# reproducible. The CLI never uses these defaults.
DEFAULT_START = "20241201"
DEFAULT_END = "20250131"
DEFAULT_LIVE_DAY = _DefaultDay("20250203")
DEFAULT_MINUTES = 30


class RefusedRequest(ValueError):
    """Raised when a request fails validation; ``status`` identifies the first failed check."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


@dataclass(frozen=True)
class Arguments:
    """Validated arguments. Each report uses the ones it needs and ignores the rest."""

    start: str | None = None
    end: str | None = None
    code: str | None = None
    minutes: int | None = None
    day: str | None = None
    opening_session: bool = True
    whole_days_only: bool = False


def validate_date(value: str) -> str:
    try:
        if re.fullmatch(clock.SHARD_PATTERN, value) and dt.date.fromisoformat(value):
            return value
    except ValueError:
        pass
    raise RefusedRequest(
        "bad_date", f"{value!r} is no calendar day in the form yyyyMMdd"
    )


def validate_date_range(start: str, end: str) -> None:
    if validate_date(start) > validate_date(end):
        raise RefusedRequest("empty_range", f"{start} is after {end}")


def resolve_day(day: str | None) -> str:
    """Validate and return ``day``, defaulting to the current local day."""
    return clock.today() if day is None else validate_date(str(day))


def resolve_publish_day(day: str | None, *destinations: object) -> str | None:
    """Replace the default day with ``None`` (the current local day) if an output or connection is given.

    The fixed default is only intended for trial runs.
    """
    return None if isinstance(day, _DefaultDay) and any(destinations) else day


def validate_days(value: str | int) -> int:
    if not re.fullmatch("[0-9]{1,5}", str(value)) or int(value) == 0:
        raise RefusedRequest(
            "bad_days", f"{value!r} is no whole number from 1 to 99999"
        )
    return int(value)


def validate_period_code(value: str) -> str:
    if not re.fullmatch(periods.CODE_PATTERN, value):
        raise RefusedRequest(
            "bad_code", f"{value!r} is no period code such as %F, %F%H or %Y%m"
        )
    return value


def validate_minutes(value: str | int) -> int:
    if not re.fullmatch(MINUTES_PATTERN, str(value)) or int(value) == 0:
        raise RefusedRequest(
            "bad_minutes", f"{value!r} is no whole number from 1 to 9999"
        )
    return int(value)


def parse_arguments(
    parameters: Sequence[str], values: Sequence[str | int | None] | None
) -> Arguments:
    """Parse and validate positional values against a report's parameters. Extra values are ignored."""
    provided = {
        name: str(value)
        for name, value in zip(parameters, values or ())
        if value is not None
    }
    if len(provided) < len(parameters):
        raise RefusedRequest("missing_argument", f"expected {', '.join(parameters)}")
    if "start" in provided:
        validate_date_range(provided["start"], provided["end"])
    return Arguments(
        start=provided.get("start"),
        end=provided.get("end"),
        code=validate_period_code(provided["code"]) if "code" in provided else None,
        minutes=(
            validate_minutes(provided["minutes"]) if "minutes" in provided else None
        ),
    )
