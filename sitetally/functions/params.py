"""Lookups in ``event_params``, the repeated key/value field of an event.

Entries are located by their index in the key array. Unlike exploding, this keeps one row per event;
unlike a higher-order function, it supports code generation. Jobs that need only integer values
never read the string values, which make up most of an export's size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS = "event_params.key"
STRING_VALUES = "event_params.value.string_value"
INT_VALUES = "event_params.value.int_value"
DOUBLE_VALUES = "event_params.value.double_value"


def has_params() -> Column:
    """Return whether the event has any parameters; null for a null array, which a filter also drops.

    Checking the first key almost always short-circuits, which avoids copying all keys just to count them.
    """
    return F.get("event_params", 0)["key"].isNotNull() | (F.size(KEYS) > 0)


def _first_index(key: str) -> Column:
    return F.array_position(KEYS, key).cast("int") - 1


def string_param(key: str) -> Column:
    """Return the ``string_value`` of the first entry with this key, or null."""
    return F.get(STRING_VALUES, _first_index(key))


def int_param(key: str) -> Column:
    """Return the ``int_value`` of the first entry with this key, or null."""
    return F.get(INT_VALUES, _first_index(key))


def double_param(key: str) -> Column:
    """Return the ``double_value`` of the first entry with this key, or null."""
    return F.get(DOUBLE_VALUES, _first_index(key))


def entry_count(key: str) -> Column:
    """Count the entries with this key, including those with null values."""
    return F.coalesce(
        F.array_size(KEYS) - F.array_size(F.array_remove(KEYS, key)), F.lit(0)
    )


def candidate_entries(key: str) -> Column:
    """Return a small superset of the entries with this key; callers must explode it and filter on ``key``.

    The array normally holds just the matching entry. In the rare case of a duplicate key, it holds all entries.
    """
    first_match = F.array(F.get("event_params", _first_index(key)))
    return F.when(entry_count(key) > 1, F.col("event_params")).otherwise(first_match)


def has_repeated_key() -> Column:
    """Return whether any non-null key occurs more than once."""

    def has_duplicates(keys: Column) -> Column:
        return F.array_size(keys) > F.array_size(F.array_distinct(keys))

    return F.when(
        has_duplicates(F.col(KEYS)), has_duplicates(F.array_compact(KEYS))
    ).otherwise(False)
