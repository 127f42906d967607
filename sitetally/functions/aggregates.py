"""Aggregate and ordering expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitetally.functions.clock import SECOND

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns with nulls last, for selecting a row with ``min``."""
    return [
        field
        for name in names
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]


def mean_seconds(
    micros: Column, count: Column, extra_micros: Column | int = 0
) -> Column:
    """Return ``(sum(micros) + extra_micros) / count`` in seconds, or null if ``count`` is 0.

    ``extra_micros`` must already be aggregated. A large site's total session duration in microseconds
    overflows 64 bits, and a floating-point sum would depend on row order, so whole seconds and their
    remainders are summed separately.
    """
    seconds = F.sum(F.call_function("div", micros, F.lit(SECOND)))
    total_micros = (
        seconds.cast("decimal(20,0)") * SECOND + F.sum(micros % SECOND) + extra_micros
    )
    return F.try_divide(total_micros.cast("double") / SECOND, count)


def distinct_sketch(name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), HLL_PRECISION
    )
