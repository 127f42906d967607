"""Add group aggregates to each row when groups may be too large for a window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_totals(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Join per-group aggregates onto each row. The key must be non-null, and ``df`` is read twice.

    A window would send an entire group to one task, whereas adaptive query execution can split a skewed
    join partition. It does so only if both sides come directly from a shuffle, hence the rebalance hint.
    """
    return df.join(df.groupBy(key).agg(*agg_exprs).hint("rebalance"), key)


def global_min(df: DataFrame, column: str) -> Column:
    """Return a column's minimum over all rows as a scalar subquery.

    The subquery references every column so that column pruning is identical for both uses of ``df``. Spark
    can then reuse the shuffle exchange instead of rescanning the events.
    """
    row_struct = F.struct(column, *(name for name in df.columns if name != column))
    return df.select(F.min(F.when(F.isnotnull(column), row_struct))[column]).scalar()


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before``: the running sum (default 0) or maximum (default null) over the group's preceding rows.

    ``bucket`` must be non-decreasing in ``order_by`` order. One window runs within each bucket and another over
    per-bucket aggregates, which avoids sorting an entire group. The keys must be non-null, and ``df`` is read twice.
    """
    df = df.withColumn("block", bucket)
    agg_funcs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    within_bucket_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = df.groupBy(*keys, "block").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    prior_bucket_totals = [
        agg_func(name).over(cross_bucket_window).alias(f"{name}_before")
        for name, agg_func in agg_funcs.items()
    ]

    def combine_totals(name: str) -> Column:
        subtotals = F.col(f"{name}_before"), agg_funcs[name](name).over(
            within_bucket_window
        )
        return (
            F.greatest(*subtotals)
            if name in max_cols
            else sum(F.coalesce(subtotal, F.lit(0)) for subtotal in subtotals)
        )

    df = df.join(
        buckets_df.select(*keys, "block", *prior_bucket_totals), [*keys, "block"]
    )
    return df.withColumns(
        {f"{name}_before": combine_totals(name) for name in agg_funcs}
    ).drop("block")
