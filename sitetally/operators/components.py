"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the number of edges never increases.
A node's neighbours are reduced to their minimum before the shuffle and never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.operators.groups import with_group_totals


def connected_components(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type, in either order. The result is staged in ``staging_dir``.
    """
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    edges = storage.stage(
        edges.filter(high != low)
        .select(high.alias("high"), low.alias("low"))
        .distinct(),
        staging_dir,
    )
    while True:
        observation = Observation()
        nodes = _aggregate_neighbourhoods(edges).observe(
            observation, F.count_if("unsettled").alias("unsettled")
        )
        min_neighbours = storage.stage(nodes.select("node", "smallest"), staging_dir)
        if not observation.get["unsettled"]:
            return edges.toDF("node", "root")
        edges = storage.stage(
            _small_star(_large_star(edges, min_neighbours)), staging_dir
        )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node with the minimum of itself and its neighbours as ``smallest``.

    At convergence all components are stars: a node has either no smaller neighbour or exactly one neighbour.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"),
        ((F.min("low") < F.col("node")) & (F.count("*") > 1)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(min_neighbours, F.col("low") == F.col("node")).select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges = with_group_totals(edges, "high", F.min("low").alias("smallest"))
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.select(
        source_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()
