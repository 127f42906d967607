"""Cluster similar units (lines or paragraphs) by MinHash LSH banding, using only DataFrame functions.

Any two units that share a band either end up in the same connected component or are proven dissimilar, without
expanding buckets into all pairs. Each member is verified against the bucket's most central unit, its leader.
Only members below the threshold are then compared with the other members, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm.corpus import stage_and_count
from sitetally.operators.components import connected_components

TILE_SIDE = 256


def find_candidate_buckets(signatures: DataFrame, scratch_dir: str) -> DataFrame:
    """Explode ``bands`` into one row per ``unit`` and ``bucket``, dropping singleton buckets.

    The ``members`` column holds the bucket size.
    """
    exploded = signatures.select("unit", F.explode_outer("bands").alias("bucket"))
    sizes = (
        exploded.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return storage.stage(
        exploded.join(storage.stage(sizes, scratch_dir).hint("shuffle_hash"), "bucket"),
        scratch_dir,
    )


def find_similar_components(
    members: DataFrame,
    contents: DataFrame,
    shingle_fn: Callable[[Column], Column],
    threshold: float,
    scratch_dir: str,
) -> DataFrame:
    """Return the component ``root`` of each ``unit`` that is connected to a unit with a smaller id.

    Edges require a Jaccard similarity of at least ``threshold``. ``members`` comes from
    :func:`find_candidate_buckets`. ``contents`` has one row for each of those units, with its number of
    ``copies`` and the ``content`` that ``shingle_fn`` converts to an array of shingles.
    """
    comparisons = _compare_to_leaders(
        members, contents, shingle_fn, threshold, scratch_dir
    )
    comparisons, dissimilar_count = stage_and_count(
        comparisons, ~F.col("similar"), scratch_dir
    )
    edges = comparisons.filter("similar").select("unit", "leader")
    if dissimilar_count:
        edges = edges.union(_find_remaining_edges(comparisons, threshold, scratch_dir))
    return connected_components(edges, scratch_dir).toDF("unit", "root")


def _compare_to_leaders(
    members: DataFrame,
    contents: DataFrame,
    shingle_fn: Callable[[Column], Column],
    threshold: float,
    scratch_dir: str,
) -> DataFrame:
    """Compare each ``unit`` with the leader of each of its buckets.

    ``size`` is the unit's distinct shingle count, ``delta`` is the symmetric difference of the two shingle sets,
    and ``similar`` is true if their Jaccard similarity meets the threshold.
    """
    centrality = members.groupBy("unit").agg(
        F.sum("members").alias("reach"), F.collect_list("bucket").alias("buckets")
    )
    scores = centrality.join(contents, "unit").select(
        F.explode("buckets").alias("bucket"), "reach", "copies", "unit"
    )
    leaders = scores.groupBy("bucket").agg(
        F.max(F.struct("reach", "copies", "unit"))["unit"].alias("leader")
    )
    pairs = members.join(storage.stage(leaders, scratch_dir), "bucket").filter(
        F.col("unit") != F.col("leader")
    )
    pairs = pairs.select("unit", "leader").distinct().join(contents, "unit")
    pairs = pairs.join(
        contents.select(F.col("unit").alias("leader"), F.col("content").alias("model")),
        "leader",
    )

    sets = pairs.withColumns(
        {
            "own": F.array_distinct(shingle_fn(F.col("content"))),
            "other": shingle_fn(F.col("model")),
        }
    )
    diffs = sets.withColumns(
        {
            "added": F.array_except("own", "other"),
            "lost": F.array_except("other", "own"),
        }
    )
    similarity = (F.size("own") - F.size("added")) / (F.size("own") + F.size("lost"))
    size_and_delta = F.size("own").alias("size"), F.concat("added", "lost").alias(
        "delta"
    )
    return diffs.select(
        "unit", "leader", *size_and_delta, (similarity >= threshold).alias("similar")
    )


def _find_remaining_edges(
    comparisons: DataFrame, threshold: float, scratch_dir: str
) -> DataFrame:
    """Find edges between units that are dissimilar to a leader and that leader's other units.

    The symmetric difference of two shingle sets equals that of their deltas, which are much smaller.
    A unit already linked to a leader uses that leader as its ``label``, so redundant edges are skipped.
    """
    labels = (
        comparisons.filter("similar")
        .groupBy("unit")
        .agg(F.min("leader").alias("label"))
    )
    groups = comparisons.groupBy("leader").agg(
        F.count_if(~F.col("similar")).alias("unlike"), F.count("*").alias("all")
    )
    groups = storage.stage(
        groups.filter((F.col("unlike") > 0) & (F.col("all") > 1)), scratch_dir
    )
    units = (
        comparisons.join(groups, "leader")
        .join(labels, "unit", "left")
        .withColumn("label", F.coalesce("label", "unit"))
    )

    def assign_tiles(
        df: DataFrame, partition_axis: str, replicate_axis: str, prefix: str
    ) -> DataFrame:
        block = F.pmod("unit", F.ceil(F.col(partition_axis) / TILE_SIDE)).alias(
            partition_axis
        )
        replicas = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(replicate_axis) / TILE_SIDE) - 1)
        ).alias(replicate_axis)
        prefixed_cols = [
            F.col(name).alias(prefix + name)
            for name in ("label", "size", "delta", "changes", "similar")
        ]
        return df.withColumn("changes", F.size("delta")).select(
            "leader", block, *prefixed_cols, replicas
        )

    def meets_threshold(diff_size: Column) -> Column:
        total_size = F.col("size") + F.col("other_size")
        return (total_size - diff_size) / (total_size + diff_size) >= threshold

    label, other_label, changes, other_changes = map(
        F.col, ("label", "other_label", "changes", "other_changes")
    )
    is_new_pair = (label < other_label) | (
        F.col("other_similar") & (label > other_label)
    )
    diff_size = (
        changes + other_changes - 2 * F.size(F.array_intersect("delta", "other_delta"))
    )
    is_match = F.when(
        is_new_pair & meets_threshold(F.abs(changes - other_changes)),
        meets_threshold(diff_size),
    )
    dissimilar_units = assign_tiles(
        units.filter(~F.col("similar")), "unlike", "all", ""
    )
    pairs = dissimilar_units.join(
        assign_tiles(units, "all", "unlike", "other_"), ["leader", "unlike", "all"]
    )
    return pairs.filter(is_match).select(
        label.alias("unit"), other_label.alias("leader")
    )
