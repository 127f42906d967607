"""Approximate nearest neighbour search using a small number of Gaussian random projections.

Implements Sun et al., "SRS" (2014). With ``m`` projections, the ratio of squared projected distance to squared
true distance is chi-square distributed with ``m`` degrees of freedom. Candidates are read from a kd-tree in order
of projected distance and scored by exact distance. The search terminates early once any vector as close as the
current k-th neighbour would already have been visited with the requested probability.

The top levels of the tree are fitted on a sample and partition the vectors into blocks, each with its own subtree.
A query searches its local block first, and then only the blocks that the termination test cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import corpus
from sitetally.llm.batches import counts_to_offsets, group_offsets, expand_ranges
from sitetally.llm.kdtree import KdTree, PointIndex, squared_lengths

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_CELL = 8


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.97,
    num_projections: int = 12,
    block_rows: int = 8_192,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbour is found with
    probability at least ``confidence``, and 1 makes the search exact. Ties are broken by the smaller id. The
    partition tree is fitted on at most ``sample_rows`` vectors, but all vectors are indexed.

    Rows are dropped if the id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not have the most common dimension. A query never matches its own id. Duplicate candidates count
    separately; queries are deduplicated by id, keeping the smallest vector. If either input is empty, so is the
    result.
    """
    if k < 1 or not 0 < confidence <= 1 or num_projections < 2 or num_projections % 2:
        raise ValueError(
            "k must be positive, confidence in (0, 1] and projections a positive even number"
        )
    spark = vectors.sparkSession
    with corpus.workspace(spark, "neighbours") as scratch_dir:
        vectors = storage.stage(_select_valid_vectors(vectors), scratch_dir)
        shape = (
            vectors.groupBy("length").count().orderBy(F.desc("count"), "length").first()
        )
        if shape is None:
            return _select_top_k(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), k)
        vectors = vectors.filter(F.col("length") == shape["length"]).drop("length")
        queries = _select_valid_vectors(queries).filter(
            F.col("length") == shape["length"]
        )
        queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

        projection_matrix = np.random.default_rng(seed).standard_normal(
            (shape["length"], num_projections)
        )
        search = _Search(
            projection_matrix, k, chi_square_quantile(num_projections, confidence)
        )
        partition_tree = _fit_partition_tree(
            vectors, search, shape["count"], block_rows, sample_rows
        )
        cell_vectors = storage.stage(
            _assign_cells(vectors, search, partition_tree), scratch_dir
        )
        # Split skewed cells, such as those with many duplicates of one vector, across several blocks.
        blocks_per_cell = np.zeros(partition_tree.leaves, np.int64)
        for cell, row_count in cell_vectors.groupBy("cell").count().collect():
            blocks_per_cell[cell] = -(-row_count // block_rows)
        index = _assign_blocks(cell_vectors, blocks_per_cell)
        local_queries = storage.stage(
            _assign_blocks(
                _assign_cells(queries, search, partition_tree), blocks_per_cell
            ),
            scratch_dir,
        )

        local_results = storage.stage(
            search.run(index, local_queries.withColumn("reach", F.lit(math.inf))),
            scratch_dir,
        )
        distance_bounds = local_results.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.max("score")).alias("reach")
        )
        local_queries = local_queries.join(
            distance_bounds, "vec_id", "left"
        ).withColumn("reach", F.coalesce("reach", F.lit(math.inf)))
        routed_queries = local_queries.mapInArrow(
            partial(
                _route_queries, search=search, top=partition_tree, parts=blocks_per_cell
            ),
            local_queries.schema,
        )
        return storage.stage(
            _select_top_k(
                local_results.unionByName(search.run(index, routed_queries)), k
            )
        ).orderBy("query_id", "rank")


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in the results, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        results.select(*join_keys, F.lit(1.0).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return hits.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Compute the quantile by bisection. For even degrees of freedom the upper tail is a finite Poisson sum."""
    if probability == 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


@dataclass
class _Search:
    """Per-block k-NN search. ``quantile`` is the termination threshold on the squared projected/true distance ratio."""

    matrix: np.ndarray
    k: int
    quantile: float

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors as float64 and their projections, which do not depend on how rows are batched."""
        vectors = (
            batch["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, len(self.matrix))
        )
        return vectors, np.einsum("ij,jk->ik", vectors, self.matrix)

    def radius(self, max_distance: float) -> float:
        """Return the squared projected distance beyond which no vector within ``max_distance`` is expected."""
        return (
            math.inf
            if self.quantile == math.inf
            else self.quantile * max_distance * max_distance
        )

    def run(self, index: DataFrame, queries: DataFrame) -> DataFrame:
        """Co-partition vectors and queries by block, sort vectors before queries, and search each block."""
        combined = index.unionByName(queries, allowMissingColumns=True)
        num_partitions = int(
            index.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ordered = combined.repartition(num_partitions, "block").sortWithinPartitions(
            "block", F.col("reach").isNotNull(), "vec_id"
        )
        return ordered.mapInArrow(self._search_blocks, _NEIGHBOUR_SCHEMA)

    def _search_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Index one block in memory at a time and stream its queries against the index."""
        indexed_block = None
        for (block, is_query), slices in groupby(
            _split_by_block(batches), lambda item: item[0]
        ):
            if not is_query:
                rows = pa.concat_batches([batch for _, batch in slices])
                vectors, points = self.read(rows)
                indexed_block, ids, index = (
                    block,
                    rows["vec_id"].to_numpy(),
                    PointIndex(points),
                )
            elif block == indexed_block:
                yield from (
                    self._answer(batch, ids, vectors, index) for _, batch in slices
                )

    def _answer(
        self,
        queries: pa.RecordBatch,
        ids: np.ndarray,
        vectors: np.ndarray,
        index: PointIndex,
    ) -> pa.RecordBatch:
        results = []
        for query_id, max_distance, vector, point in zip(
            queries["vec_id"].to_numpy(),
            queries["reach"].to_numpy(),
            *self.read(queries),
        ):
            best_ids, scores = ids[:0], np.empty(0)
            for projected_sq_distance, rows in index.nearest_first(point):
                if projected_sq_distance > self.radius(max_distance):
                    break
                distances = np.sqrt(squared_lengths(vectors[rows] - vector))
                is_candidate = (distances <= max_distance) & (ids[rows] != query_id)
                if is_candidate.any():
                    best_ids = np.append(best_ids, ids[rows[is_candidate]])
                    scores = np.append(scores, distances[is_candidate])
                    order = np.lexsort((best_ids, scores))[: self.k]
                    best_ids, scores = best_ids[order], scores[order]
                    max_distance = scores[-1] if len(scores) == self.k else max_distance
            results.append((np.full(len(best_ids), query_id), best_ids, scores))
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    df = df.filter(F.col("vec_id").isNotNull() & is_valid)
    return df.select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("length")
    )


def _fit_partition_tree(
    vectors: DataFrame,
    search: _Search,
    num_vectors: int,
    block_rows: int,
    sample_rows: int,
) -> KdTree:
    sample_key = F.pmod(F.xxhash64("embedding", "vec_id"), F.lit(num_vectors))
    sample = (
        vectors.filter(sample_key < sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    points = [
        np.empty((0, search.matrix.shape[1])),
        *(search.read(batch)[1] for batch in sample.to_batches()),
    ]
    return KdTree(
        np.concatenate(points),
        min(-(-num_vectors // block_rows), sample_rows // _SAMPLE_ROWS_PER_CELL),
    )


def _assign_cells(df: DataFrame, search: _Search, top: KdTree) -> DataFrame:
    def add_cell_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", pa.array(top.locate(search.read(batch)[1])))
            for batch in batches
        )

    return df.mapInArrow(
        add_cell_column, df.withColumn("cell", F.lit(None).cast("long")).schema
    )


def _assign_blocks(df: DataFrame, parts: np.ndarray) -> DataFrame:
    """Hash each row to a ``block`` of its cell, given the number of blocks per cell in ``parts``.

    The broadcast table has one row per cell, so it is smaller than the sample.
    """
    cells = pa.table(
        {
            "cell": np.arange(len(parts)),
            "first": counts_to_offsets(parts)[:-1],
            "parts": np.maximum(parts, 1),
        }
    )
    block = F.col("first") + F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))
    df = df.join(F.broadcast(df.sparkSession.createDataFrame(cells)), "cell")
    return df.select("vec_id", "embedding", block.alias("block"))


def _route_queries(
    batches: Iterable[pa.RecordBatch], search: _Search, top: KdTree, parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every non-local block that may contain a closer neighbour."""
    block_offsets = counts_to_offsets(parts)[:-1]
    for batch in batches:
        block_col_idx = batch.schema.get_field_index("block")
        local_blocks = batch["block"].to_numpy()
        max_distances = batch["reach"].to_numpy()
        for row_idx, point in enumerate(search.read(batch)[1]):
            within_radius = top.gaps(point) <= search.radius(max_distances[row_idx])
            blocks = expand_ranges(block_offsets[within_radius], parts[within_radius])
            if len(blocks := blocks[blocks != local_blocks[row_idx]]):
                yield batch.take(np.full(len(blocks), row_idx)).set_column(
                    block_col_idx, "block", pa.array(blocks)
                )


def _split_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches into slices keyed by ``(block, is_query)``."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["reach"].is_valid().to_numpy(
            zero_copy_only=False
        )
        for low, high in pairwise(group_offsets(keys)):
            yield divmod(int(keys[low]), 2), batch.slice(low, high - low)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
