import math

import numpy as np
import pyarrow as pa
import pytest

from sitetally.llm import corpus, neighbours, queries
from sitetally.llm.kdtree import PointIndex


def table(spark, rows):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float32()),
            "block": pa.string(),
        }
    )
    rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(3)


def brute_force_neighbours(rows, query_ids, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(vectors - vectors[ids == query_id][0]).sum(axis=1)
        )
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(top_k, 1)
        )


def test_chi_square_quantiles_match_reference_values():
    assert neighbours.chi_square_quantile(2, 0.95) == pytest.approx(5.991, abs=1e-3)
    assert neighbours.chi_square_quantile(12, 0.975) == pytest.approx(23.337, abs=1e-3)


def test_kdtree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(1).standard_normal((3000, 4))
    batches = list(PointIndex(points, leaf_size=16).nearest_first(points[0] + 0.1))
    distances = np.square(points - points[0] - 0.1).sum(axis=1)
    assert (
        np.concatenate([indices for _, indices in batches]).tolist()
        == np.argsort(distances).tolist()
    )
    assert [bound for bound, _ in batches] == sorted(bound for bound, _ in batches)


def test_recall_across_blocks_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((20, 24))[
        rng.integers(20, size=3000)
    ] * 3 + rng.standard_normal((3000, 24))
    points[1::3] = points[1]
    rows = list(enumerate(points.tolist()))
    vectors = table(spark, rows)
    query_vectors = vectors.filter("vec_id % 50 = 0")
    settings = {"block_rows": 200, "sample_rows": 500}
    exact = neighbours.find_nearest_neighbours(
        vectors, query_vectors, confidence=1, **settings
    )
    assert list(map(tuple, exact.collect())) == list(
        brute_force_neighbours(rows, range(0, 3000, 50))
    )
    assert (
        neighbours.recall(
            neighbours.find_nearest_neighbours(vectors, query_vectors, **settings),
            exact,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (4, [4, 4]),
        (4, [4, 4]),
    ]
    invalid_vectors = [
        None,
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 0],
        [],
        [1, 0, 0],
    ]
    vectors = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1, 0])]
    )
    result = neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 or vec_id > 4 or vec_id is null")
    )
    assert list(map(tuple, result.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 5.0),
        (0, 4, 4, 5.0),
    ]


def test_no_vectors_or_no_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1, 2])])
    for vectors, query_vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        result = neighbours.find_nearest_neighbours(vectors, query_vectors)
        assert result.collect() == [] and [dtype for _, dtype in result.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "double",
        ]


def test_nearest_embeddings_job_meets_recall_target(spark, large_sample):
    rows = corpus.read_embeddings(spark, large_sample).collect()
    query_ids = [row.vec_id for row in rows if row.vec_id % 100 == 0]
    expected = {
        (query_id, *neighbour)
        for query_id, _, *neighbour in brute_force_neighbours(rows, query_ids)
    }
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in queries.nearest_embeddings(spark, large_sample).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
