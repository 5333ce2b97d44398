"""Test the approximate nearest neighbour index against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalise
from shelfcast.llm.neighbours import IndexConfig, VectorIndex
from tests.support import frame, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def create_vectors_df(spark, matrix: np.ndarray):
    return frame(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))


def brute_force_knn(matrix: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(matrix.astype(float) * matrix[query_id], axis=1)[:, -1]
        top_k = [id_ for id_ in np.argsort(-scores, kind="stable") if id_ != query_id][
            :k
        ]
        rows += [
            (query_id, rank, id_, scores[id_]) for rank, id_ in enumerate(top_k, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Vectors clustered around 40 centres, with widely varying norms."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    points += 0.5 * rng.normal(size=points.shape)
    return (points * rng.lognormal(0, 0.3, (4000, 1))).astype(np.float32)


def test_meets_recall_on_held_out_queries(spark, clustered):
    vectors_df = create_vectors_df(spark, clustered)
    index = VectorIndex(vectors_df, IndexConfig(sample_size=1000))
    primary_count, posting_count = index.postings.agg(
        F.count_if("home"), F.count("*")
    ).first()
    assert primary_count == len(clustered) < posting_count <= 4 * len(clustered)

    tuning = index.tune(vectors_df.filter("vec_id % 20 IN (1, 2)"), k=10)
    assert tuning.recall >= 0.95 and tuning.ratio < 1.5
    neighbours = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 10, tuning.ratio)
    )
    expected = {
        (query_id, id_, score)
        for query_id, _, id_, score in brute_force_knn(clustered, 10)
    }
    assert [rank for _, rank, *_ in neighbours] == [*range(1, 11)] * 200
    assert sum(
        (query_id, id_, score) in expected for query_id, _, id_, score in neighbours
    ) >= 0.9 * len(expected)


def test_probing_all_lists_is_exact_with_many_duplicates_and_small_tiles(
    spark, clustered
):
    matrix = clustered[:600].copy()
    matrix[::3] = 3 * matrix[0]
    vectors_df = create_vectors_df(spark, matrix)
    index = VectorIndex(vectors_df, IndexConfig(tile_rows=12))
    neighbours_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 5, math.inf)
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(matrix, 5)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (1, [3.0]), (2, [-1.0, -1.0]), (3, [1.0, 1.0])]
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit(1) for name in ("id", "score", "list", "length")}
    )
    neighbours_df = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 2, -3.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    index = VectorIndex(empty_df)
    assert index.search(empty_df, 3).collect() == []
    assert (
        index.search(frame(spark, VECTORS_SCHEMA, [(1, [1.0, 2.0])]), 3).collect() == []
    )


def test_posting_lists_are_balanced_on_skewed_data():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 8))
    points[:3000] = 0.05 * points[:3000] + 1
    graph = CentroidGraph(fit_balanced_centroids(l2_normalise(points), 40, rng))
    list_ids, _ = graph.assign(l2_normalise(points), 1, 1.0)
    assert np.bincount(list_ids[:, 0]).max() < 2 * 100


def test_graph_search_selects_lists_within_distance_ratio():
    rng = np.random.default_rng(2)
    graph = CentroidGraph(l2_normalise(rng.normal(size=(2000, 8))))
    list_sizes = np.ones(2000, int)
    for query in l2_normalise(rng.normal(size=(30, 8))):
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected = np.flatnonzero(distances <= 1.3 * distances.min())
        assert sorted(graph.select(query, 1.3, list_sizes, 1)) == expected.tolist()
        assert len(graph.select(query, 1.0, list_sizes, 50)) == 50
