"""Test vantage-point tree search against brute-force k-nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickledger.llm import queries
from clickledger.llm.neighbours import (
    KnnSearch,
    VantagePointTree,
    build_tree_layout,
    build_index,
    recall,
    search,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def brute_force_knn(points: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            vec_id
            for vec_id in points
            if vec_id != query_id and len(points[vec_id]) == len(points[query_id])
        ]
        squared_dists = sorted(
            (
                sum((a - b) ** 2 for a, b in zip(points[query_id], points[vec_id])),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, math.sqrt(squared_dist))
            for rank, (squared_dist, vec_id) in enumerate(squared_dists[:k], 1)
        ]
    return neighbours


def run_search(points: np.ndarray, approximation_factor: float) -> KnnSearch:
    order, splits = build_tree_layout(points, leaf_size=8)
    knn_search = KnnSearch(np.arange(50), points[:50], 5, approximation_factor)
    knn_search.run(VantagePointTree(order, points[order], splits))
    return knn_search


def test_factor_one_is_exact_and_larger_factor_prunes_more_with_bounded_error():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    expected = brute_force_knn(dict(enumerate(points.tolist())), range(50), 5)
    exact = run_search(points, 1.0)
    approximate = run_search(points, 3.0)
    assert exact.best_ids.ravel().tolist() == [row[2] for row in expected]
    assert (
        approximate.compared < 0.6 * exact.compared and exact.compared < 0.1 * 50 * 3000
    )
    assert (approximate.best_scores <= 3 * exact.best_scores).all() and (
        approximate.best_scores > exact.best_scores
    ).any()


def test_search_is_numerically_stable_far_from_origin():
    points = 1e9 + np.random.default_rng(1).integers(0, 40, size=(300, 2)).astype(float)
    expected = brute_force_knn(dict(enumerate(points.tolist())), range(50), 5)
    assert run_search(points, 1.0).best_ids.ravel().tolist() == [
        row[2] for row in expected
    ]


def test_handles_ties_and_skew_across_shards_and_blocks(spark, as_if_large):
    grid = np.random.default_rng(2).integers(1, 6, size=(600, 3)).astype(float)
    grid[::3] = 2.0
    points = dict(enumerate(grid.tolist(), -300))
    vectors_df = vectors(spark, points.items())
    index = build_index(vectors_df, rows_per_shard=100, leaf_size=4)
    result = search(
        index, vectors_df.filter("vec_id % 10 = 0"), k=7, queries_per_block=16
    )
    assert collect_sorted_rows(result) == brute_force_knn(
        points, [vec_id for vec_id in points if vec_id % 10 == 0], 7
    )
    assert max(count for _, count in index.groupBy("shard").count().collect()) < 150


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 2.0],
        3: [3.0, 0.0],
        4: [1.0, 1.0, 1.0],
        5: [2.0, 1.0, 1.0],
        6: [9.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = add_conflicting_columns(
        vectors(spark, rows), "shard block dimensions score rank position"
    )
    result = search(build_index(vectors_df), vectors_df)
    assert collect_sorted_rows(result) == brute_force_knn(
        valid_vectors, valid_vectors, 10
    )
    assert recall(result.filter("rank = 1"), result) == 5 / 8


def test_empty_input_returns_no_rows(spark):
    vectors_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = vectors(spark, [])
    assert (
        search(build_index(empty_df), vectors_df).collect()
        == search(build_index(vectors_df), empty_df).collect()
        == []
    )


def test_query_has_high_recall_and_exact_distances(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    points = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_knn(
            points, [n for n in points if n % 100 == 0], 10
        )
    }
    result = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    assert (
        len(result)
        == len(expected)
        <= len(
            {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in result}
            & expected
        )
        / 0.9
    )
    for query_id, _, neighbour_id, score in result:
        assert score == pytest.approx(
            math.dist(points[query_id], points[neighbour_id]), 1e-12
        )
