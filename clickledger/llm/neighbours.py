"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Each node stores a vantage point and splits the remaining points in half by their distance from it. By the triangle
inequality, the gap between a query's distance to the vantage point and a subtree's distance range is a lower bound for
every point in that subtree. A subtree is pruned if this bound times ``factor`` exceeds the current k-th best distance.
Factor 1 is exact. Larger factors prune more, but each result is at most ``factor`` times the true distance at its rank.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import top_k_per_group
from clickledger.workspace import broadcast_if_small, distribute_library, stage

_INDEX_SCHEMA = "dimensions int, shard int, position long, vec_id long, embedding array<double>, halves array<double>"
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Relative tolerance on distance bounds, well above floating-point error so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-9
_SENTINEL_ID = np.iinfo(np.int64).max
_PAIRS_PER_STEP = 8192


def build_index(
    vectors: DataFrame, rows_per_shard: int = 8192, leaf_size: int = 128
) -> DataFrame:
    """Build and stage an index with one row per ``vec_id`` and ``embedding``, in tree order within bounded shards.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Each dimensionality gets separate trees. Shards are hash-partitioned
    by id, so identical vectors do not cause skew. Other columns are ignored.
    """
    if min(rows_per_shard, leaf_size) < 2:
        raise ValueError("Shards and leaves must have room for two vectors.")
    distribute_library(vectors.sparkSession)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, child_bounds = build_tree_layout(_to_embedding_matrix(shard), leaf_size)
        tree_rows = shard.select(["dimensions", "shard", "vec_id", "embedding"]).take(
            order
        )
        tree_rows = tree_rows.add_column(2, "position", pa.array(np.arange(len(order))))
        return tree_rows.append_column(
            "halves", pa.array(child_bounds, pa.list_(pa.float64()))
        )

    sharded_vectors = _partition_vectors(vectors, "shard", rows_per_shard)
    return stage(
        sharded_vectors.groupBy("dimensions", "shard").applyInArrow(
            build_shard_tree, _INDEX_SCHEMA
        ),
        "vantage-trees",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision distance, with ties broken by the smaller id. Queries follow the same schema and
    rules as the input of :func:`build_index`. A query is compared only with vectors of the same dimensionality,
    excluding its own id. If there are fewer than ``k`` candidates, all are returned. An empty index or query set
    returns no rows. Each task holds one shard and one block of queries.
    """
    if factor < 1 or k < 1:
        raise ValueError("The factor and the number of neighbours must be at least 1.")
    distribute_library(index.sparkSession)

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        if not tree.num_rows or not query_block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        tree = tree.sort_by("position")
        knn = KnnSearch(
            query_block["vec_id"].to_numpy(),
            _to_embedding_matrix(query_block),
            min(k, tree.num_rows),
            factor,
        )
        knn.run(
            VantagePointTree(
                tree["vec_id"].to_numpy(),
                _to_embedding_matrix(tree),
                tree["halves"].to_pylist(),
            )
        )
        return knn.table()

    query_blocks = _partition_vectors(queries, "block", queries_per_block)
    keys = ["dimensions", "shard", "block"]
    tree_groups = _replicate_per_partition(index, "block", query_blocks).groupBy(keys)
    query_groups = _replicate_per_partition(query_blocks, "shard", index).groupBy(keys)
    shard_results = tree_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_k_per_group(shard_results, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are none. Useful for tuning ``factor``."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


@dataclass(frozen=True)
class VantagePointTree:
    """Array-backed tree in which each node is a contiguous range: vantage point, inner subtree, outer subtree.

    ``halves`` holds the minimum and maximum distance from each vantage point to each subtree, or ``None`` for leaves.
    """

    ids: np.ndarray
    points: np.ndarray
    halves: list[list[float] | None]


def build_tree_layout(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, list[list[float] | None]]:
    """Return the tree order and subtree distance bounds. Splitting by rank keeps the tree balanced even with ties."""
    order = np.arange(len(points))
    child_bounds = [None] * len(points)
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            # Pick the point furthest from the parent vantage point: it lies on the boundary, where distances vary most.
            order[[start, stop - 1]] = order[[stop - 1, start]]
            descendants = order[start + 1 : stop]
            distances = _distances(points[descendants], points[order[start]])
            distance_order = np.argsort(distances, kind="stable")
            descendants[:] = descendants[distance_order]
            inner, outer = _child_ranges(start, stop)
            n_inner = inner[1] - inner[0]
            child_bounds[start] = distances[
                distance_order[[0, n_inner - 1, n_inner, -1]]
            ].tolist()
            stack += [inner, outer]
    return order, child_bounds


class KnnSearch:
    """Vectorized tree search for a block of queries, tracking the current top ``k`` neighbours of each."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, k: int, factor: float
    ) -> None:
        self.ids = ids
        self.points = points
        self.k = k
        self.factor = factor
        self.best_scores = np.full((len(ids), k), math.inf)
        self.best_ids = np.full((len(ids), k), _SENTINEL_ID)
        self.compared = 0

    def run(self, tree: VantagePointTree) -> None:
        """Descend greedily to get an initial search radius for each query, then visit subtrees that cannot be pruned."""
        all_queries = np.arange(len(self.ids))
        for first_pass in (True, False):
            stack = [
                (
                    (0, len(tree.ids)),
                    all_queries,
                    np.zeros(len(all_queries)),
                    np.ones(len(all_queries), bool),
                )
            ]
            while stack:
                (start, stop), queries, lower_bounds, on_greedy_path = stack.pop()
                should_visit = (
                    on_greedy_path
                    if first_pass
                    else lower_bounds * self.factor <= self.best_scores[queries, -1]
                )
                queries = queries[should_visit]
                lower_bounds = lower_bounds[should_visit]
                on_greedy_path = on_greedy_path[should_visit]
                child_bounds = tree.halves[start]
                node_slice = slice(start, start + 1 if child_bounds else stop)
                self._offer(
                    queries if first_pass else queries[~on_greedy_path],
                    tree.ids[node_slice],
                    tree.points[node_slice],
                )
                if child_bounds and len(queries):
                    distances = _distances(self.points[queries], tree.points[start])
                    is_inner = distances <= (child_bounds[1] + child_bounds[2]) / 2
                    children = zip(
                        _child_ranges(start, stop),
                        (child_bounds[:2], child_bounds[2:]),
                        (is_inner, ~is_inner),
                    )
                    for child, (min_dist, max_dist), is_nearer_child in children:
                        gap = np.fmax(
                            min_dist - distances, distances - max_dist
                        ) - _DISTANCE_TOLERANCE * (distances + max_dist)
                        stack.append(
                            (
                                child,
                                queries,
                                np.fmax(lower_bounds, gap),
                                on_greedy_path & is_nearer_child,
                            )
                        )

    def table(self) -> pa.Table:
        rows, ranks = np.nonzero(
            (self.best_ids != _SENTINEL_ID) | np.isfinite(self.best_scores)
        )
        return pa.table(
            [self.ids[rows], self.best_ids[rows, ranks], self.best_scores[rows, ranks]],
            schema=_RESULT_SCHEMA,
        )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Prefilter all pairs with one matrix product, then compute exact distances for those that may enter the top k."""
        self.compared += len(queries) * len(ids)
        query_points = self.points[queries]
        squared_norm_sums = np.square(query_points).sum(axis=1)[:, None] + np.square(
            points
        ).sum(axis=1)
        exceeds_radius = squared_norm_sums * (
            1 - _DISTANCE_TOLERANCE
        ) - 2 * query_points @ points.T > np.square(self.best_scores[queries, -1:])
        rows, cols = np.nonzero(~exceeds_radius & (self.ids[queries, None] != ids))
        for start in range(0, len(rows), _PAIRS_PER_STEP):
            batch_rows = rows[start : start + _PAIRS_PER_STEP]
            batch_cols = cols[start : start + _PAIRS_PER_STEP]
            self._keep_best(
                queries[batch_rows],
                ids[batch_cols],
                _distances(query_points[batch_rows], points[batch_cols]),
            )

    def _keep_best(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(queries)
        query_indices = np.concatenate([np.repeat(unique_queries, self.k), queries])
        ids = np.concatenate([self.best_ids[unique_queries].ravel(), ids])
        scores = np.concatenate([self.best_scores[unique_queries].ravel(), scores])
        order = np.lexsort((ids, scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(self.k)
        ]
        self.best_ids[unique_queries], self.best_scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _partition_vectors(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and add ``dimensions`` and a hash partition id."""
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    valid_vectors = typed_vectors.filter(
        F.isnotnull("vec_id") & _is_valid_vector(F.col("embedding"))
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    staged = stage(
        deduplicated.withColumn("dimensions", F.size("embedding")), "vectors"
    )
    partition_counts = broadcast_if_small(
        staged.groupBy("dimensions").agg(
            F.ceil(F.count("*") / rows_per_partition).alias("n_parts")
        )
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("n_parts")).cast("int")
    return (
        lookup_join(staged, partition_counts, ["dimensions"])
        .withColumn(partition_col, partition_id)
        .drop("n_parts")
    )


def _replicate_per_partition(
    df: DataFrame, partition_col: str, other: DataFrame
) -> DataFrame:
    """Replicate each row once per partition of ``other`` with the same dimensionality."""
    max_partition_ids = broadcast_if_small(
        other.groupBy("dimensions").agg(F.max(partition_col).alias("last"))
    )
    return (
        lookup_join(df, max_partition_ids, ["dimensions"])
        .withColumn(partition_col, F.explode(F.sequence(F.lit(0), "last")))
        .drop("last")
    )
