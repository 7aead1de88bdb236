"""Distributed computation of expected visits in an absorbing Markov chain with any number of states.

Expected visits are given by the fundamental matrix, the inverse of ``I - Q``, where ``Q`` holds the transition
probabilities. ``I - Q`` is stored as a DataFrame of square tiles, omitting all-zero tiles, and inverted by block
Gauss-Jordan elimination: one step per tile row, with at most three tiles in any task. It is diagonally dominant, so
no row swaps are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.workspace import distribute_library, stage

STATES_PER_TILE = 1024

_TILE_SCHEMA = "i long, j long, tile binary"


def expected_visits(
    transitions: DataFrame, n_states: int, states_per_tile: int = STATES_PER_TILE
) -> DataFrame:
    """Return the expected visits from each ``state`` to itself (``own_visits``) and to state 0 (``visits_to_first``).

    The starting state counts as a visit. States are zero-indexed, and ``transitions`` has ``origin``, ``target`` and
    ``chance`` columns. Every walk must eventually be absorbed.
    """
    spark = transitions.sparkSession
    distribute_library(spark)
    n_tiles = math.ceil(n_states / states_per_tile)
    side = math.ceil(n_states / n_tiles)
    identity = spark.range(n_tiles * side).select(
        F.col("id").alias("origin"), F.col("id").alias("target"), F.lit(1.0)
    )
    entries = transitions.select(
        "origin", "target", (-F.col("chance")).alias("value")
    ).union(identity)
    indexed_entries = entries.withColumns(
        {"i": F.floor(F.col("origin") / side), "j": F.floor(F.col("target") / side)}
    )
    tiles = stage(
        _apply_per_tile(indexed_entries, partial(_build_dense_tile, side)), "chain"
    )
    for pivot_index in range(n_tiles):
        tiles = _eliminate(tiles, pivot_index)

    def extract_visits(key: tuple, tile_row: pa.Table) -> pa.Table:
        i = key[0].as_py()
        matrices = _matrices_by_column(tile_row, "j")
        visits_to_first = matrices[0][:, 0] if 0 in matrices else np.zeros(side)
        states = np.arange(i * side, (i + 1) * side)
        return pa.table(
            {
                "state": states,
                "own_visits": matrices[i].diagonal(),
                "visits_to_first": visits_to_first,
            }
        )

    tile_rows = tiles.filter((F.col("j") == F.col("i")) | (F.col("j") == 0)).groupBy(
        "i"
    )
    visits = tile_rows.applyInArrow(
        extract_visits, "state long, own_visits double, visits_to_first double"
    )
    return visits.filter(F.col("state") < n_states)


def _eliminate(tiles: DataFrame, pivot_index: int) -> DataFrame:
    """Run one Gauss-Jordan step: normalise the pivot row and subtract a multiple of it from every other tile row."""
    pivot_row = tiles.filter(F.col("i") == pivot_index)
    other_rows = tiles.filter(F.col("i") != pivot_index)
    pivot_column = other_rows.filter(F.col("j") == pivot_index)

    def replicate_tiles(
        source: DataFrame, axis: str, targets: DataFrame, role: str
    ) -> DataFrame:
        with_targets = source.withColumn(
            "places", targets.agg(F.collect_list(axis)).scalar()
        )
        return _with_role(with_targets.withColumn(axis, F.explode("places")), role)

    pivots = replicate_tiles(
        pivot_row.filter(F.col("j") == pivot_index), "j", pivot_row, "pivot"
    )
    normalised_row = stage(
        _apply_per_tile(
            _with_role(pivot_row.filter(F.col("j") != pivot_index), "own").union(
                pivots
            ),
            _divide_by_pivot,
        ),
        "chain",
    )
    factors = replicate_tiles(pivot_column, "j", pivot_row, "column").union(
        replicate_tiles(normalised_row, "i", pivot_column, "row")
    )
    reduced_rows = _apply_per_tile(
        _with_role(other_rows.filter(F.col("j") != pivot_index), "own").union(factors),
        _subtract_tile_product,
    )
    return stage(reduced_rows, "chain").union(normalised_row)


def _build_dense_tile(side: int, entries: pa.Table) -> np.ndarray:
    tile = np.zeros((side, side))
    rows, columns = (entries[name].to_numpy() % side for name in ("origin", "target"))
    np.add.at(tile, (rows, columns), entries["value"].to_numpy())
    return tile


def _divide_by_pivot(group: pa.Table) -> np.ndarray:
    matrices = _matrices_by_column(group, "role")
    return (
        np.linalg.solve(matrices["pivot"], matrices["own"])
        if "own" in matrices
        else np.linalg.inv(matrices["pivot"])
    )


def _subtract_tile_product(group: pa.Table) -> np.ndarray:
    matrices = _matrices_by_column(group, "role")
    return matrices.get("own", 0.0) - (
        matrices["column"] @ matrices["row"] if "row" in matrices else 0.0
    )


def _apply_per_tile(
    df: DataFrame, tile_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    def compute_tile(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "i": [key[0].as_py()],
                "j": [key[1].as_py()],
                "tile": [tile_fn(group).tobytes()],
            }
        )

    # Sparse tiles are small but slow to process. An explicit partition count stops Spark from coalescing them by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, "i", "j")
        .groupBy("i", "j")
        .applyInArrow(compute_tile, _TILE_SCHEMA)
    )


def _with_role(tiles: DataFrame, role: str) -> DataFrame:
    return tiles.select("i", "j", "tile", F.lit(role).alias("role"))


def _matrices_by_column(group: pa.Table, key_column: str) -> dict:
    """Deserialise the group's tiles into square matrices, keyed by ``key_column``."""
    flat_tiles = map(np.frombuffer, group["tile"].to_pylist())
    return {
        key: values.reshape(math.isqrt(len(values)), -1)
        for key, values in zip(group[key_column].to_pylist(), flat_tiles)
    }
