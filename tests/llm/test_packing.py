"""Test sequence packing plans against known optima and packed pieces against their source documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries
from clickledger.llm.packing import assemble_sequences, pack_documents
from clickledger.llm.packing_plan import (
    add_best_fit,
    solve_knapsack,
    plan_sequences,
    solve_configurations,
)
from clickledger.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    pack_token_ids,
    add_conflicting_columns,
)


def histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def count_packed_lengths(plan: dict, capacity: int) -> list:
    counts = [0] * (capacity + 1)
    for pattern, n_sequences in plan.items():
        assert 0 < sum(pattern) <= capacity
        for length in pattern:
            counts[length] += n_sequences
    return counts


def assert_valid_packing(packed_rows: list, source_rows, capacity: int) -> int:
    """Assert that pieces match the source documents with no gaps or overlaps, and return the sequence count."""
    expected = Counter()
    for doc_id, text in source_rows:
        ids = [*reference_token_ids(text), 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            expected[
                doc_id,
                piece_index,
                start,
                len(piece),
                zlib.crc32(pack_token_ids(piece)),
            ] += 1
    assert Counter(row[:5] for row in packed_rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_knapsack_table_matches_reference_recurrence():
    rng = np.random.default_rng(0)
    prices = np.where(rng.random(60) < 0.3, rng.random(60) * np.arange(60), -np.inf)
    best_values = [0.0]
    for capacity in range(1, 60):
        best_values.append(
            max(
                best_values[-1],
                *(
                    prices[length] + best_values[capacity - length]
                    for length in range(1, capacity + 1)
                ),
            )
        )
    assert solve_knapsack(prices) == pytest.approx(best_values)


@pytest.mark.parametrize("scale", [1, 1_000, 10**10])
def test_lp_solution_and_rounded_plan_cover_every_piece_once(scale):
    demand = np.append(0, np.random.default_rng(1).integers(0, 6, 200) * scale)
    lp_solution = solve_configurations(demand)
    plan = plan_sequences(demand)
    assert count_packed_lengths(lp_solution, 200) == pytest.approx(demand, rel=1e-6)
    assert count_packed_lengths(plan, 200) == demand.tolist()
    assert plan.total() <= 1.002 * add_best_fit(Counter(), demand.tolist()).total() + 1


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [
        ({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 9000),
        ({40: 1000, 30: 2000}, 1000),
        ({44: 500, 32: 500, 24: 500}, 500),
    ],
)
def test_lp_plan_is_near_optimal_where_best_fit_is_not(counts, optimum):
    demand = histogram(100, counts)
    assert plan_sequences(demand).total() <= 1.01 * optimum
    assert add_best_fit(Counter(), demand.tolist()).total() > 1.05 * optimum


def test_packs_and_assembles_edge_case_rows(spark, as_if_large):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "piece length offset sequence_id cut start",
    )
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=1,
        capacity=128,
        keep_ids=True,
    )
    packed_rows = pieces.collect()
    assert_valid_packing(packed_rows, make_edge_case_rows(), 128)
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in assemble_sequences(pieces).collect()
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["token_ids"])
        for row in packed_rows
    )


def test_equal_length_pieces_are_distributed_across_partitions(spark, as_if_large):
    rows = [(7, "a b")] * 4000
    pieces = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=1,
        capacity=10,
    )
    packed_rows = pieces.withColumn("task", F.spark_partition_id()).collect()
    assert assert_valid_packing(packed_rows, rows, 10) == 1334
    assert max(Counter(row["task"] for row in packed_rows).values()) < 1000


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(queries.TOKENIZER), end_id=1
        ).collect()
        == []
    )


def test_query_is_within_one_sequence_of_lower_bound(spark, sample_dir, sample_texts):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    lower_bound = math.ceil(sum(row["length"] for row in packed_rows) / 4096)
    assert (
        assert_valid_packing(packed_rows, sample_texts.items(), 4096) <= lower_bound + 1
    )
