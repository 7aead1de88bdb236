"""Test near-duplicate grouping against brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from clickledger.llm import near_duplicates, queries
from clickledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from clickledger.llm.sketches import Sketcher
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import max_operator_output_rows, collect_sorted_rows

SKETCHER = Sketcher(shingle_words=3, min_percent=85)
COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    shingle_sets, groups = {
        doc_id: get_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if 100 * min(sizes) >= 85 * max(sizes)
            else 0
        )
        if overlap and 100 * overlap >= 85 * (sum(sizes) - overlap):
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture
def last_step():
    with patch.object(
        near_duplicates,
        "_tiles_across_blocks",
        wraps=near_duplicates._tiles_across_blocks,
    ) as spy:
        yield spy


@pytest.mark.parametrize(("shift", "deviation"), [(2, 0.015), (16, 0.035)])
def test_sketch_estimates_are_unbiased_with_no_false_negatives(shift, deviation):
    hamming_distances = []
    for start in range(0, 300_000, 1000):
        texts = numbered_words(start, start + 202), numbered_words(
            start + shift, start + shift + 202
        )
        left, right = (
            SKETCHER.samples(SKETCHER.shingles(text.encode())) for text in texts
        )
        assert (SKETCHER.band_keys(left) == SKETCHER.band_keys(right)).any()
        hamming_distances.append(
            np.bitwise_count(
                SKETCHER.odd_sketch(left) ^ SKETCHER.odd_sketch(right)
            ).sum()
        )
    estimates = SKETCHER.estimate(np.array(hamming_distances))
    assert (
        estimates.mean() == pytest.approx((200 - shift) / (200 + shift), abs=0.005)
        and estimates.std() < deviation
    )
    assert (
        max(hamming_distances) <= SKETCHER.max_differing_bits
        and SKETCHER.estimate(SKETCHER.max_differing_bits) > 0.65
    )


@pytest.mark.parametrize("shingles_per_block", [10**6, 15_000])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, as_if_large, last_step, shingles_per_block
):
    texts = [
        apply_random_edits(generate_text(0, 120), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(1, 100), seed // 2, 3) + " end" * (seed % 2)
        for seed in range(120)
    ]
    texts += [numbered_words(start, start + 102) for start in range(0, 400, 8)]
    texts += [numbered_words(1000, 1000 + size + 2) for size in (17, 20)]
    texts += [numbered_words(2000, 2000 + size + 2) for size in (84, 100)]
    texts += [generate_text(2, 40)] * 150 + [
        generate_text(2, 40).upper(),
        "É a",
        "é a",
        "é\tA",
        "",
        None,
    ]
    random.Random(0).shuffle(texts)
    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), SKETCHER, shingles_per_block
    )
    assert collect_sorted_rows(groups, *COLUMNS) == brute_force_dedup(
        dict(enumerate(texts))
    )
    assert last_step.called == (shingles_per_block < 10**6)


def test_shared_template_does_not_trigger_cross_block_comparison(spark, last_step):
    distinct_texts = [
        f"{numbered_words(0, 100)} {generate_text(seed, 12 + seed % 5)}"
        for seed in range(1500)
    ]
    near_duplicate_texts = [f"{text} too" for text in distinct_texts[:500]]
    base_text = numbered_words(500, 600)
    variants = [f"{base_text} {generate_text(seed, 14)}" for seed in range(1000)]
    groups = group_near_duplicates(
        documents(
            spark,
            enumerate([*distinct_texts, *near_duplicate_texts, *variants, base_text]),
        ),
        SKETCHER,
    )
    components = [
        component
        for _, component in collect_sorted_rows(groups, "doc_id", "component_id")
    ]
    assert (
        components == [*range(1500), *range(500), *[2000] * 1001]
        and not last_step.called
    )


def test_shared_shingles_are_not_exploded_per_near_duplicate(spark):
    texts = dict(
        enumerate(
            apply_random_edits(generate_text(0, 200), seed, 1 + seed % 6)
            for seed in range(600)
        )
    )
    with patch.object(near_duplicates, "stage", wraps=near_duplicates.stage) as spy:
        groups = group_near_duplicates(
            documents(spark, texts.items()), SKETCHER, shingles_per_block=200_000
        )
    assert collect_sorted_rows(groups, *COLUMNS) == brute_force_dedup(texts)
    staged_dfs = {stage_name: df for (df, stage_name), _ in spy.call_args_list}
    assert (
        max_operator_output_rows(staged_dfs["rare-shingles"])
        < sum(len(get_shingles(text)) for text in texts.values()) / 5
    )


@pytest.mark.parametrize("n_blocks", [1, 7, 60])
def test_shingles_are_ranked_by_global_frequency(spark, n_blocks):
    shingle_sets = [
        random.Random(node).sample(range(-20, 20 + 4 * node), 10 + node % 20)
        for node in range(60)
    ]
    rows = [
        (node % n_blocks, node, node // 2, shingles)
        for node, shingles in enumerate(shingle_sets)
    ]
    rows += [(-1, 60, 60, [1000, 1001]), (-2, 61, 61, [0, 1002, 1003])]
    counts = Counter(shingle for *_, shingles in rows for shingle in shingles)
    expected = []
    for _, node, label, shingles in rows:
        shared = sorted(
            (-counts[shingle], shingle) for shingle in shingles if counts[shingle] > 1
        )
        ranked = [
            (node, label, len(shingles), shingle, rank)
            for rank, (_, shingle) in enumerate(shared, 1)
        ]
        expected += [row for row in ranked if 100 * row[-1] >= 80 * len(shingles)]
    blocks = spark.createDataFrame(
        rows, "block long, node long, label long, shingles array<long>"
    )
    assert collect_sorted_rows(
        near_duplicates._explode_prefix_shingles(blocks, 80)
    ) == sorted(expected)


def test_edge_case_dedup_keeps_one_row_per_group_and_all_columns(spark):
    duplicate_rows = [
        (None, generate_text(3, 100)),
        (8, apply_random_edits(generate_text(3, 100), 1, 1)),
        (None, generate_text(-5, 90) + " more"),
    ]
    rows = [
        *make_edge_case_rows(),
        (7, generate_text(3, 100)),
        (None, None),
        *duplicate_rows,
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "row node label kept text_hash bands wanted"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [*(set(rows) - set(duplicate_rows)), (None, None)]
    )
    sizes = Counter(
        collect_sorted_rows(
            group_near_duplicates(docs, SKETCHER), "doc_id", "n_shingles"
        )
    )
    assert sizes == Counter((doc_id, len(get_shingles(text))) for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_dedup(sample_texts)


def test_query_marks_rows_as_kept_when_doc_id_equals_component_id(spark, tmp_path):
    text = generate_text(0, 60)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.near_duplicate_groups(spark, str(tmp_path))
    expected = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (None, 1, False),
        (3, 3, True),
    ]
    assert Counter(
        collect_sorted_rows(result, "doc_id", "component_id", "kept")
    ) == Counter(expected)
