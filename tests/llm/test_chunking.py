"""Test content-defined chunking and passage deduplication against sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clickledger.llm import chunking, queries
from clickledger.llm.chunking import (
    GEAR,
    find_chunk_boundaries,
    deduplicate_passages,
    compute_gear_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def split_into_chunks(text: bytes) -> list[bytes]:
    ends = find_chunk_boundaries(text, 64).tolist()
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def reference_substring_dedup(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        output, duplicate_run, prev_chunk = b"", b"", b""
        for chunk in [*split_into_chunks(text.encode()), None]:
            if chunk in seen:
                duplicate_run += chunk
            else:
                n_words = len((prev_chunk + duplicate_run).split()) - len(
                    prev_chunk.split()
                )
                output = (
                    output
                    + (
                        duplicate_run
                        if len(duplicate_run) < 128 and n_words < 24
                        else b""
                    )
                    + (chunk or b"")
                )
                duplicate_run = b""
                seen |= {chunk} - {None}
                prev_chunk = chunk
        results.append(output.decode())
    return results


def test_gear_hashes_match_bytewise_rolling_hash():
    data = generate_text(0, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[2:],
        generate_text(1, 900, "ru"),
        generate_text(2, 900, "ru").replace(" ", ""),
    ],
    ids=len,
)
def test_chunks_are_bounded_valid_utf8_and_independent_of_step_size(text, monkeypatch):
    chunks = split_into_chunks(text.encode())
    assert "".join(chunk.decode() for chunk in chunks) == text and all(
        0 < len(chunk) <= 64 for chunk in chunks
    )
    monkeypatch.setattr(chunking, "_BYTES_PER_STEP", 100)
    assert split_into_chunks(text.encode()) == chunks


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3, 2000).encode()
    for offset in (0, 777, 5000):
        edited = text[:offset] + b"some new words " + text[offset:]
        assert (
            sum(map(len, set(split_into_chunks(text)) - set(split_into_chunks(edited))))
            <= 16 + 2 * 64
        )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark, as_if_large):
    passage = generate_text(4, 55)
    line = generate_text(5, 12)
    texts = [
        f"{generate_text(n, 7 * n % 90)} {passage if n % 3 else line} {generate_text(-n, 40)}"
        for n in range(10, 100)
    ]
    result = collect_sorted_rows(
        deduplicate_passages(documents(spark, enumerate(texts), 5)),
        "doc_id",
        "text",
        "removed_bytes",
    )
    assert [text for _, text, _ in result] == reference_substring_dedup(texts)
    for (doc_id, text, removed_bytes), original in zip(result, texts):
        assert removed_bytes == len(original) - len(text)
        assert (
            removed_bytes >= len(passage) - 144
            if doc_id and passage in original
            else removed_bytes == 0
        )


def test_removes_duplicate_above_word_threshold_but_below_byte_threshold(spark):
    words = random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=60)
    passage = " ".join(words)
    phrase = " ".join(words[:20])
    texts = [
        f"{generate_text(n, 30)} {passage if n % 3 else phrase} {generate_text(-n, 30)}"
        for n in range(10, 40)
    ]
    result = collect_sorted_rows(
        deduplicate_passages(documents(spark, enumerate(texts)), max_chunk_bytes=24),
        "doc_id",
        "text",
    )
    assert len(passage) < 128 and [
        doc_id for doc_id, text in result if passage in text
    ] == [0]
    assert all(
        text == texts[doc_id] for doc_id, text in result if passage not in texts[doc_id]
    )


def test_preserves_edge_case_rows_and_one_copy_of_duplicate_text(spark):
    duplicate_rows = [
        (None, generate_text(6, 100)),
        (5, generate_text(6, 100)),
        (6, generate_text(6, 100)),
    ]
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicate_rows, 2),
        "removed_bytes spans text_hash digest start",
    )
    result = deduplicate_passages(docs).collect()
    expected = [
        (doc_id, text and reference_substring_dedup([text])[0])
        for doc_id, text in make_edge_case_rows()
    ]
    expected += [(None, ""), duplicate_rows[1], (6, "")]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert all(row["spans"] == row["text_hash"] == "mine" for row in result)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_without_broadcast(
    spark, sample_dir, sample_texts, monkeypatch
):
    monkeypatch.setattr("clickledger.llm.documents.MAX_BROADCAST_FINDINGS_BYTES", 0)
    expected = list(
        zip(sample_texts, reference_substring_dedup(list(sample_texts.values())))
    )
    assert (
        collect_sorted_rows(
            queries.texts_without_repeats(spark, sample_dir), "doc_id", "text"
        )
        == expected
    )
