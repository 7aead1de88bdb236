"""Tests for shard assignment, using a plain Python running sum as the reference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_shards_are_contiguous_and_within_one_row_of_target_size(spark):
    rows = [
        (doc_id * doc_id, generate_text(doc_id, doc_id % 50, "de"))
        for doc_id in range(400)
    ]
    sizes = [len(text.encode()) + 8 for _, text in rows]
    expected = []
    shard_row_counts = Counter()
    shard_bytes = Counter()
    for (doc_id, _), size in zip(rows, sizes):
        shard = (2 * shard_bytes.total() + size) * 7 // (2 * sum(sizes))
        expected.append((doc_id, size, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += 1
        shard_bytes[shard] += size
    result = assign_shards(documents(spark, rows), 7)
    assert collect_sorted_rows(result, "doc_id", "size", "shard", "slot") == expected
    assert all(
        abs(num_bytes - sum(sizes) / 7) <= max(sizes)
        for num_bytes in shard_bytes.values()
    )
    assert "Python" not in physical_plan(
        result
    ) and "SinglePartition" not in physical_plan(result)


def test_assigns_slots_to_edge_case_rows_and_preserves_extra_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "size SHARD slot place start"
    )
    result = sorted(
        assign_shards(docs, 24).collect(), key=lambda row: (row["shard"], row["slot"])
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        make_edge_case_rows()
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 8 and row["start"] == "mine"
        for row in result
    )
    shard_row_counts = Counter(row["shard"] for row in result)
    doc_ids = [row["doc_id"] for row in result]
    assert [row["slot"] for row in result] == [
        slot for count in shard_row_counts.values() for slot in range(count)
    ]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None] and set(
        shard_row_counts
    ) <= set(range(24))


def test_identical_rows_are_distributed_across_shards_and_partitions(spark):
    result = assign_shards(documents(spark, [(1, "same")] * 2400), 24).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(result, "shard", "slot") == [
        (shard, slot) for shard in range(24) for slot in range(100)
    ]
    assert max(Counter(collect_sorted_rows(result, "task")).values()) < 600


def test_written_shard_contains_all_assigned_documents(spark, tmp_path):
    rows = [(doc_id, "text") for doc_id in range(30)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards" / "shard=1")), "doc_id", "text"
        )
        == rows[10:20]
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
