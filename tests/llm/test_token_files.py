"""Tests for token files: lossless round trips, file format, and handling of failed tasks and corrupt files."""

from __future__ import annotations

import shutil
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import queries
from clickledger.llm.token_files import TokenFile, read_token_files, write_token_files
from clickledger.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    pack_token_ids,
    add_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, spark_settings

SEQUENCE_LENGTH = 16


def write(docs, output_dir, end_id: int = 1):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    return write_token_files(
        docs,
        str(output_dir),
        tokenizer_path,
        end_id,
        SEQUENCE_LENGTH,
        sequences_per_batch=5,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "data set"
    with spark_settings(spark, LARGE_DATA_CONF):
        write(
            add_conflicting_columns(
                documents(spark, make_edge_case_rows()), "part text_hash start n_tokens"
            ),
            path,
        )
    return path


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = Counter(
        (doc_id, pack_token_ids([*reference_token_ids(text), 1]))
        for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row["doc_id"], row["token_ids"]) for row in stored_rows) == expected
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row["start"] for row in stored_rows] == list(
        accumulate((row["n_tokens"] for row in stored_rows[:-1]), initial=0)
    )


def test_random_access_is_zero_copy_and_only_last_sequence_is_padded(spark, folder):
    manifest = spark.read.parquet(str(folder / "manifest")).orderBy("number").collect()
    token_stream = []
    assert len(manifest) > 3
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        with TokenFile(str(folder / entry["file"])) as file:
            assert file.reader.schema.types[:2] == [
                pa.list_(pa.uint16(), SEQUENCE_LENGTH),
                pa.list_(pa.bool_(), SEQUENCE_LENGTH),
            ]
            sequences = [file[index] for index in reversed(range(len(file)))][::-1]
            assert (
                len(sequences) == entry["n_sequences"]
                and pa.total_allocated_bytes() <= allocated_before
            )
            assert all(mask.true_count == SEQUENCE_LENGTH for _, mask in sequences[:-1])
            token_stream += [
                token
                for token_ids, mask in sequences
                for token in token_ids[np.array(mask)]
            ]
    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert pack_token_ids(token_stream) == b"".join(
        row["token_ids"] for row in stored_rows
    )


def test_ignores_orphaned_files_and_detects_corrupt_files(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    first_file, second_file, *_ = sorted((copy_dir / "data").iterdir())
    shutil.copy(first_file, copy_dir / "data" / "000000-unfinished.arrow")
    assert read_token_files(spark, str(copy_dir)).count() == len(make_edge_case_rows())
    shutil.copy(first_file, second_file)
    with pytest.raises(Exception, match="does not hold the ids"):
        read_token_files(spark, str(copy_dir)).collect()


def test_large_token_ids_are_stored_in_32_bits(spark, tmp_path):
    write(documents(spark, [(1, "a")]), f"file:{tmp_path}/wide ids", end_id=70_000)
    stored_df = read_token_files(spark, f"file:{tmp_path}/wide ids")
    assert collect_sorted_rows(stored_df, "token_ids") == [
        (pack_token_ids([*reference_token_ids("a"), 70_000]),)
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    assert write(documents(spark, []), tmp_path / "none").count() == 0
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_query_offsets_and_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    expected, offset = [], 0
    for doc_id, text in sample_texts.items():
        token_ids = [*reference_token_ids(text), 1]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == expected
