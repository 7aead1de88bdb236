"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence capacity."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.packing_plan import Pattern, plan_sequences
from clickledger.llm.sharding import compute_prefix_sums
from clickledger.llm.tasks import (
    SliceFunction,
    apply_slice_udf,
    temp_column_name,
    with_struct_fields,
)
from clickledger.llm.tokens import (
    library_encoder,
    pack_ids,
    broadcast_tokenizer,
    unpack_ids,
)
from clickledger.workspace import stage


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    keep_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and its ``offset`` within that sequence.

    The full ``text`` is tokenized and ``end_id`` is appended, so a null or empty text yields one token. Only documents
    longer than ``capacity`` are split, into full-length pieces and a remainder. Each row has the ``doc_id``, ``piece``
    index, ``start`` position in the document, ``length`` and ``ids_crc32`` checksum. Set ``keep_ids`` to include the
    ``token_ids`` needed by :func:`assemble_sequences`. Rows with null or duplicate ids are packed normally, pieces of
    equal length are assigned in id order, and other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    pieces = stage(
        _split_documents(docs, tokenizer_path, end_id, capacity, keep_ids), "pieces"
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    # Rank pieces globally by length to avoid skew when most pieces have the same length.
    rank_col = temp_column_name()
    prefix_sum_col = temp_column_name()
    ranked, _ = compute_prefix_sums(
        pieces,
        ["length", "doc_id", "piece", "ids_crc32"],
        "length",
        rank_col,
        prefix_sum_col,
    )
    return with_struct_fields(
        ranked, _place(docs.sparkSession, plan_sequences(demand), rank_col)
    ).drop(rank_col, prefix_sum_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return ``token_ids``, ``doc_ids`` and ``lengths`` for each sequence. Requires pieces packed with ``keep_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool
) -> DataFrame:
    load_encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, library_encoder
    )

    def make_splitter() -> SliceFunction:
        encode = load_encoder()
        packed_end_id = pack_ids([end_id])

        def split_tokens(packed_ids: bytes) -> tuple:
            token_ids = unpack_ids(packed_ids + packed_end_id)
            pieces = []
            for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                piece = token_ids[start : start + capacity]
                pieces.append(
                    (
                        piece_index,
                        start,
                        len(piece),
                        zlib.crc32(piece),
                        piece.tobytes() if keep_ids else None,
                    )
                )
            return (pieces,)

        return lambda texts: map(split_tokens, encode(texts))

    schema = "pieces array<struct<piece int, start long, length long, ids_crc32 long, token_ids binary>>"
    encoded = docs.select(
        "doc_id",
        apply_slice_udf(docs.sparkSession, "text", schema, make_splitter).alias("cut"),
    )
    pieces = encoded.select("doc_id", F.inline("cut.pieces"))
    return pieces if keep_ids else pieces.drop("token_ids")


def _place(spark: SparkSession, plan: Counter[Pattern], rank_col: str) -> Column:
    """Map each piece's rank to its ``sequence_id`` and ``offset``.

    A run is the set of slots that one pattern provides for one length. Sorted by length, runs map to consecutive rank
    ranges. As with patterns, the number of runs is bounded by the capacity, so they are small enough to broadcast.
    """
    runs, first_sequence_id = [], 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, multiplicity in Counter(pattern).items():
            runs.append(
                (
                    length,
                    first_sequence_id,
                    offset,
                    multiplicity,
                    n_sequences * multiplicity,
                )
            )
            offset += length * multiplicity
        first_sequence_id += n_sequences
    broadcast_runs = spark.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, 5)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, first_sequence_ids, offsets, multiplicities, run_sizes = (
            broadcast_runs.value.T
        )
        first_ranks = np.cumsum(run_sizes) - run_sizes
        for batch in batches:
            ranks = batch.to_numpy()
            run_index = np.searchsorted(first_ranks, ranks, side="right") - 1
            sequence_index, slot_index = np.divmod(
                ranks - first_ranks[run_index], multiplicities[run_index]
            )
            assignments = [
                first_sequence_ids[run_index] + sequence_index,
                offsets[run_index] + slot_index * lengths[run_index],
            ]
            yield pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    return assign_slots(rank_col)
