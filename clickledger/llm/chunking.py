"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text. In every window of ``max_chunk_bytes``, the word start with the smallest
hash becomes a chunk boundary (winnowing; Schleimer, Wilkerson and Aiken, 2003). Boundaries depend only on nearby bytes,
so insertions have a local effect and a passage is chunked the same way at any position. Chunks are compared by digest.

Unlike mask-based boundary detection, this guarantees that at most the first ``GEAR_WINDOW + max_chunk_bytes`` and the
last ``max_chunk_bytes`` bytes of a duplicate passage go undetected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickledger.llm.documents import KEY, join_document_results, document_key
from clickledger.llm.tasks import (
    iter_texts,
    configure_text_processing,
    temp_column_name,
)
from clickledger.workspace import stage

# Each byte shifts the 16-bit hash left by one, so the hash depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# Boundary penalties: splits between words rank first, then splits inside a word, then splits inside a character.
_INSIDE_WORD = _IS_WORD_BYTE.astype(np.int64) << 16
_INSIDE_CHARACTER = np.array(
    [1 << 17 if byte & 0xC0 == 0x80 else 0 for byte in range(256)], np.int64
)
_BYTES_PER_STEP = 1 << 18
_ROWS_PER_BATCH = 1 << 16
_CHUNKS = "doc_id long, text_hash long, digest long, repeats_nearby boolean, start int, end int, n_words int"


def deduplicate_passages(
    docs: DataFrame,
    max_chunk_bytes: int = 64,
    min_span_bytes: int = 128,
    min_span_words: int = 24,
) -> DataFrame:
    """Remove duplicate passages from each ``text``, adding ``removed_bytes`` and ``removed_spans`` (byte ranges).

    The first occurrence of a chunk, by ``doc_id`` and then position, is kept. Later ones are removed only if they form
    a contiguous span of at least ``min_span_bytes`` or, for text with short words, ``min_span_words``. This preserves
    common phrases and single lines. With the defaults, every duplicate of 272 bytes or more is detected.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by text hash. Rows with the same
    id and text are treated as one document and share its result. Existing output columns are overwritten and all
    others pass through. Empty input returns no rows.
    """
    temp_col = temp_column_name()
    duplicates = repeated_spans(docs, max_chunk_bytes, min_span_bytes, min_span_words)
    joined = join_document_results(docs, stage(duplicates, "repeated-spans"), temp_col)
    spans = F.coalesce(F.col(temp_col)["spans"], F.array())
    output_cols = {
        "text": F.when(F.isnull(temp_col), F.col("text")).otherwise(
            _remove_spans(F.col("text"), spans)
        ),
        "removed_bytes": F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "removed_spans": spans,
    }
    return joined.withColumns(output_cols).drop(temp_col)


def repeated_spans(
    docs: DataFrame, max_chunk_bytes: int, min_span_bytes: int, min_span_words: int
) -> DataFrame:
    """Return the key and ``spans`` of each document with runs of duplicate chunks that meet a length threshold.

    Duplicates are resolved within each batch first, and only the batch's earliest occurrence of a digest is compared
    globally. This limits skew: a chunk that appears in every document adds one row per batch to its window partition.
    """
    if not GEAR_WINDOW <= max_chunk_bytes <= _BYTES_PER_STEP:
        raise ValueError(
            f"The largest chunk must have between {GEAR_WINDOW} and {_BYTES_PER_STEP} bytes."
        )
    configure_text_processing(docs.sparkSession)
    texts = docs.filter(F.col("text") != "").select(
        *document_key(), F.col("text").cast("binary").alias("text")
    )
    chunks = texts.mapInArrow(
        partial(_chunk_batches, max_chunk_bytes=max_chunk_bytes), _CHUNKS
    )
    occurrence = F.rank().over(
        Window.partitionBy("digest").orderBy(*map(F.asc_nulls_last, KEY), "start")
    )
    duplicates = chunks.withColumn("occurrence", occurrence).filter(
        F.col("repeats_nearby") | (F.col("occurrence") > 1)
    )

    doc_window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    return (
        duplicates.withColumn("opens", is_span_start)
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_words").alias("n_words"),
        )
        .filter(
            (F.col("end") - F.col("start") >= min_span_bytes)
            | (F.col("n_words") >= min_span_words)
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = 2 * hash + GEAR[byte]`` at every byte, doubling the window per vectorized step."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(text: bytes, max_chunk_bytes: int) -> np.ndarray:
    """Return the exclusive chunk end offsets of a non-empty text. No chunk exceeds the limit or splits a character."""
    data = np.frombuffer(text, np.uint8)
    boundaries = []
    for start in range(1, len(data) - max_chunk_bytes + 1, _BYTES_PER_STEP):
        stop = min(start + _BYTES_PER_STEP + max_chunk_bytes - 1, len(data))
        ranks = _INSIDE_WORD.take(data[start - 1 : stop - 1])
        ranks |= _INSIDE_CHARACTER.take(data[start:stop])
        ranks |= compute_gear_hashes(data[max(start - GEAR_WINDOW, 0) : stop - 1])[
            start - stop :
        ]
        ranks <<= 32
        ranks |= np.arange(start, stop)
        boundaries.append(
            _drop_consecutive_duplicates(_sliding_minimum(ranks, max_chunk_bytes))
            & 0xFFFFFFFF
        )
    return _drop_consecutive_duplicates(
        np.concatenate([*boundaries, [len(data)]])
    ).astype(np.int32)


def chunk_digests(text: bytes, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit digest per chunk. A lone collision removes nothing, as spans need several consecutive chunks."""
    stops = ends.tolist()
    digests = [
        xxh3_64_intdigest(text[start:stop]) for start, stop in zip([0, *stops], stops)
    ]
    return np.array(digests, np.uint64).view(np.int64)


def chunk_word_counts(text: bytes, ends: np.ndarray) -> np.ndarray:
    """Count the words that start in each chunk. Words are delimited by ASCII whitespace."""
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    return np.diff(word_starts.searchsorted(ends), prepend=0).astype(np.int32)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], max_chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = (
            pa.table(batch)
            .select(KEY)
            .append_column("row", pa.array(np.arange(batch.num_rows)))
        )
        keys = indexed.group_by(KEY, use_threads=False).aggregate([("row", "min")])
        keys = keys.sort_by([(name, "ascending") for name in KEY])
        chunked_docs = []
        for text in iter_texts(batch["text"]):
            ends = find_chunk_boundaries(text, max_chunk_bytes)
            chunked_docs.append(
                (ends, chunk_digests(text, ends), chunk_word_counts(text, ends))
            )
        sorted_docs = [chunked_docs[row] for row in keys["row_min"].to_pylist()]
        doc_indices, chunks = _collapse_batch_duplicates(*zip(*sorted_docs), keys)
        for start in range(0, len(doc_indices), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            columns = {
                name: keys[name].take(doc_indices[rows]).combine_chunks()
                for name in KEY
            }
            yield pa.record_batch(
                columns | {name: values[rows] for name, values in chunks.items()}
            )


def _collapse_batch_duplicates(
    ends: tuple, digests: tuple, word_counts: tuple, keys: pa.Table
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flag chunks already seen in the batch and merge each consecutive run of duplicates into one row."""
    chunk_counts = np.array([len(doc_ends) for doc_ends in ends])
    doc_indices = np.repeat(np.arange(len(chunk_counts), dtype=np.int32), chunk_counts)
    ends, digests = np.concatenate(ends), np.concatenate(digests)
    starts = np.roll(ends, 1)
    starts[np.cumsum(chunk_counts) - chunk_counts] = 0
    order = np.argsort(digests)
    ordered = digests[order]
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[
        np.minimum.reduceat(
            order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        )
    ] = False

    is_run_start = ~(is_duplicate & np.roll(is_duplicate, 1)) | (starts == 0)
    is_run_end = np.roll(is_run_start, -1)
    doc_indices = doc_indices[is_run_start]
    digests = digests[is_run_start]
    is_duplicate = is_duplicate[is_run_start]
    # Known duplicates need no further comparison, so give them a per-document shuffle key to avoid skew.
    shuffle_keys = keys["text_hash"].to_numpy() ^ keys["doc_id"].fill_null(0).to_numpy()
    digests[is_duplicate] = shuffle_keys[doc_indices[is_duplicate]]
    n_words = np.add.reduceat(
        np.concatenate(word_counts), np.flatnonzero(is_run_start), dtype=np.int32
    )
    span_cols = {
        "start": starts[is_run_start],
        "end": ends[is_run_end],
        "n_words": n_words,
    }
    return doc_indices, {"digest": digests, "repeats_nearby": is_duplicate} | span_cols


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans``, an array of sorted byte ranges, from ``text``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    stops = F.concat(spans["start"], F.array(F.octet_length(text)))

    def concat_remaining(data: Column) -> Column:
        parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    # Wrap the text in a single-element array so it is cast to binary once instead of once per span.
    return F.transform(F.array(text.cast("binary")), concat_remaining)[0]
