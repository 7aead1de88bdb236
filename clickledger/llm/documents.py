"""Composite keys and result joins for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.workspace import broadcast_if_small

KEY = ("doc_id", "text_hash")

MAX_BROADCAST_FINDINGS_BYTES = 32 * 1024 * 1024


def document_key() -> list[Column]:
    """Return the composite key columns: document id and text hash. Rows share a key only if both match."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_document_results(
    docs: DataFrame, results: DataFrame, col_name: str, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have one row per document key, to ``docs`` as the struct column ``col_name``.

    The size of ``results`` is measured first. If small enough, it is broadcast to avoid shuffling the texts.
    """
    lookup = broadcast_if_small(
        results.select(F.struct("*").alias(col_name)), MAX_BROADCAST_FINDINGS_BYTES
    )
    return docs.join(
        lookup,
        [
            key.eqNullSafe(F.col(col_name)[field])
            for key, field in zip(document_key(), KEY)
        ],
        how,
    )
