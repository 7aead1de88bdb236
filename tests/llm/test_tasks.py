"""Tests for batching and slicing the text sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from clickledger.llm.tasks import (
    BATCH_BYTES,
    SLICE_BYTES,
    configure_text_processing,
    iter_slices,
)
from clickledger.session import clone_session


def test_slices_preserve_order_without_splitting_texts():
    texts = [None, b"", *[b"x" * (SLICE_BYTES // 3)] * 7, b"y" * 3 * SLICE_BYTES, b"z"]
    slices = list(iter_slices(pa.array(texts)))
    assert [text for text_slice in slices for text in text_slice] == texts and len(
        slices
    ) > 3


def test_batches_of_long_texts_are_bounded_in_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    configure_text_processing(spark)
    texts_df = spark.range(300, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    assert (
        texts_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 1.1 * BATCH_BYTES
    )


def test_preserves_custom_session_batch_limit(spark):
    custom_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "12345"}
    )
    configure_text_processing(custom_session)
    assert (
        custom_session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "12345"
    )
