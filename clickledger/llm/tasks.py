"""Shared helpers for operators that run Python code in Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickledger.functions.columns import as_column
from clickledger.workspace import distribute_library

TextFunction = Callable[[bytes | None], tuple]
SliceFunction = Callable[[list[bytes | None]], Iterable[tuple]]

# Approximate bytes of text converted to Python objects at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

BATCH_BYTES = 7 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_processing(spark: SparkSession) -> None:
    """Distribute the library to executors and cap the Arrow batch size in bytes, unless a limit is already set.

    Spark's default suits small rows. A batch of full documents is copied several times, all in off-heap memory.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a top-level column, evaluating the struct once."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_text_udf(
    spark: SparkSession,
    text: Column | str,
    schema: str,
    func_factory: Callable[[], TextFunction],
) -> Column:
    """Map each full text, as bytes, to a struct using the function that ``func_factory`` creates once per task."""
    return apply_slice_udf(spark, text, schema, lambda: partial(map, func_factory()))


def apply_slice_udf(
    spark: SparkSession,
    text: Column | str,
    schema: str,
    func_factory: Callable[[], SliceFunction],
) -> Column:
    """Like :func:`apply_text_udf`, but the function maps a slice from :func:`iter_slices` to one tuple per text."""
    configure_text_processing(spark)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = func_factory()
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(list(process_slice(texts)), arrow_type)

    # Mark as nondeterministic to prevent filter pushdown below the projection, which would process every text twice.
    return process_batches.asNondeterministic()(as_column(text).cast("binary"))


def iter_slices(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """Yield the texts in order as lists of about ``SLICE_BYTES`` bytes, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop].to_pylist()


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts, replacing nulls with empty bytes."""
    return (text or b"" for text_slice in iter_slices(texts) for text in text_slice)
