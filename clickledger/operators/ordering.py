"""Global ranks, running totals and lead values, without shuffling the table into a single partition.

An unpartitioned window runs in a single task, and a window partitioned by user or vertical runs each hot key in one.
These operators range-partition the table by its full sort key instead, so a hot key spans many partitions. Only one
summary row per partition is collected to the driver.

The sort key should be unique: tied rows have a nondeterministic order and end up in the same partition.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import total
from clickledger.workspace import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition id in its upper bits and the row position in the lower 33.
_POSITION_BITS = 33
_ROW_POSITION_COLUMN = "_place"
_ROWS_PER_BLOCK = 16_384


def sort_keys(order_by: Order) -> list[Column]:
    """Build sort expressions. A bare column name sorts ascending with nulls last. Strings sort by code point."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def assign_ids(
    df: DataFrame, id_column: str, order_by: Order, after: int = 0
) -> DataFrame:
    """Assign consecutive ids in sort order, starting at ``after + 1``."""
    partitioned = _sort_into_partitions(df, order_by)
    partition_offset = _compute_partition_offsets(
        partitioned, {id_column: F.count("*")}
    )[id_column]
    position = F.col(_ROW_POSITION_COLUMN).bitwiseAND(2**_POSITION_BITS - 1)
    return partitioned.select(
        (partition_offset + position + (after + 1)).alias(id_column), *df.columns
    )


def largest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, which new ids continue from, or 0 for an empty table."""
    return df.agg(F.max(id_column)).first()[0] or 0


def running_totals(df: DataFrame, order_by: Order, **sums: str) -> DataFrame:
    """For each ``name=column``, add ``name`` as the cumulative sum of ``column``, including the current row.

    Use integer or decimal columns: they are exact, so the sum over any row range is the difference of two totals.
    """
    partitioned = _sort_into_partitions(df, order_by)
    offsets = _compute_partition_offsets(
        partitioned, {name: total(column) for name, column in sums.items()}
    )
    running_window = (
        Window.partitionBy(_slice())
        .orderBy(_ROW_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.coalesce(F.sum(column).over(running_window), F.lit(0))
        for name, column in sums.items()
    }
    return partitioned.withColumns(
        {name: offsets[name] + local_sums[name] for name in sums}
    ).drop(_ROW_POSITION_COLUMN)


def with_lead(
    df: DataFrame,
    order_by: Order,
    output_column: str,
    value: Column,
    block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the next row's ``value``: a global ``lead``, computed in fixed-size blocks."""
    numbered = assign_ids(df, _ROW_POSITION_COLUMN, order_by)
    position = F.col(_ROW_POSITION_COLUMN)
    row_block = F.floor(position / block)
    prev_row_block = F.floor((position - 1) / block)
    # Replicate each block's first row into the previous block, so that lead works across block boundaries.
    blocks = numbered.withColumn(
        "_block", F.explode(F.sequence(prev_row_block, row_block))
    )
    next_value = F.lead(value).over(Window.partitionBy("_block").orderBy(position))
    return (
        blocks.withColumn(output_column, next_value)
        .filter(F.col("_block") == row_block)
        .drop(_ROW_POSITION_COLUMN, "_block")
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    sort_exprs = sort_keys(order_by)
    top_rows = (
        df.orderBy(sort_exprs).limit(k).coalesce(1).sortWithinPartitions(sort_exprs)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the ``row_number`` limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_keys(order_by)))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group in sort order."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    sort_exprs = sort_keys(order_by)
    sorted_df = df.repartitionByRange(*sort_exprs).sortWithinPartitions(*sort_exprs)
    # Range bounds are resampled on every action, so materialize the partitions before computing their offsets.
    return materialize(
        sorted_df.withColumn(_ROW_POSITION_COLUMN, F.monotonically_increasing_id())
    )


def _slice() -> Column:
    return F.shiftright(_ROW_POSITION_COLUMN, _POSITION_BITS).cast("int")


def _compute_partition_offsets(
    partitioned: DataFrame, sums: Mapping[str, Column]
) -> dict[str, Column]:
    """For each sum, return a column with its total over all partitions preceding the current row's."""
    summary = partitioned.groupBy(_slice().alias("_slice")).agg(
        *[expr.alias(name) for name, expr in sums.items()]
    )
    by_partition = {row["_slice"]: row for row in summary.collect()}
    offsets = {}
    for name in sums:
        subtotals = [
            by_partition[index][name] if index in by_partition else 0
            for index in range(max(by_partition, default=0))
        ]
        with decimal.localcontext(prec=38):
            offsets_csv = ",".join(map(str, accumulate(subtotals, initial=0)))
        # Pass one literal, which Spark constant-folds into an array, to avoid a JVM call per partition.
        offset_array = F.split(F.lit(offsets_csv), ",").cast(
            f"array<{summary.schema[name].dataType.simpleString()}>"
        )
        offsets[name] = F.get(offset_array, _slice())
    return offsets
