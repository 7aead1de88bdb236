"""Contiguous, size-balanced sharding based on a global prefix sum. No Python code runs on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.tasks import temp_column_name
from clickledger.workspace import stage

# Per-row storage overhead for the document ID.
ROW_OVERHEAD_BYTES = 8


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-row overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` ID, and ``slot``, a contiguous zero-based index within the shard.

    Rows are sorted and their cumulative size is split into equal ranges. Each row is assigned by its midpoint, so a
    shard deviates from the target size by at most the largest row. A row above the target may leave a shard empty.
    ``size`` defaults to :func:`document_size`; null or negative sizes count as 0. Null keys sort last. Ties and
    duplicate rows get adjacent slots in input order. Identical texts are not colocated, since together they may exceed
    the shard size. Existing output columns are overwritten, and empty input returns no rows.

    All input columns are shuffled. To plan shards without shuffling the text, pass only keys and sizes.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    index_col = temp_column_name()
    offset_col = temp_column_name()
    first_index_col = temp_column_name()
    sized_df = docs.withColumn(
        "size",
        F.greatest((document_size() if size is None else size).cast("long"), F.lit(0)),
    )
    prefix_sums_df, total_size = compute_prefix_sums(
        sized_df, order_by, "size", index_col, offset_col
    )
    doubled_midpoint = (F.col(offset_col) * 2 + F.col("size")).cast("decimal(20,0)")
    shard_id = F.call_function(
        "div", doubled_midpoint * n_shards, F.lit(max(2 * total_size, 1))
    )
    sharded_df = prefix_sums_df.withColumn(
        "shard", F.least(shard_id, F.lit(n_shards - 1)).cast("int")
    )
    # Safe to broadcast: one row per shard, regardless of table size.
    shard_starts_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min(index_col).alias(first_index_col))
    )
    result_df = sharded_df.join(shard_starts_df, "shard").withColumn(
        "slot", F.col(index_col) - F.col(first_index_col)
    )
    return result_df.drop(index_col, offset_col, first_index_col)


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write documents as Parquet to a new directory, partitioned by shard and sorted by slot within each file."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def compute_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    index_col: str,
    offset_col: str,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a row index and prefix sum added, along with the grand total of ``value_col``.

    ``index_col`` holds the zero-based row index and ``offset_col`` the exclusive prefix sum of ``value_col``.

    Rows are range-partitioned by the sort keys. Partition totals are collected to the driver, and each partition's
    running sums are offset by the totals of the preceding partitions. An input row ID breaks ties, so rows with equal
    keys can span multiple partitions.
    """
    row_id_col = temp_column_name()
    partition_col = temp_column_name()
    sort_keys = [*map(F.asc_nulls_last, order_by), F.asc(row_id_col)]
    # Row IDs and sampled range boundaries may change on task retry, so materialize each before use.
    indexed_df = stage(
        df.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
    )
    partitioned_df = stage(
        indexed_df.repartitionByRange(*sort_keys).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )
    totals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy(partition_col)
        .agg(F.count("*"), F.sum(value_col))
        .collect()
    }
    row_counts, partition_sums = zip(
        *(totals.get(index, (0, 0)) for index in range(max(totals, default=0) + 1))
    )

    def get_partition_offset(values: Sequence[int]) -> Column:
        offsets_csv = ",".join(map(str, accumulate(values, initial=0)))
        return F.get(
            F.split(F.lit(offsets_csv), ",").cast("array<long>"), F.col(partition_col)
        )

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        index_col: get_partition_offset(row_counts)
        + F.row_number().over(running_window)
        - 1,
        offset_col: get_partition_offset(partition_sums)
        + F.sum(value_col).over(running_window)
        - F.col(value_col),
    }
    return partitioned_df.repartitionById(
        len(row_counts), F.col(partition_col)
    ).withColumns(prefix_sums).drop(row_id_col, partition_col), sum(partition_sums)
