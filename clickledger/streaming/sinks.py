"""Streaming sinks: a table store with exactly-once batch commits, and plain Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickledger.sources.layouts import PartitionSpec
from clickledger.sources.store import Append, Replace, TableStore, Write
from clickledger.workspace import materialize

BatchWritesFn = Callable[[TableStore, DataFrame], Sequence[Write]]
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

# Appended directories are compacted once a partition has this many in the same tier.
COMPACTION_FAN_IN = 8


def write_stream_to_store(
    stream: DataFrame,
    root: str,
    name: str,
    build_writes: BatchWritesFn,
    interval: str | None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's writes together with its batch id, so that replaying a batch is idempotent.

    The checkpoint is stored next to the tables because the committed batch ids are only valid for that checkpoint.
    ``prepare`` is an optional expensive transformation shared by the writes. Its result is cached for the duration of
    the batch and is not written to storage.
    """
    progress_key = f"last batch of {name}"
    store = TableStore(stream.sparkSession, root)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.progress.get(progress_key, -1):
            return
        batch_df = prepare(batch_df).persist() if prepare else batch_df
        try:
            writes = build_writes(store, batch_df)
            store.commit(*writes, progress={progress_key: batch_id})
        finally:
            batch_df.unpersist()
        for write in writes:
            if isinstance(write, Append):
                store.compact(write.table, COMPACTION_FAN_IN)

    return _start_query(
        stream.writeStream.foreachBatch(commit_batch),
        f"{root}/_checkpoints/{name}",
        interval,
    )


def write_stream_to_parquet(
    stream: DataFrame, root: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append to the Parquet directory ``root/name``. Spark's own commit log makes this exactly-once."""
    writer = stream.writeStream.format("parquet").option("path", f"{root}/{name}")
    return _start_query(writer, f"{root}/_checkpoints/{name}", interval)


def merge_changed_partitions(
    store: TableStore,
    table: str,
    changes: DataFrame,
    layout: PartitionSpec,
    merge_fn: MergeFn,
) -> Replace:
    """Build a write that overwrites only the affected partitions with ``merge_fn(existing rows, changes)``."""
    if table not in store:
        return Replace(table, changes, layout)
    changes = materialize(changes)
    partitions = store.parts_touched(table, changes)
    return Replace(
        table, merge_fn(store.read(table, partitions), changes), parts=partitions
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Trigger a batch every ``interval``, such as "5 minutes". If it is unset, process all available input and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
