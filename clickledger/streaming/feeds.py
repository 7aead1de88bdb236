"""Streaming sources: landing directory readers and replay of historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.schemas import SCHEMAS
from clickledger.sources.files import HadoopFileSystem
from clickledger.workspace import run_in_parallel, new_scratch_path

REPLAY_BATCHES = 3


class ReplaySource(NamedTuple):
    """Historical rows of a declared table, with a numeric expression that defines their arrival order."""

    table: str
    rows: DataFrame
    arrival: Column


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return reader.options(**_rate_limit_options(files_per_batch)).parquet(folder)


def read_click_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file in a landing directory without reading its contents."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return (
        reader.options(**_rate_limit_options(files_per_batch))
        .load(folder)
        .select("path")
    )


def replay(
    sources: Sequence[ReplaySource],
    start_job: Callable[..., Sequence[StreamingQuery]],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by replaying stored tables through it.

    Each source is split by arrival order into ``batches`` of roughly equal size; rows with the same arrival value stay
    in one batch. ``start_job`` receives one stream per source and is called once per batch, as a scheduler would do.
    """
    spark = sources[0].rows.sparkSession
    fs = HadoopFileSystem(spark)
    replay_dir = new_scratch_path(spark, "replay")
    run_in_parallel(
        spark,
        [
            partial(
                _write_replay_batches,
                source,
                f"{replay_dir}/waiting/{source.table}",
                batches,
            )
            for source in sources
        ],
    )
    streams = []
    for source in sources:
        fs.make_folder(f"{replay_dir}/landed/{source.table}")
        streams.append(
            read_table_stream(
                spark, f"{replay_dir}/landed/{source.table}", source.table
            )
        )

    for batch_id in range(batches):
        for partition_path in (
            f"{source.table}/batch={batch_id}" for source in sources
        ):
            if fs.exists(f"{replay_dir}/waiting/{partition_path}"):
                fs.move(
                    f"{replay_dir}/waiting/{partition_path}",
                    f"{replay_dir}/landed/{partition_path}",
                )
        await_all(start_job(*streams))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def _write_replay_batches(history: ReplaySource, folder: str, batches: int) -> None:
    quantiles = [(batch_id + 1) / batches for batch_id in range(batches)]
    upper_bounds = history.rows.agg(
        F.percentile_approx(history.arrival, quantiles, 100)
    ).first()[0]
    if upper_bounds is None:
        # Write an empty batch so that the job still creates its tables.
        history.rows.write.parquet(f"{folder}/batch=0")
        return
    batch_id = sum(
        (
            F.when(history.arrival > bound, 1).otherwise(0)
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )
    history.rows.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        folder
    )
