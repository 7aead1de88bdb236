"""Helpers for storing intermediate results in the cluster's shared directory, where they survive executor loss."""

from __future__ import annotations

import io
import posixpath
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.files import HadoopFileSystem

T = TypeVar("T")

MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_setup_lock = threading.RLock()
_sessions_with_library = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors. Does nothing if it was imported from a ``--py-files`` zip."""
    package_dir = Path(__file__).resolve().parent
    with _setup_lock:
        if spark.sparkContext in _sessions_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        HadoopFileSystem(spark).write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _sessions_with_library.add(spark.sparkContext)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this gives column pruning and size statistics."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size fits ``max_bytes``. Otherwise joins shuffle."""
    df = materialize(df)
    estimated_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
