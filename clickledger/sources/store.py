"""Atomic commits for Parquet tables, so that readers never see a job's partial output.

Spark's overwrite deletes a table before writing the new one, and it cannot update two tables atomically. Here every
write goes to a new directory, and a job commits by adding one small manifest that lists the current directories::

    root/_manifests/0000000007.json
    root/traffic/write=<tier>-<id>/date=2025-06-01/part-*.parquet

An interrupted job leaves only unreferenced directories. Nothing is ever deleted, so a DataFrame that was read before
a commit stays valid; :meth:`TableStore.unused_folders` tells a retention job what it may remove.
Declared tables that already exist as plain ``<table>.parquet`` are included in the initial snapshot.
A store supports only one writing application at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.schemas import SCHEMAS
from clickledger.sources.files import HadoopFileSystem
from clickledger.sources.layouts import (
    UNDATED_PARTITION,
    ValuePartitioning,
    PartitionSpec,
    Periods,
    get_partition_column,
    parse_partition_spec,
)
from clickledger.workspace import run_in_parallel

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if needed. An existing table keeps its partition spec."""

    table: str
    rows: DataFrame
    layout: PartitionSpec | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table or, if ``parts`` is given, only those partitions.

    ``largest_id`` is stored in the manifest until the table's next write, so the next job need not scan for it.
    """

    table: str
    rows: DataFrame
    layout: PartitionSpec | None = None
    parts: Collection[str] | None = None
    largest_id: int | None = None


Write = Append | Replace


class TableStore:
    """A directory of tables with atomic multi-table commits and job progress tracking."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._commit_lock = threading.Lock()
        self._version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load other writers' commits. Until this is called, reads see a consistent snapshot of all tables."""
        if not self._files.exists(self._manifest_path(self._version)):
            latest = self._files.last_name(f"{self.root}/_manifests", "*.json")
            self._version = int(latest.removesuffix(".json")) if latest else 0
        while self._files.exists(self._manifest_path(self._version + 1)):
            self._version += 1
        if self._version:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self._version))
            )
        else:
            self._manifest = {"tables": self._plain_tables(), "progress": {}}

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata committed by jobs, such as loaded batches and completed months."""
        return self._manifest["progress"]

    def version(self, table: str) -> int:
        """Return the version of the last commit that changed the table's rows, or 0 if there is none."""
        return self._entry(table)["version"] if table in self else 0

    def largest_id(self, table: str) -> int | None:
        """Return the table's maximum id, if its last write recorded it."""
        return self._entry(table).get("largest_id")

    def layout(self, table: str) -> PartitionSpec | None:
        return parse_partition_spec(self._entry(table)["layout"])

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally restricted to the given partitions."""
        partition_dirs = self._entry(table)["folders"]
        selected = [
            partition
            for partition in partition_dirs
            if partitions is None or partition in partitions
        ]
        return self._read_folders(
            table,
            [folder for partition in selected for folder in partition_dirs[partition]],
        )

    def parts_between(
        self, table: str, start: dt.date | None, end: dt.date | None
    ) -> list[str]:
        """Return the partitions that may overlap a date range. A bound of None leaves that side open."""
        spec = self.layout(table)
        partition_dirs = self._entry(table)["folders"]
        if not isinstance(spec, Periods) or not (start or end):
            return list(partition_dirs)
        first = spec.part_of(start or dt.date.min)
        last = spec.part_of(end or dt.date.max)
        return [partition for partition in partition_dirs if first <= partition <= last]

    def parts_touched(self, table: str, df: DataFrame) -> list[str]:
        """Collect the partitions of ``table`` affected by ``df``. The number of dates or buckets bounds the result."""
        spec = self.layout(table)
        if spec is None:
            return [UNDATED_PARTITION]
        return [
            row[0] or UNDATED_PARTITION
            for row in df.select(spec.part().cast("string")).distinct().collect()
        ]

    def commit(
        self,
        *writes: Write,
        progress: Mapping[str, Any] | None = None,
        clear: Sequence[str] = (),
    ) -> None:
        """Run the writes and commit them atomically with ``progress``.

        Tables in ``clear`` are truncated first, and progress keys whose first word names one of them are removed.
        """
        entries = run_in_parallel(
            self.spark, [partial(self._write_files, write) for write in writes]
        )
        with self._commit_lock:
            tables = dict(self._manifest["tables"])
            tables |= {
                name: tables[name] | {"folders": {}, "largest_id": None}
                for name in clear
                if name in tables
            }
            for write, entry in zip(writes, entries):
                folders = _merge_partition_folders(
                    _get_retained_folders(tables.get(write.table), write),
                    entry["folders"],
                )
                tables[write.table] = entry | {
                    "folders": folders,
                    "version": self._version + 1,
                }
            retained_progress = {
                key: value
                for key, value in self.progress.items()
                if key.split(" ")[0] not in clear
            }
            self._publish(tables, retained_progress | dict(progress or {}))

    def compact(self, table: str, fan_in: int | None = None) -> None:
        """Compact each partition's directories into one without changing the data.

        With ``fan_in``, compaction is tiered: once a partition has that many directories in one tier, they are merged
        into one in the next tier. Run after every append, this rewrites each row a logarithmic number of times.
        """
        tier = 0
        while True:
            to_compact = []
            for folders in self._entry(table)["folders"].values():
                eligible = [
                    folder
                    for folder in folders
                    if not fan_in or folder.startswith(f"{table}/write={tier}-")
                ]
                to_compact += eligible if len(eligible) >= (fan_in or 2) else []
            if not to_compact:
                return
            tier += 1
            df = self._read_folders(table, to_compact)
            df = df if self.layout(table) else df.hint("rebalance")
            new_entry = self._write_files(Append(table, df), tier if fan_in else "all")
            with self._commit_lock:
                entry, replaced = self._entry(table), set(to_compact)
                retained = {
                    key: [d for d in dirs if d not in replaced]
                    for key, dirs in entry["folders"].items()
                }
                compacted = entry | {
                    "folders": _merge_partition_folders(retained, new_entry["folders"])
                }
                self._publish(
                    self._manifest["tables"] | {table: compacted}, self.progress
                )

    def unused_folders(self) -> list[str]:
        """List write directories that the current manifest does not reference, including any still being written."""
        unused = []
        for table, entry in self._manifest["tables"].items():
            used = {
                "/".join(folder.split("/")[:2])
                for folders in entry["folders"].values()
                for folder in folders
            }
            write_dirs = [
                f"{table}/{name}" for name in self._files.names(f"{self.root}/{table}")
            ]
            unused += [
                f"{self.root}/{folder}" for folder in write_dirs if folder not in used
            ]
        return unused

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table}")
        return self._manifest["tables"][table]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _publish(self, tables: Mapping[str, Any], progress: Mapping[str, Any]) -> None:
        """Write the next manifest. This fails if another writer has committed since the last refresh."""
        manifest = {"tables": tables, "progress": progress}
        self._files.write_text(
            self._manifest_path(self._version + 1), json.dumps(manifest)
        )
        self._version, self._manifest = self._version + 1, manifest

    def _plain_tables(self) -> dict[str, Any]:
        def build_entry(name: str) -> dict[str, Any]:
            folders = {UNDATED_PARTITION: [f"{name}.parquet"]}
            return {
                "schema": SCHEMAS[name].jsonValue(),
                "layout": None,
                "folders": folders,
                "version": 0,
            }

        return {
            name: build_entry(name)
            for name in SCHEMAS
            if self._files.exists(f"{self.root}/{name}.parquet")
        }

    def _read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        plain_path = f"{table}.parquet"
        dfs = (
            [self.spark.read.schema(schema).parquet(f"{self.root}/{plain_path}")]
            if plain_path in folders
            else []
        )
        write_dirs = [
            f"{self.root}/{folder}" for folder in folders if folder != plain_path
        ]
        if write_dirs:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", f"{self.root}/{table}")
                .parquet(*write_dirs)
            )
        if not dfs:
            return self.spark.range(0).select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        return reduce(DataFrame.union, [df.select(schema.names) for df in dfs])

    def _write_files(self, write: Write, tier: int | str = 0) -> dict[str, Any]:
        """Write the rows to a new directory and return their manifest entry."""
        df, spec = write.rows, write.layout
        if write.table in self and not _is_full_overwrite(write):
            stored_schema = StructType.fromJson(self._entry(write.table)["schema"])
            df = df.select(
                [F.col(field.name).cast(field.dataType) for field in stored_schema]
            )
            spec = self.layout(write.table)
        folder = f"{write.table}/write={tier}-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if spec is None:
            df.write.parquet(path)
            folders = {UNDATED_PARTITION: [folder]}
        else:
            key = get_partition_column(spec)
            _cluster_for_write(df.withColumn(key, spec.part()), spec).write.partitionBy(
                key
            ).parquet(path)
            values = [
                name.removeprefix(f"{key}=")
                for name in self._files.names(path)
                if name.startswith(f"{key}=")
            ]
            folders = {
                value.replace(_NULL_PARTITION, UNDATED_PARTITION): [
                    f"{folder}/{key}={value}"
                ]
                for value in values
            }
        entry = {
            "schema": df.schema.jsonValue(),
            "layout": spec and asdict(spec),
            "folders": folders,
        }
        return entry | {
            "largest_id": write.largest_id if isinstance(write, Replace) else None
        }


def _cluster_for_write(df: DataFrame, spec: PartitionSpec) -> DataFrame:
    """Rebalance and sort rows before writing, splitting skewed partitions and coalescing small ones.

    Each file then holds a narrow, sorted range of dates or ids, so Parquet statistics can skip data that partition
    pruning cannot.
    """
    if isinstance(spec, ValuePartitioning):
        return df
    key = get_partition_column(spec)
    rebalanced = df.hint("rebalance", spec.column if isinstance(spec, Periods) else key)
    return rebalanced.sortWithinPartitions(key, spec.column)


def _is_full_overwrite(write: Write) -> bool:
    return isinstance(write, Replace) and write.parts is None


def _get_retained_folders(
    entry: Mapping[str, Any] | None, write: Write
) -> dict[str, list[str]]:
    if entry is None or _is_full_overwrite(write):
        return {}
    replaced = write.parts if isinstance(write, Replace) else ()
    return {
        partition: folders
        for partition, folders in entry["folders"].items()
        if partition not in replaced
    }


def _merge_partition_folders(
    existing: Mapping[str, list[str]], added: Mapping[str, list[str]]
) -> dict[str, list[str]]:
    return {
        partition: existing.get(partition, []) + added.get(partition, [])
        for partition in {**existing, **added}
    }
