"""Read and write the warehouse and the other declared tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.fact import filter_warehouse
from clickledger.schemas import SCHEMAS, Warehouse, check_schema, conform_to_schema
from clickledger.sources.layouts import BY_DAY, Periods
from clickledger.sources.store import Append, Replace, TableStore, Write

DATED_TABLES = ("traffic", "conversions")

# State kept by merges and backfills. It describes the four warehouse tables, so overwriting them clears it.
BOOKKEEPING_TABLES = (
    "appended_conversions",
    "applied_changes",
    "campaign_totals",
    "conversions_changes",
    "partner_days",
    "refused_conversions",
    "traffic_changes",
    "uncounted_clicks",
)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}.parquet")


def read_warehouse(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> Warehouse:
    """Read the four tables from a published warehouse or a plain directory of ``<table>.parquet``.

    With a date range, traffic and conversions partitions outside it are pruned before any files are listed.
    """
    store = TableStore(spark, root)
    warehouse = Warehouse(
        *(
            store.read(table, store.parts_between(table, start, end))
            for table in Warehouse._fields
        )
    )
    return filter_warehouse(warehouse, start, end)


def build_table_overwrite(table: str, df: DataFrame, spec: Periods = BY_DAY) -> Replace:
    """Build the overwrite for one warehouse table. Raises if ``df`` does not match its declared schema."""
    check_schema(df, table)
    return Replace(
        table, conform_to_schema(df, table), spec if table in DATED_TABLES else None
    )


def write_warehouse(
    tables: Warehouse, root: str, spec: Periods = BY_DAY, *extra_writes: Write
) -> TableStore:
    """Overwrite all four tables atomically. Readers see the previous warehouse until the commit completes.

    ``extra_writes`` are included in the same commit. Unrelated tables under ``root``, such as a stream's, are unchanged.
    """
    writes = [
        build_table_overwrite(table, df, spec) for table, df in tables._asdict().items()
    ]
    store = TableStore(tables.partners.sparkSession, root)
    store.commit(
        *writes, *extra_writes, clear=(*Warehouse._fields, *BOOKKEEPING_TABLES)
    )
    return store


def append_table(df: DataFrame, root: str, table: str) -> None:
    """Append rows with preassigned ids to one warehouse table, matching columns by name.

    The append is atomic and does not read or rewrite existing data files.
    """
    spec = BY_DAY if table in DATED_TABLES else None
    TableStore(df.sparkSession, root).commit(
        Append(table, conform_to_schema(df, table), spec)
    )
