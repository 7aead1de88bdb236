"""Warehouse maintenance jobs: key constraint repair and small-file compaction."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from clickledger.operators.integrity import find_key_violations
from clickledger.operators.repair import repair
from clickledger.sources.layouts import BY_DAY, Periods
from clickledger.sources.store import Replace, TableStore
from clickledger.sources.warehouse import read_warehouse, write_warehouse
from clickledger.workspace import run_in_parallel

log = logging.getLogger(__name__)


class RepairFailedError(ValueError):
    """Raised when merging rows cannot resolve a key violation, such as a duplicate id."""


def repair_warehouse(
    spark: SparkSession,
    warehouse_root: str,
    output_root: str,
    partitioning: Periods = BY_DAY,
) -> TableStore:
    """Write a copy of the warehouse that satisfies its key constraints. Nothing is published if violations remain.

    ``id_map`` records the outcome for every row, and ``quarantined_<table>`` holds orphan rows and duplicate loads.
    """
    repaired = repair(read_warehouse(spark, warehouse_root))
    violation = find_key_violations(repaired.tables).first()
    if violation:
        raise RepairFailedError(
            f"The repaired tables would still break a key: {violation.asDict()}"
        )
    quarantine_writes = [
        Replace(f"quarantined_{name}", df) for name, df in repaired.quarantined.items()
    ]
    store = write_warehouse(
        repaired.tables,
        output_root,
        partitioning,
        Replace("id_map", repaired.id_map),
        *quarantine_writes,
    )
    log.info("Wrote a repaired copy of %s to %s", warehouse_root, output_root)
    return store


def compact_tables(spark: SparkSession, root: str) -> None:
    """Compact the small files created by appends in every table under ``root``. The data is unchanged."""
    store = TableStore(spark, root)
    run_in_parallel(spark, [partial(store.compact, table) for table in store.tables])
