"""Reporting jobs that publish dashboard datasets, the stakeholder report and quarantined rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.dashboard import build_dashboard_datasets
from clickledger.operators.fact import (
    Attribution,
    build_aggregated_fact,
    filter_warehouse,
    build_performance_fact,
)
from clickledger.operators.quality import flag_critical_rows
from clickledger.operators.reach import (
    build_daily_visitor_sketches,
    estimate_rolling_reach,
)
from clickledger.operators.report import build_report_items, render_report_lines
from clickledger.sources.files import HadoopFileSystem
from clickledger.sources.layouts import ValuePartitioning
from clickledger.sources.store import Append, Replace, TableStore
from clickledger.sources.warehouse import read_warehouse
from clickledger.workspace import materialize


def refresh_dashboard(
    spark: SparkSession,
    warehouse_root: str,
    output_root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    verticals: Sequence[str | None] | None = None,
    attribution: Attribution = "repeat",
) -> TableStore:
    """Overwrite all dashboard datasets in a single commit, optionally filtering by date range and verticals."""
    tables = filter_warehouse(
        read_warehouse(spark, warehouse_root, start, end), verticals=verticals
    )
    store = TableStore(spark, output_root)
    store.commit(
        *[
            Replace(name, df)
            for name, df in build_dashboard_datasets(tables, attribution).items()
        ]
    )
    return store


def write_stakeholder_report(
    spark: SparkSession,
    warehouse_root: str,
    output_path: str,
    generated_at: dt.datetime,
    attribution: Attribution = "repeat",
) -> DataFrame:
    """Write the report to a single Markdown file, overwriting any existing one, and return the report items."""
    items = materialize(
        build_report_items(
            build_aggregated_fact(read_warehouse(spark, warehouse_root), attribution)
        )
    )
    lines = sorted(render_report_lines(items, generated_at).collect())
    HadoopFileSystem(spark).write_text(
        output_path, "".join(f"{line['markdown']}\n" for line in lines), replace=True
    )
    return items


def quarantine_critical_rows(
    spark: SparkSession, warehouse_root: str, output_root: str
) -> TableStore:
    """Build the fact table once and write it to the ``clean`` and ``quarantined`` partitions of ``checked_fact``."""
    flagged = flag_critical_rows(
        build_performance_fact(read_warehouse(spark, warehouse_root), with_ids=True)
    )
    store = TableStore(spark, output_root)
    store.commit(Replace("checked_fact", flagged, ValuePartitioning("verdict")))
    return store


def update_rolling_reach(clicks: DataFrame, output_root: str) -> DataFrame:
    """Append daily sketches of ``clicks`` to ``visitor_sketches`` and return the rolling reach over the whole table.

    Sketches count distinct visitors, so late, overlapping and replayed batches are safe.
    """
    store = TableStore(clicks.sparkSession, output_root)
    store.commit(Append("visitor_sketches", build_daily_visitor_sketches(clicks)))
    return estimate_rolling_reach(store.read("visitor_sketches"))
