"""Resumable month-by-month backfill of the daily partner table."""

from __future__ import annotations

import calendar
import datetime as dt
import logging
from functools import partial

from pyspark.sql import SparkSession

from clickledger.functions.columns import all_not_null
from clickledger.functions.wallclock import truncate_to_month
from clickledger.operators.fact import MEASURES, build_aggregated_fact, filter_warehouse
from clickledger.operators.kpis import PARTNER_GRAIN, rollup
from clickledger.schemas import Warehouse
from clickledger.sources.layouts import BY_MONTH
from clickledger.sources.store import Replace, TableStore
from clickledger.sources.warehouse import read_warehouse
from clickledger.workspace import run_in_parallel

log = logging.getLogger(__name__)

TABLE = "partner_days"


def backfill_partner_days(
    spark: SparkSession,
    warehouse_root: str,
    output_root: str,
    first_month: dt.date | None = None,
    last_month: dt.date | None = None,
    max_months: int | None = None,
    redo: bool = False,
    parallelism: int = 6,
) -> list[dt.date]:
    """Backfill ``partner_days`` for the pending months in a range, and return the months processed by this run.

    Each month's rows and progress marker are committed atomically, so a restart skips completed months and never
    sees a partial write. ``max_months`` limits the months per run, to spread a long backfill over several runs.
    ``redo`` also overwrites completed months in the range, for use after the warehouse has been corrected.
    """
    store = TableStore(spark, output_root)
    start = first_month and first_month.replace(day=1)
    end = last_month and _last_day_of_month(last_month)
    tables = read_warehouse(spark, warehouse_root, start, end)
    months = (
        tables.traffic.filter(all_not_null("date"))
        .select(truncate_to_month("date"))
        .distinct()
        .collect()
    )
    pending = sorted(
        month
        for (month,) in months
        if redo or _progress_marker(month) not in store.progress
    )[:max_months]

    def backfill_month(month: dt.date) -> None:
        write = _build_partner_days_write(
            read_warehouse(spark, warehouse_root, month, _last_day_of_month(month)),
            [month],
        )
        store.commit(write, progress={_progress_marker(month): True})
        log.info("Finished %s of %s", f"{month:%Y-%m}", TABLE)

    run_in_parallel(
        spark, [partial(backfill_month, month) for month in pending], parallelism
    )
    if TABLE not in store:
        store.commit(
            _build_partner_days_write(filter_warehouse(tables, verticals=[]), [])
        )
    return pending


def _build_partner_days_write(tables: Warehouse, months: list[dt.date]) -> Replace:
    partner_days = rollup(
        build_aggregated_fact(tables),
        ["date", *PARTNER_GRAIN],
        ["fact_rows", *MEASURES],
    )
    return Replace(
        TABLE, partner_days, BY_MONTH, [BY_MONTH.part_of(month) for month in months]
    )


def _progress_marker(month: dt.date) -> str:
    return f"{TABLE} finished for {month.isoformat()}"


def _last_day_of_month(month: dt.date) -> dt.date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])
