"""Jobs that build and publish the warehouse from raw click files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import string_array_literal, total, sum_columns
from clickledger.functions.draws import DEFAULT_SEED
from clickledger.operators.clicks import deduplicate_clicks
from clickledger.operators.enrichment import impute_outcomes
from clickledger.operators.ingest import (
    build_warehouse,
    aggregate_observed_and_modelled_sales,
)
from clickledger.operators.integrity import profile_columns, count_table_rows
from clickledger.schemas import Warehouse
from clickledger.sources import click_csv
from clickledger.sources.click_csv import (
    CLICK_COLUMNS,
    DEFAULT_DIALECT,
    ClickFiles,
    Dialect,
)
from clickledger.sources.layouts import BY_DAY, Periods
from clickledger.sources.store import Replace, TableStore
from clickledger.sources.warehouse import read_warehouse, write_warehouse
from clickledger.workspace import materialize, stage

log = logging.getLogger(__name__)

MIN_ACCEPTED_SHARE = 0.5


class InputRejectedError(ValueError):
    """Raised when the click files have too few valid lines to overwrite an existing warehouse."""


def validate_click_files(
    spark: SparkSession,
    csv_folder: str,
    output_root: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Validate click files without loading them. Write ``rejected_lines`` and ``line_counts``, and return the latter."""
    lines = stage(
        ClickFiles(spark, csv_folder, dialect)
        .lines()
        .drop(*click_csv.DECLARED_COLUMNS),
        "checked-lines",
    )
    store = TableStore(spark, output_root)
    store.commit(
        _build_quarantine_write(lines),
        Replace("line_counts", click_csv.count_lines_by_status(lines)),
    )
    return store.read("line_counts")


def refresh_warehouse(
    spark: SparkSession,
    csv_folder: str,
    warehouse_root: str,
    min_accepted_share: float = MIN_ACCEPTED_SHARE,
    dialect: Dialect = DEFAULT_DIALECT,
    partitioning: Periods = BY_DAY,
    seed: int = DEFAULT_SEED,
) -> dict[str, int]:
    """Rebuild all four tables from click CSV files, and return the number of rows written to each.

    Impressions are always imputed; sales and commission rates are imputed for files without those columns. If the
    input is empty or less than ``min_accepted_share`` of its lines are valid, an existing warehouse is left unchanged
    and only the validation results are written. An initial load has no data to overwrite, so it proceeds with a warning.
    """
    store = TableStore(spark, warehouse_root)
    lines = stage(ClickFiles(spark, csv_folder, dialect).lines(), "checked-lines")
    line_counts = materialize(click_csv.count_lines_by_status(lines))
    validation_writes = _build_quarantine_write(lines), Replace(
        "line_counts", line_counts
    )
    accepted_line_count = F.when(
        F.col("status").isin(*click_csv.ACCEPTED_STATUSES), F.col("line_count")
    )
    n_lines, n_accepted = line_counts.agg(
        total("line_count"), total(accepted_line_count)
    ).first()
    if n_accepted < min_accepted_share * max(n_lines, 1):
        message = f"Only {n_accepted} of {n_lines} lines in {csv_folder} are usable; see rejected_lines."
        if any(name in store for name in Warehouse._fields):
            store.commit(*validation_writes)
            raise InputRejectedError(message)
        log.warning(message)

    # The click id may be null, so use all click columns as a composite key.
    clicks = impute_outcomes(
        click_csv.filter_accepted_clicks(lines),
        "has_outcome",
        "has_rate",
        CLICK_COLUMNS,
        seed,
    )
    store = write_warehouse(
        build_warehouse(clicks, seed=seed),
        warehouse_root,
        partitioning,
        *validation_writes,
    )
    row_counts = dict(
        count_table_rows(
            {name: store.read(name) for name in Warehouse._fields}
        ).collect()
    )
    log.info(
        "Loaded %d of %d lines into %s: %s",
        n_accepted,
        n_lines,
        warehouse_root,
        row_counts,
    )
    return row_counts


def consolidate_click_files(
    spark: SparkSession,
    csv_folder: str,
    output_root: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> TableStore:
    """Write ``clicks`` with the merged schema of all files that have a valid line, along with ``rejected_lines``.

    ``file_columns`` maps each file's header names (``column_name``) to their output columns (``table_column``).
    """
    files = ClickFiles(spark, csv_folder, dialect)
    lines = stage(files.lines(with_others=True), "checked-lines")
    accepted_headers = files.headers.join(
        lines.filter("accepted").select("path").distinct(), "path", "left_semi"
    )
    file_columns = materialize(
        accepted_headers.select(
            "file_name", F.explode("names").alias("column_name")
        ).distinct()
    )
    header_names = {
        name for (name,) in file_columns.select("column_name").distinct().collect()
    }
    column_map = {
        name: name for name in click_csv.DECLARED_COLUMNS
    } | click_csv.column_names(files.other_names)
    column_map = {
        name: column for name, column in column_map.items() if name in header_names
    }

    clicks = click_csv.expand_other_columns(
        click_csv.filter_accepted_clicks(lines), files.other_names
    )
    table_column = F.map_from_arrays(
        string_array_literal(column_map), string_array_literal(column_map.values())
    )[F.col("column_name")]
    store = TableStore(spark, output_root)
    store.commit(
        Replace(
            "clicks", clicks.select("file_name", "date", *column_map.values()), BY_DAY
        ),
        Replace("file_columns", file_columns.withColumn("table_column", table_column)),
        _build_quarantine_write(lines),
    )
    return store


def build_daily_conversions(
    spark: SparkSession,
    csv_folder: str,
    output_root: str,
    dialect: Dialect = DEFAULT_DIALECT,
    seed: int = DEFAULT_SEED,
) -> dict[str, int]:
    """Write ``daily_conversions`` from click files, and return its observed and modelled click counts.

    A file is observed if it has both outcome and commission rate columns. Its values, including nulls, are preserved.
    """
    lines = stage(ClickFiles(spark, csv_folder, dialect).lines(), "checked-lines")
    clicks = click_csv.filter_accepted_clicks(lines).withColumn(
        "is_observed", F.col("has_outcome") & F.col("has_rate")
    )
    daily_conversions = aggregate_observed_and_modelled_sales(
        impute_outcomes(clicks, "is_observed", "is_observed", CLICK_COLUMNS, seed)
    )
    store = TableStore(spark, output_root)
    store.commit(
        Replace("daily_conversions", daily_conversions, BY_DAY),
        _build_quarantine_write(lines),
    )
    click_counts = (
        store.read("daily_conversions")
        .agg(*sum_columns("observed_clicks", "modelled_clicks"))
        .first()
        .asDict()
    )
    log.info("Built the daily conversions in %s: %s", output_root, click_counts)
    return click_counts


def publish_warehouse(
    tables: Warehouse, warehouse_root: str, partitioning: Periods = BY_DAY
) -> DataFrame:
    """Overwrite a warehouse with the given tables, then read them back and return their column profile."""
    write_warehouse(tables, warehouse_root, partitioning)
    return profile_columns(
        read_warehouse(tables.partners.sparkSession, warehouse_root)._asdict()
    )


def clean_click_log(click_log: DataFrame, output_root: str) -> DataFrame:
    """Deduplicate the click log to one current record per click, then write and return the ``clicks`` table."""
    store = TableStore(click_log.sparkSession, output_root)
    store.commit(Replace("clicks", deduplicate_clicks(click_log)))
    return store.read("clicks")


def _build_quarantine_write(lines: DataFrame) -> Replace:
    return Replace("rejected_lines", click_csv.rejected_lines(lines))
