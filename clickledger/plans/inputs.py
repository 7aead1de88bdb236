"""Shared input helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.clicks import with_click_date
from clickledger.operators.fact import build_aggregated_fact
from clickledger.operators.kpis import partner_performance
from clickledger.sources.click_archive import restore_csv_files
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import (
    read_table,
    read_warehouse,
    build_table_overwrite,
)
from clickledger.workspace import new_scratch_path


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw click log, including duplicate deliveries of the same click."""
    return read_table(spark, data_dir, "click_log")


def read_dated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click log and add a click date column."""
    return with_click_date(click_log(spark, data_dir))


def load_aggregated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table aggregated by campaign and date."""
    return build_aggregated_fact(read_warehouse(spark, data_dir))


def load_partner_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures and KPIs per partner, keeping monetary amounts as exact decimals."""
    return partner_performance(load_aggregated_fact(spark, data_dir))


def restore_click_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``click_export`` to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "click-files")
    restore_csv_files(read_table(spark, data_dir, "click_export"), output_dir)
    return output_dir


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> TableStore:
    """Copy the given tables into a new scratch warehouse for a job that modifies them."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    store.commit(
        *[
            build_table_overwrite(name, read_table(spark, data_dir, name))
            for name in table_names
        ]
    )
    return store
