"""Data quality and integrity queries for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double, sum_columns
from clickledger.jobs.reporting import quarantine_critical_rows
from clickledger.operators import integrity, quality
from clickledger.operators.fact import build_performance_fact
from clickledger.sources.warehouse import read_warehouse
from clickledger.workspace import new_scratch_path


def warehouse_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count, quality findings, KPIs and top three partners by ROI."""
    return integrity.build_health_summary(read_warehouse(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four source tables and the fact table."""
    return integrity.build_load_summary(read_warehouse(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs, names and campaign-days, as well as orphaned foreign keys."""
    return integrity.find_key_violations(read_warehouse(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks on the fact table and return the findings by severity."""
    return quality.build_warehouse_quality_report(read_warehouse(spark, data_dir))


def clicks_over_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with more clicks than impressions."""
    tables = read_warehouse(spark, data_dir)
    filtered_tables = tables._replace(
        traffic=quality.clicks_over_impressions(tables.traffic)
    )
    return cast_decimals_to_double(build_performance_fact(filtered_tables))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with negative revenue or commission."""
    tables = read_warehouse(spark, data_dir)
    filtered_tables = tables._replace(
        conversions=quality.negative_amounts(tables.conversions)
    )
    return cast_decimals_to_double(
        quality.negative_amounts(build_performance_fact(filtered_tables))
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of null values in the fact table."""
    return quality.build_fact_with_violations(read_warehouse(spark, data_dir)).agg(
        *sum_columns("missing_values")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's null count and null rate by column and month."""
    profile = quality.profile_missing_values(read_warehouse(spark, data_dir))
    return profile.select(
        "month", "column_name", "row_count", "null_count", "null_share"
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose revenue is more than three standard deviations from the mean."""
    return cast_decimals_to_double(
        quality.find_warehouse_revenue_outliers(read_warehouse(spark, data_dir))
    )


def critical_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined fact rows separately, and return the quarantined rows with their violation flags."""
    store = quarantine_critical_rows(
        spark, data_dir, new_scratch_path(spark, "quarantine")
    )
    return cast_decimals_to_double(store.read("checked_fact", ["quarantined"])).select(
        "traffic_id",
        "conversion_id",
        "date",
        "campaign_id",
        "partner_name",
        "impressions",
        "clicks",
        "revenue",
        "commission_paid",
        "clicks_over_impressions",
        "negative_amounts",
    )
