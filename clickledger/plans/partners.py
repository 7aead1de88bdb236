"""Partner trend and finance queries. Each source row is counted once, without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.operators import finance, trends
from clickledger.sources.warehouse import read_table, read_warehouse


def partner_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day totals, earnings per click and ROI for each partner."""
    return cast_decimals_to_double(
        trends.compute_rolling_kpis(read_warehouse(spark, data_dir))
    )


def partner_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a partner's revenue is an outlier against its trailing 28-day baseline."""
    return cast_decimals_to_double(
        trends.detect_daily_anomalies(*_read_conversions_and_campaigns(spark, data_dir))
    )


def roi_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's month-over-month transitions between the low, middle and high ROI segments."""
    return trends.compute_segment_migration(
        *_read_conversions_and_campaigns(spark, data_dir)
    )


def partner_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by revenue and compute their cumulative revenue share (Pareto analysis)."""
    return cast_decimals_to_double(
        finance.compute_revenue_concentration(
            *_read_conversions_and_campaigns(spark, data_dir)
        )
    )


def partner_commission_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly commission payable to each partner, net of refunds carried forward."""
    return cast_decimals_to_double(
        finance.build_commission_statements(
            *_read_conversions_and_campaigns(spark, data_dir)
        )
    )


def partner_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after totals for each partner-month that pending conversion updates would change."""
    conversions, campaigns = _read_conversions_and_campaigns(spark, data_dir)
    updates = read_table(spark, data_dir, "conversion_updates")
    return cast_decimals_to_double(
        finance.compute_monthly_restatement(conversions, updates, campaigns)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reported revenue with booked revenue, breaking down the difference by cause."""
    return cast_decimals_to_double(
        finance.revenue_reconciliation(read_warehouse(spark, data_dir))
    )


def new_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-customer revenue share and cost per new-customer order by tier and month."""
    return cast_decimals_to_double(
        finance.compute_new_customer_mix(read_warehouse(spark, data_dir))
    )


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each vertical's commission spend toward its high-ROI partners."""
    return cast_decimals_to_double(
        finance.reallocate_budget(read_warehouse(spark, data_dir))
    )


def _read_conversions_and_campaigns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "conversions"), read_table(
        spark, data_dir, "campaigns"
    )
