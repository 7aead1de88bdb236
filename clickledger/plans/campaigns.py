"""Queries on campaign planning, delivery and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.operators import campaigns, planning
from clickledger.operators.fact import CAMPAIGN_DAY
from clickledger.sources.warehouse import read_table, read_warehouse


def campaign_plan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily metrics for each campaign plan."""
    return cast_decimals_to_double(
        planning.project_campaign_plans(*_read_plans_and_campaigns(spark, data_dir))
    )


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's planned and actual results to date."""
    plans = read_table(spark, data_dir, "campaign_plans")
    return cast_decimals_to_double(
        planning.plan_vs_actual(plans, read_warehouse(spark, data_dir))
    )


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per campaign and scheduled date."""
    return planning.build_campaign_calendar(
        read_table(spark, data_dir, "campaigns")
    ).select(*CAMPAIGN_DAY)


def planned_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned daily impressions before and after the weekend uplift."""
    return _build_planned_days(spark, data_dir).select(
        *CAMPAIGN_DAY, "base_impressions", "impressions"
    )


def planned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned daily clicks, excluding days with no clicks."""
    return planning.project_clicks(_build_planned_days(spark, data_dir)).select(
        *CAMPAIGN_DAY, "impressions", "clicks"
    )


def planned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected daily orders, including the uplift for landing page variant B."""
    daily_projection = planning.variant_uplift(
        planning.project_clicks(_build_planned_days(spark, data_dir))
    )
    return cast_decimals_to_double(
        daily_projection.select(
            *CAMPAIGN_DAY, "landing_page_variant", "clicks", "expected_orders"
        )
    )


def planned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned daily revenue and commission."""
    return campaign_plan_projection(spark, data_dir).drop("impressions", "clicks")


def campaign_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an active campaign had no clicks."""
    tables = read_warehouse(spark, data_dir)
    return planning.campaign_delivery_gaps(tables.campaigns, tables.traffic)


def zero_conversion_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with clicks but no orders."""
    return campaigns.zero_conversion_campaigns(read_warehouse(spark, data_dir))


def top_campaigns_per_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by revenue net of commission for each vertical and week."""
    return cast_decimals_to_double(
        campaigns.top_campaigns_per_vertical(read_warehouse(spark, data_dir))
    )


def device_channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and sales by vertical, device and channel, with all subtotals."""
    return campaigns.device_channel_cube(read_warehouse(spark, data_dir))


def variant_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether landing page variants A and B differ in conversion rate, per vertical and overall."""
    return campaigns.variant_significance(read_warehouse(spark, data_dir))


def _read_plans_and_campaigns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "campaign_plans"), read_table(
        spark, data_dir, "campaigns"
    )


def _build_planned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    planned_campaigns = planning.get_planned_campaigns(
        *_read_plans_and_campaigns(spark, data_dir)
    )
    return planning.apply_weekend_uplift(
        planning.build_campaign_calendar(planned_campaigns)
    )
