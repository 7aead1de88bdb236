"""Campaign analysis: sales performance, segment breakdowns and landing page A/B tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import total, sum_columns
from clickledger.functions.ratios import quotient, ratio_or_null
from clickledger.functions.wallclock import truncate_to_week
from clickledger.operators.fact import (
    CAMPAIGN_DAY,
    SALES_MEASURES,
    aggregate_daily_sales,
)
from clickledger.operators.kpis import net_revenue
from clickledger.operators.lookups import join_campaigns_to_partners, lookup_join
from clickledger.operators.ordering import top_k_per_group
from clickledger.operators.rollups import (
    compute_campaign_funnels,
    aggregate_by_campaign,
    join_verticals,
)
from clickledger.schemas import Warehouse

# Two-sided critical value of the normal distribution at the 5% significance level.
CRITICAL_T = 1.96


def zero_conversion_campaigns(tables: Warehouse) -> DataFrame:
    """Return campaigns with clicks but no orders, including their click counts and active date ranges."""
    click_stats = (
        tables.traffic.filter(F.col("clicks") > 0)
        .groupBy("campaign_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count_distinct("date").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    converted_campaigns = (
        tables.conversions.filter(F.col("orders") > 0).select("campaign_id").distinct()
    )
    return (
        click_stats.join(converted_campaigns, "campaign_id", "left_anti")
        .join(tables.campaigns, "campaign_id")
        .join(tables.partners, "partner_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            "partner_name",
            "clicks",
            "active_days",
            "first_date",
            "last_date",
        )
    )


def top_campaigns_per_vertical(tables: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by revenue net of commission, per partner vertical and week."""
    measures = ["revenue", "commission_paid"]
    weekly_sales = aggregate_by_campaign(
        tables.conversions.withColumn("week", truncate_to_week("date")),
        measures,
        ["week"],
    )
    candidates = join_verticals(weekly_sales, tables).withColumn(
        "net_revenue", net_revenue()
    )
    top_campaigns = top_k_per_group(
        candidates, ["vertical", "week"], [F.desc("net_revenue"), "campaign_id"], k
    )
    return top_campaigns.select(
        "vertical",
        "week",
        "rank",
        "campaign_id",
        "campaign_name",
        "partner_name",
        *measures,
        "net_revenue",
    )


def device_channel_cube(tables: Warehouse) -> DataFrame:
    """Aggregate clicks and sales by vertical, device and channel, with all subtotals.

    Sales are only recorded per campaign-day, so they are allocated to its traffic rows in proportion to clicks.
    ``level`` is the grouping ID, a bitmask of rolled-up dimensions (4 for vertical, 2 for device, 1 for channel) that
    distinguishes a subtotal from a stored null.
    """
    dimensions = ("vertical", "device_type", "channel")
    active_traffic = tables.traffic.filter(F.col("clicks") > 0)
    verticals = join_campaigns_to_partners(tables.campaigns, tables.partners).select(
        "campaign_id", "vertical"
    )
    daily_rates = (
        active_traffic.groupBy(*CAMPAIGN_DAY)
        .agg(F.sum("clicks").alias("day_clicks"))
        .join(aggregate_daily_sales(tables.conversions), [*CAMPAIGN_DAY], "left")
        .select(
            *CAMPAIGN_DAY,
            *[
                quotient(name, "day_clicks").alias(f"{name}_per_click")
                for name in SALES_MEASURES
            ],
        )
        .join(verticals, "campaign_id")
    )
    allocated_sales = [
        total(F.col("clicks") * F.col(f"{name}_per_click")).alias(name)
        for name in SALES_MEASURES
    ]
    traffic_with_rates = lookup_join(
        active_traffic, daily_rates, CAMPAIGN_DAY, match_nulls=True
    )
    # The cube expands its input eightfold, so pre-aggregate to its finest grain.
    cells = traffic_with_rates.groupBy(*dimensions).agg(
        *sum_columns("clicks"), *allocated_sales
    )
    return (
        cells.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_columns("clicks", *SALES_MEASURES),
        )
        .select(
            "level",
            *dimensions,
            "clicks",
            *SALES_MEASURES,
            quotient("revenue", "clicks").alias("epc"),
        )
    )


def variant_significance(
    tables: Warehouse, critical_t: float = CRITICAL_T
) -> DataFrame:
    """Run Welch's t-test of landing page B against A per vertical, plus an overall row with a null vertical.

    Variants were assigned at the campaign level, so each campaign's conversion rate is one observation.
    """
    campaigns = join_verticals(
        compute_campaign_funnels(tables).filter(F.col("clicks") > 0), tables
    )
    variant = F.col("landing_page_variant")

    def aggregate_variant(label: str) -> list[Column]:
        rate = F.when(variant == label.upper(), quotient("orders", "clicks"))
        return [
            F.count(rate).alias(f"campaigns_{label}"),
            F.avg(rate).alias(f"rate_{label}"),
            F.try_divide(F.var_samp(rate), F.count(rate)).alias(f"noise_{label}"),
        ]

    variant_stats = (
        campaigns.filter(variant.isin("A", "B"))
        .rollup("vertical")
        .agg(*aggregate_variant("a"), *aggregate_variant("b"))
    )
    t_score = ratio_or_null(
        F.col("rate_b") - F.col("rate_a"), F.sqrt(F.col("noise_a") + F.col("noise_b"))
    )
    return variant_stats.select(
        "vertical",
        "campaigns_a",
        "campaigns_b",
        "rate_a",
        "rate_b",
        (ratio_or_null("rate_b", "rate_a") - 1).alias("lift"),
        t_score.alias("t_score"),
        F.coalesce(F.abs(t_score) > critical_t, F.lit(False)).alias("significant"),
    )
