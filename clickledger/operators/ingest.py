"""Aggregate click events into the warehouse's daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total, sum_columns
from clickledger.functions.draws import DEFAULT_SEED
from clickledger.operators.clicks import with_click_date
from clickledger.operators.dimensions import build_dimensions
from clickledger.operators.enrichment import (
    TRAFFIC_GRAIN,
    estimate_impressions,
    with_sales,
)
from clickledger.operators.fact import SALES_MEASURES
from clickledger.operators.lookups import (
    CAMPAIGN_TAGS,
    campaign_keys,
    lookup_campaign_id,
)
from clickledger.operators.ordering import assign_ids
from clickledger.schemas import Warehouse, conform_to_schema
from clickledger.workspace import run_in_parallel, stage


def count_traffic(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count clicks per date, source, campaign, device and channel, excluding clicks where any of these is null."""
    valid_clicks = clicks.withColumnRenamed("utm_medium", "channel").filter(
        all_not_null(*TRAFFIC_GRAIN)
    )
    return valid_clicks.groupBy(*TRAFFIC_GRAIN).agg(
        F.count("*").alias("clicks"), *extra_aggs
    )


def sales_agg_exprs() -> list[Column]:
    """Return expressions that aggregate orders, revenue and commission from the output of ``with_sales``."""
    # Most clicks do not convert, and FILTER skips the decimal addition for those rows.
    amount_exprs = [
        F.expr(f"coalesce(sum({amount_col}) FILTER (WHERE is_converted), 0)").alias(
            name
        )
        for name, amount_col in (
            ("revenue", "revenue_amt"),
            ("commission_paid", "commission_amt"),
        )
    ]
    return [F.count_if("is_converted").alias("orders"), *amount_exprs]


def click_cells(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate clicks and sales per date, source, campaign, device and channel, keeping groups with null keys."""
    grouped = clicks.withColumnRenamed("utm_medium", "channel").groupBy(*TRAFFIC_GRAIN)
    return grouped.agg(F.count("*").alias("clicks"), *sales_agg_exprs(), *extra_aggs)


def daily_traffic(clicks: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build daily traffic rows with modelled impressions, assigning IDs in key order."""
    return _build_traffic_rows(count_traffic(clicks), seed)


def daily_conversions(clicks: DataFrame, order_by: str = "click_id") -> DataFrame:
    """Aggregate sales per campaign-day, including days without orders.

    IDs are ordered by date, then by when the campaign was first seen.
    """
    return _build_conversion_rows(clicks, sales_agg_exprs(), order_by)


def aggregate_observed_and_modelled_sales(clicks: DataFrame) -> DataFrame:
    """Aggregate sales per campaign-day, with subtotals for clicks flagged ``is_observed``."""
    group_keys = ("date", *CAMPAIGN_TAGS)
    is_observed = F.col("is_observed")
    subtotals = (
        with_sales(clicks.filter(all_not_null(*group_keys)))
        .groupBy(*group_keys, is_observed)
        .agg(F.count("*").alias("n"), *sales_agg_exprs())
    )
    return subtotals.groupBy(*group_keys).agg(
        total(F.when(is_observed, F.col("n"))).alias("observed_clicks"),
        total(F.when(~is_observed, F.col("n"))).alias("modelled_clicks"),
        total(F.when(is_observed, F.col("orders"))).alias("observed_orders"),
        total(F.when(is_observed, F.col("revenue"))).alias("observed_revenue"),
        total(F.when(is_observed, F.col("commission_paid"))).alias(
            "observed_commission"
        ),
        *sum_columns(*SALES_MEASURES),
    )


def build_warehouse(
    clicks: DataFrame,
    click_keys: Sequence[str] = ("click_id",),
    order_by: str = "click_id",
    seed: int = DEFAULT_SEED,
) -> Warehouse:
    """Build all four tables in one pass over a click log. ``click_keys`` identify each click when modelling sales."""
    clicks = with_sales(with_click_date(clicks), click_keys, seed)
    click_totals = stage(
        click_cells(clicks, F.min(order_by).alias("first_click")), "click-cells"
    )
    tasks = [
        lambda: build_dimensions(click_totals, "first_click", seed),
        lambda: _build_traffic_rows(
            click_totals.filter(all_not_null(*TRAFFIC_GRAIN)).select(
                *TRAFFIC_GRAIN, "clicks"
            ),
            seed,
        ),
        lambda: _build_conversion_rows(
            click_totals, sum_columns(*SALES_MEASURES), "first_click"
        ),
    ]
    (partners, campaigns), traffic, conversions = run_in_parallel(
        clicks.sparkSession, tasks
    )
    partners = conform_to_schema(partners, "partners")
    campaigns = conform_to_schema(campaigns, "campaigns")
    campaign_lookup = campaign_keys(campaigns, partners)
    return Warehouse(
        partners,
        campaigns,
        conform_to_schema(
            lookup_campaign_id(traffic, campaign_lookup, "inner"), "traffic"
        ),
        conform_to_schema(
            lookup_campaign_id(conversions, campaign_lookup, "inner"), "conversions"
        ),
    )


def compute_source_totals(clicks: DataFrame) -> DataFrame:
    """Compute report totals per source directly from the clicks, in one pass and without building a warehouse.

    As in the fact table, a campaign-day's sales are counted once per traffic row. ``revenue_once`` has no such fan-out.
    """
    click_totals = click_cells(clicks.filter(all_not_null("date", *CAMPAIGN_TAGS)))
    is_traffic = all_not_null("device_type", "channel")
    campaign_days = click_totals.groupBy("date", *CAMPAIGN_TAGS).agg(
        F.count_if(is_traffic).alias("traffic_rows"),
        total(F.when(is_traffic, F.col("clicks"))).alias("clicks"),
        *sum_columns(*SALES_MEASURES),
    )
    return (
        campaign_days.filter(F.col("traffic_rows") > 0)
        .groupBy(F.col("utm_source").alias("partner_name"))
        .agg(
            total("clicks").alias("clicks"),
            *[
                total(F.col(name) * F.col("traffic_rows")).alias(name)
                for name in SALES_MEASURES
            ],
            total("revenue").alias("revenue_once"),
        )
    )


def _build_traffic_rows(click_counts: DataFrame, seed: int) -> DataFrame:
    return estimate_impressions(
        assign_ids(click_counts, "traffic_id", TRAFFIC_GRAIN), seed=seed
    )


def _build_conversion_rows(
    df: DataFrame, agg_exprs: Sequence[Column], order_by: str
) -> DataFrame:
    tagged = df.filter(all_not_null(*CAMPAIGN_TAGS))
    campaign_days = tagged.groupBy("date", *CAMPAIGN_TAGS).agg(
        *agg_exprs, F.min(order_by).alias("first_seen")
    )
    # Clicks with a null date count toward a campaign's first appearance. Each window partition has one row per day.
    campaign_first_seen = F.min("first_seen").over(Window.partitionBy(*CAMPAIGN_TAGS))
    dated = campaign_days.withColumn("first_seen", campaign_first_seen).filter(
        all_not_null("date")
    )
    return assign_ids(
        dated, "conversion_id", ["date", "first_seen", *CAMPAIGN_TAGS]
    ).drop("first_seen")
