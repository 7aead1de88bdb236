"""Queries for each ingestion step, from the click log to warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.functions.ratios import ratio_or_infinity
from clickledger.operators import clicks, dimensions, enrichment, ingest, lookups
from clickledger.operators.kpis import with_kpis
from clickledger.operators.ordering import assign_ids, top_k
from clickledger.plans.inputs import click_log, read_dated_clicks
from clickledger.schemas import conform_to_schema
from clickledger.sources.warehouse import read_table, read_warehouse


def click_log_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by reported revenue, computed directly from the click log's observed sales."""
    source_totals = ingest.compute_source_totals(
        enrichment.with_sales(read_dated_clicks(spark, data_dir))
    )
    top_sources = with_kpis(
        top_k(source_totals, [F.desc("revenue"), "partner_name"], 10),
        ratio_or_infinity,
        ["epc", "roi"],
    )
    return cast_decimals_to_double(top_sources).select(
        "rank",
        "partner_name",
        "clicks",
        "orders",
        "revenue",
        "commission_paid",
        "epc",
        "roi",
        "revenue_once",
    )


def partners_from_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner dimension from the click log."""
    return dimensions.build_partners(click_log(spark, data_dir))


def campaigns_from_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension from the click log."""
    _, campaigns = dimensions.build_dimensions(click_log(spark, data_dir))
    return campaigns


def click_campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each click record's partner and campaign IDs by its UTM tags. Unmatched IDs are null."""
    tables = read_warehouse(spark, data_dir)
    with_partner = lookups.lookup_partner_id(
        read_dated_clicks(spark, data_dir), tables.partners
    )
    with_campaign = lookups.lookup_campaign_id(
        with_partner, lookups.campaign_keys(tables.campaigns, tables.partners)
    )
    return with_campaign.select(
        "click_id", "date", "utm_source", "utm_campaign", "partner_id", "campaign_id"
    )


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click log into daily traffic rows with sequential IDs and modelled impressions."""
    return ingest.daily_traffic(read_dated_clicks(spark, data_dir))


def daily_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click log's observed sales into daily conversion rows with sequential IDs."""
    return cast_decimals_to_double(
        ingest.daily_conversions(
            enrichment.with_sales(read_dated_clicks(spark, data_dir))
        )
    )


def modelled_click_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each click record's sale, revenue and commission, ignoring its observed outcome and commission rate."""
    modelled_sales = enrichment.with_sales(
        click_log(spark, data_dir).select("click_id", "product_price")
    )
    column_mapping = {
        "is_converted": "sold",
        "revenue_amt": "revenue",
        "commission_amt": "commission",
    }
    return cast_decimals_to_double(modelled_sales.withColumnsRenamed(column_mapping))


def source_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``utm_source`` variants that split a partner's metrics, and map each to its canonical spelling."""
    return clicks.source_spelling_variants(click_log(spark, data_dir))


def click_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click record with the wall-clock date of its timestamp."""
    return read_dated_clicks(spark, data_dir).select("click_id", "timestamp", "date")


def numbered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive delivery IDs to click records in arrival order."""
    # Row position breaks ties between exact duplicates, spreading them across tasks to avoid skew.
    position = F.monotonically_increasing_id().alias("position")
    deliveries = click_log(spark, data_dir).select("received_at", "click_id", position)
    return assign_ids(deliveries, "delivery_id", deliveries.columns).drop("position")


def conformed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the change feed to the schema of the conversions table."""
    return cast_decimals_to_double(
        conform_to_schema(
            read_table(spark, data_dir, "conversion_updates"), "conversions"
        )
    )


def drawn_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each existing partner a vertical, sampled uniformly by hashing its name."""
    return enrichment.assign_vertical(
        read_table(spark, data_dir, "partners").select("partner_id", "partner_name")
    )


def drawn_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each campaign with a known partner a landing page variant, split evenly by hashing their names."""
    tables = read_warehouse(spark, data_dir)
    campaigns = lookups.join_campaigns_to_partners(tables.campaigns, tables.partners)
    return enrichment.assign_variant(
        campaigns.select("campaign_id", "partner_name", "campaign_name")
    )


def drawn_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impressions for each existing traffic row from its click count."""
    traffic = read_table(spark, data_dir, "traffic").select("traffic_id", "clicks")
    return enrichment.estimate_impressions(traffic, keys=["traffic_id"])


def click_propensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click record's conversion probability using the price-based rule."""
    prices = click_log(spark, data_dir).select("click_id", "product_price")
    return cast_decimals_to_double(enrichment.score_propensity(prices))


def sampled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an outcome for each click record from its conversion probability."""
    return enrichment.sample_conversions(click_propensities(spark, data_dir)).drop(
        "product_price"
    )


def click_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click record's revenue from its observed outcome."""
    with_revenue = enrichment.attribute_revenue(click_log(spark, data_dir))
    return cast_decimals_to_double(
        with_revenue.select("click_id", "is_converted", "revenue_amt")
    )


def click_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click record's commission from its observed outcome and agreed rate."""
    sales = enrichment.with_sales(click_log(spark, data_dir))
    return cast_decimals_to_double(
        sales.select("click_id", "revenue_amt", "commission_rate", "commission_amt")
    )


def source_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click records per source and look up the matching partner ID, if any."""
    source_counts = (
        click_log(spark, data_dir)
        .groupBy("utm_source")
        .agg(F.count("*").alias("deliveries"))
    )
    return lookups.lookup_partner_id(
        source_counts, read_table(spark, data_dir, "partners")
    )


def known_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic for clicks whose UTM tags match an existing campaign."""
    tables = read_warehouse(spark, data_dir)
    campaign_keys = lookups.campaign_keys(tables.campaigns, tables.partners)
    return lookups.lookup_campaign_id(
        ingest.count_traffic(read_dated_clicks(spark, data_dir)), campaign_keys, "inner"
    )
