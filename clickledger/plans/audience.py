"""Queries on the visitors and products in the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.jobs.reporting import update_rolling_reach
from clickledger.operators import attribution, identity, products, reach, visitors
from clickledger.plans.inputs import click_log
from clickledger.workspace import new_scratch_path


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-click and converting sessions per entry source."""
    return visitors.session_funnel(click_log(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to sources using first-touch, last-touch and linear models with a 7-day lookback."""
    return cast_decimals_to_double(
        attribution.multi_touch_attribution(click_log(spark, data_dir))
    )


def click_burst_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose click counts are inflated by visitors with at least 10 clicks within a minute."""
    return visitors.detect_click_bursts(click_log(spark, data_dir))


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts for weekly visitor cohorts by acquisition channel."""
    return visitors.compute_cohort_retention(click_log(spark, data_dir))


def visitor_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cookie to a visitor id by linking cookies that share sessions."""
    return identity.stitch_visitors(click_log(spark, data_dir))


def top_products_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each source."""
    return cast_decimals_to_double(
        products.get_top_products_per_source(click_log(spark, data_dir))
    )


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and session counts per source."""
    return reach.estimate_source_reach(click_log(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per channel over rolling 1-, 7- and 28-day windows from stored daily sketches."""
    return update_rolling_reach(
        click_log(spark, data_dir), new_scratch_path(spark, "reach")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap among the 20 largest sources."""
    return reach.compute_audience_overlap(click_log(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value per category."""
    return cast_decimals_to_double(
        products.estimate_order_value_quantiles(click_log(spark, data_dir))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.2% of all clicks, with estimated counts."""
    return products.find_frequent_products(click_log(spark, data_dir))
