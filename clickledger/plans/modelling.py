"""Queries for model training and scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.jobs import training
from clickledger.models import (
    bootstrap,
    clipping,
    forecast,
    fraud,
    markov,
    propensity,
    rates,
)
from clickledger.plans.inputs import click_log
from clickledger.sources.warehouse import read_table, read_warehouse
from clickledger.workspace import new_scratch_path

# Holdout start dates for clicks, traffic and audits, and the last date of history available to forecasts.
CLICK_CUTOFF = dt.date(2025, 7, 28)
TRAFFIC_CUTOFF = dt.date(2025, 6, 1)
AUDIT_CUTOFF = dt.date(2025, 8, 21)
HISTORY_END = dt.date(2025, 6, 16)


def propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed price-based rule's calibration against observed sales, by price band and device."""
    return propensity.price_rule_calibration(click_log(spark, data_dir))


def conversion_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CLICK_CUTOFF
) -> DataFrame:
    """Train on clicks before ``cutoff`` and predict the conversion probability of each click on or after it."""
    return training.train_propensity(
        click_log(spark, data_dir), new_scratch_path(spark, "propensity"), cutoff
    ).read("scores")


def impressions_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAFFIC_CUTOFF
) -> DataFrame:
    """Predict impressions for traffic on or after ``cutoff`` and for rows with missing impressions."""
    store = training.train_impressions(
        read_table(spark, data_dir, "traffic"),
        new_scratch_path(spark, "impressions"),
        cutoff,
    )
    return store.read("estimates").drop("impressions")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CLICK_CUTOFF
) -> DataFrame:
    """Recommend ten products per established source, excluding those it featured before ``cutoff``."""
    store = training.train_recommendations(
        click_log(spark, data_dir), new_scratch_path(spark, "recommendations"), cutoff
    )
    return store.read("recommendations")


def partner_sales_forecast(
    spark: SparkSession, data_dir: str, history_end: dt.date = HISTORY_END
) -> DataFrame:
    """Return forecast and actual orders and revenue per active partner for the two weeks after ``history_end``."""
    tables = read_warehouse(spark, data_dir)
    return cast_decimals_to_double(
        forecast.forecast_partner_sales(
            tables.conversions, tables.campaigns, history_end
        )
    )


def partner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each partner with sales to one of five clusters."""
    store = training.train_partner_clusters(
        read_warehouse(spark, data_dir), new_scratch_path(spark, "clusters")
    )
    return store.read("members").select("partner_id", "cluster", "distance")


def campaign_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's conversion rate with shrinkage towards its vertical's to reduce small-sample noise."""
    return rates.campaign_rate_estimates(read_warehouse(spark, data_dir))


def device_channel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit conversion rates per device and channel to daily order counts."""
    tables = read_warehouse(spark, data_dir)
    return rates.device_channel_rates(tables.traffic, tables.conversions)


def roi_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertical's ROI with a 95% bootstrap confidence interval."""
    return bootstrap.roi_intervals(read_warehouse(spark, data_dir))


def revenue_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per vertical after iterating three-sigma clipping until no outliers remain."""
    return clipping.clip_revenue(read_warehouse(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to channels by removal effect: the drop in conversion probability without each channel."""
    return markov.channel_attribution(click_log(spark, data_dir))


def partner_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sources by anomalies in click timing, repeat visitors, referrers and conversion rate."""
    return cast_decimals_to_double(
        fraud.fraud_scores(
            click_log(spark, data_dir), read_table(spark, data_dir, "partners")
        )
    )


def trial_source_screening(
    spark: SparkSession, data_dir: str, cutoff: dt.date = AUDIT_CUTOFF
) -> DataFrame:
    """Return each trial source's fraud signals and click farm probability, using a model trained on past audits."""
    clicks = read_table(spark, data_dir, "trial_clicks")
    audits = read_table(spark, data_dir, "source_audits")
    return training.train_screening(
        clicks, audits, new_scratch_path(spark, "screening"), cutoff
    ).read("scores")
