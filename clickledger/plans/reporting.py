"""Dashboard and stakeholder report queries. Join fan-out duplicates sales in all but the ``*_once`` queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.jobs.reporting import refresh_dashboard, write_stakeholder_report
from clickledger.operators import fact, insights, kpis, report
from clickledger.plans.inputs import load_aggregated_fact, load_partner_performance
from clickledger.sources.warehouse import read_warehouse
from clickledger.workspace import new_scratch_path

# Date and vertical filters for the quarterly review.
REVIEW_START = dt.date(2025, 4, 1)
REVIEW_END = dt.date(2025, 6, 30)
REVIEW_VERTICALS = ("Tech", "Home", "Beauty")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets for the quarterly review, and return the aggregates for each panel."""
    root = new_scratch_path(spark, "dashboard")
    store = refresh_dashboard(
        spark, data_dir, root, REVIEW_START, REVIEW_END, REVIEW_VERTICALS
    )
    return cast_decimals_to_double(store.read("panels"))


def stakeholder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report, and return its metrics and partner names by section."""
    path = f"{new_scratch_path(spark, 'report')}/report.md"
    return write_stakeholder_report(spark, data_dir, path, dt.datetime.now()).drop(
        "markdown"
    )


def traffic_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join traffic to conversions on campaign and date, keeping traffic from unknown campaigns."""
    tables = read_warehouse(spark, data_dir)
    return cast_decimals_to_double(
        fact.join_conversions(tables.traffic, tables.conversions)
    )


def performance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with each campaign-day's sales duplicated across its traffic rows."""
    return cast_decimals_to_double(
        fact.build_performance_fact(read_warehouse(spark, data_dir))
    )


def performance_fact_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, assigning each campaign-day's sales to its first traffic row to avoid double counting."""
    return cast_decimals_to_double(
        fact.build_performance_fact(
            read_warehouse(spark, data_dir), "once", with_ids=True
        )
    )


def fact_in_review_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for the quarter under review."""
    return cast_decimals_to_double(
        fact.build_performance_fact(
            read_warehouse(spark, data_dir, REVIEW_START, REVIEW_END)
        )
    )


def fact_in_review_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for the verticals under review."""
    return fact.filter_verticals(performance_fact(spark, data_dir), REVIEW_VERTICALS)


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total impressions, clicks, orders, revenue and commission."""
    return cast_decimals_to_double(kpis.totals(load_aggregated_fact(spark, data_dir)))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programme-wide totals and the five funnel KPIs."""
    return cast_decimals_to_double(
        kpis.compute_overall_kpis(load_aggregated_fact(spark, data_dir))
    )


def partner_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures and funnel KPIs per partner."""
    return cast_decimals_to_double(load_partner_performance(spark, data_dir))


def partner_performance_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures and funnel KPIs per partner for finance, counting each click and sale exactly once."""
    return cast_decimals_to_double(
        kpis.compute_booked_partner_performance(read_warehouse(spark, data_dir))
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures and funnel KPIs per campaign name and landing page variant."""
    return cast_decimals_to_double(
        kpis.compute_campaign_performance(load_aggregated_fact(spark, data_dir))
    )


def variant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, orders, revenue and conversion rate per landing page variant."""
    return cast_decimals_to_double(
        kpis.compute_variant_performance(load_aggregated_fact(spark, data_dir))
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and commission in long format, with one row per date and metric."""
    return cast_decimals_to_double(
        kpis.daily_trend(load_aggregated_fact(spark, data_dir), long=True)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verticals and date range for the dashboard filters."""
    return fact.filter_options(read_warehouse(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the fact table."""
    return fact.get_date_bounds(load_aggregated_fact(spark, data_dir))


def distinct_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct verticals in the fact table."""
    return fact.get_distinct_verticals(load_aggregated_fact(spark, data_dir))


def partner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten partners by revenue, with their ROI and earnings per click."""
    return top_by_revenue(spark, data_dir).select(
        "rank", "partner_name", "vertical", "revenue", "roi", "epc"
    )


def top_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten partners by revenue, with all measures and KPIs."""
    return cast_decimals_to_double(
        insights.top_by_revenue(load_partner_performance(spark, data_dir))
    )


def top_by_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three partners by ROI."""
    return cast_decimals_to_double(
        insights.top_by_roi(load_partner_performance(spark, data_dir))
    )


def underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners with an ROI below 1."""
    return cast_decimals_to_double(
        insights.underperformers(load_partner_performance(spark, data_dir))
    )


def high_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners with an ROI above 4."""
    return cast_decimals_to_double(
        insights.high_potential(load_partner_performance(spark, data_dir))
    )


def review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three underperforming partners, ordered by name."""
    return cast_decimals_to_double(
        insights.get_partners_to_review(load_partner_performance(spark, data_dir))
    )


def roi_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners in the low and high ROI segments."""
    return insights.roi_segment_counts(load_partner_performance(spark, data_dir))


def partner_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended partner actions: scale, review, renegotiate or increase budget."""
    return cast_decimals_to_double(
        insights.recommendations(load_partner_performance(spark, data_dir))
    )


def efficiency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click volume, ROI and revenue per partner."""
    return cast_decimals_to_double(
        insights.efficiency_matrix(load_partner_performance(spark, data_dir))
    )


def partner_efficiency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click volume and conversion rate per partner, flagging high-volume, low-conversion partners."""
    return cast_decimals_to_double(
        insights.flag_efficiency_gaps(load_partner_performance(spark, data_dir))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics, formatted for display."""
    return report.build_executive_summary(load_aggregated_fact(spark, data_dir))


def partner_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures and KPIs per partner, formatted for display."""
    return report.partner_drilldown(load_partner_performance(spark, data_dir))


def formatted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners by revenue, formatted for the report."""
    return report.leaderboard(load_partner_performance(spark, data_dir))
