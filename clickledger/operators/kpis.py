"""Funnel KPIs. Each is a ratio of sums, never a mean of ratios.

``fact`` is any DataFrame with the five measures and the grouping columns: the row-level fact, the aggregated fact, or a
coarser rollup of either. Rows are grouped by name, not by id, and groups with a null key are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.functions.ratios import (
    Division,
    ratio_or_infinity,
    ratio_or_zero,
    raw_ratio,
)
from clickledger.operators.fact import MEASURES, aggregate_booked_daily
from clickledger.schemas import Warehouse

KPIS = ("ctr", "conversion_rate", "epc", "aov", "roi")
PARTNER_GRAIN = ("partner_name", "vertical")
CAMPAIGN_GRAIN = ("campaign_name", "landing_page_variant")


def net_revenue() -> Column:
    """Return revenue minus commission."""
    return F.col("revenue") - F.col("commission_paid")


def with_kpis(
    aggregated: DataFrame, divide: Division, kpi_names: Sequence[str] = KPIS
) -> DataFrame:
    """Add click-through rate, conversion rate, earnings per click, average order value and ROI on commission."""
    ratio_operands = {
        "ctr": ("clicks", "impressions"),
        "conversion_rate": ("orders", "clicks"),
        "epc": ("revenue", "clicks"),
        "aov": ("revenue", "orders"),
        "roi": (net_revenue(), "commission_paid"),
    }
    return aggregated.withColumns(
        {name: divide(*ratio_operands[name]) for name in kpi_names}
    )


def rollup(
    fact: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures per combination of non-null keys."""
    return fact.filter(all_not_null(*keys)).groupBy(*keys).agg(*sum_columns(*measures))


def totals(fact: DataFrame) -> DataFrame:
    """Return one row with the grand totals of the five measures, or zeros for empty input."""
    return fact.agg(*sum_columns(*MEASURES))


def compute_overall_kpis(fact: DataFrame) -> DataFrame:
    """Compute the grand totals and the five KPIs. A KPI is 0 unless its denominator is positive."""
    return with_kpis(totals(fact), ratio_or_zero)


def partner_performance(fact: DataFrame) -> DataFrame:
    """Compute the five measures and KPIs per partner name and vertical."""
    return with_kpis(rollup(fact, PARTNER_GRAIN), ratio_or_infinity)


def compute_booked_partner_performance(tables: Warehouse) -> DataFrame:
    """Compute :func:`partner_performance` from booked sales: each counts exactly once, even without traffic."""
    return with_kpis(
        rollup(
            aggregate_booked_daily(tables),
            PARTNER_GRAIN,
            [*MEASURES, "revenue_without_traffic"],
        ),
        ratio_or_infinity,
    )


def compute_campaign_performance(fact: DataFrame) -> DataFrame:
    """Compute the measures and four KPIs per campaign name and variant, merging same-name campaigns of any partner."""
    return with_kpis(
        rollup(fact, CAMPAIGN_GRAIN),
        ratio_or_infinity,
        ["ctr", "conversion_rate", "epc", "roi"],
    )


def compute_variant_performance(fact: DataFrame) -> DataFrame:
    """Compute clicks, orders, revenue and ``cvr`` per variant. ``cvr`` is null if clicks and orders are both 0."""
    variants = rollup(fact, ["landing_page_variant"], ["clicks", "orders", "revenue"])
    return variants.withColumn("cvr", raw_ratio("orders", "clicks"))


def daily_trend(fact: DataFrame, long: bool = False) -> DataFrame:
    """Sum revenue and commission per date in the data. If ``long``, unpivot to ``(date, metric, amount)``."""
    metrics = ["revenue", "commission_paid"]
    daily_totals = rollup(fact, ["date"], metrics)
    if not long:
        return daily_totals
    # Cast explicitly, because Spark's implicit type coercion would round commission to cents.
    type_aligned = daily_totals.withColumns(
        {name: F.col(name).cast("decimal(38,6)") for name in metrics}
    )
    return type_aligned.unpivot("date", metrics, "metric", "amount")
