"""Campaign planning: daily projections from plan assumptions, using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    as_column,
    clip_lower,
    clip_upper,
    decimal_literal,
    all_not_null,
    total,
)
from clickledger.functions.ratios import ratio_or_null
from clickledger.functions.wallclock import is_weekend
from clickledger.operators.fact import CAMPAIGN_DAY
from clickledger.operators.rollups import aggregate_by_campaign
from clickledger.schemas import Warehouse

# Planning assumptions: weekends get more impressions, landing page B converts better, and order value is at least 15.
WEEKEND_FACTOR = 1.2
VARIANT_B_UPLIFT = 1.15
MIN_ORDER_VALUE = 15

PLAN_VALUES = ("base_impressions", "ctr", "cvr", "aov", "commission_rate")
PROJECTED_COLUMNS = (
    "impressions",
    "clicks",
    "expected_orders",
    "revenue",
    "commission_paid",
)
DAYS_PER_WEEK = 7


def build_campaign_calendar(
    campaigns: DataFrame, end_date: Column | str = "end_date"
) -> DataFrame:
    """Return one row per campaign and ``date`` from start to end, inclusive. Null or reversed dates yield no rows."""
    span_days = F.datediff(end_date, "start_date")
    days = campaigns.filter(span_days >= 0).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), span_days))
    )
    return days.withColumn("date", F.date_add("start_date", "_offset")).drop("_offset")


def apply_weekend_uplift(days: DataFrame, factor: float = WEEKEND_FACTOR) -> DataFrame:
    """Add ``impressions``: ``base_impressions``, scaled by ``factor`` on weekends and truncated."""
    base = F.col("base_impressions")
    return days.withColumn(
        "impressions",
        F.when(is_weekend("date"), base * decimal_literal(factor))
        .otherwise(base)
        .cast("long"),
    )


def project_clicks(days: DataFrame, ctr: Column | str = "ctr") -> DataFrame:
    """Add ``clicks``, truncated and capped at impressions, and drop zero-click days. A null rate yields null."""
    impressions = F.col("impressions")
    clicks = clip_upper(impressions * as_column(ctr), impressions).cast("long")
    return days.withColumn("clicks", clicks).filter(~F.col("clicks").eqNullSafe(0))


def variant_uplift(
    days: DataFrame, cvr: Column | str = "cvr", uplift: float = VARIANT_B_UPLIFT
) -> DataFrame:
    """Add non-negative ``expected_orders``, multiplying variant B's rate by ``uplift``. A null rate yields null."""
    rate = as_column(cvr)
    adjusted_rate = F.when(
        F.col("landing_page_variant") == "B", rate * decimal_literal(uplift)
    ).otherwise(rate)
    return days.withColumn(
        "expected_orders", clip_lower(F.col("clicks") * adjusted_rate, F.lit(0))
    )


def project_revenue(
    days: DataFrame,
    orders: Column | str = "expected_orders",
    aov: Column | str = "aov",
    rate: Column | str = "commission_rate",
    min_aov: float = MIN_ORDER_VALUE,
) -> DataFrame:
    """Add ``revenue`` and ``commission_paid``, propagating nulls. Commission is computed before rounding to cents."""
    # Spark reduces decimal scale when a product's precision exceeds 38, so narrow each operand first.
    order_value = clip_lower(aov, decimal_literal(min_aov)).cast("decimal(12,2)")
    revenue = (as_column(orders).cast("decimal(25,8)") * order_value).cast(
        "decimal(32,10)"
    )
    commission = revenue * as_column(rate).cast("decimal(5,4)")
    return days.withColumns(
        {"revenue": F.round(revenue, 2), "commission_paid": F.round(commission, 2)}
    )


def get_planned_campaigns(plans: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner-join plans to their campaign's dates and variant, dropping rows with null plan values or dates."""
    schedule = campaigns.select(
        "campaign_id", "start_date", "end_date", "landing_page_variant"
    )
    return plans.join(schedule, "campaign_id").filter(
        all_not_null(*PLAN_VALUES, "start_date", "end_date")
    )


def project_campaign_plans(plans: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Project each plan's daily impressions, clicks, orders, revenue and commission, omitting zero-click days."""
    first_week = _project_first_week(get_planned_campaigns(plans, campaigns))
    all_weeks = first_week.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.col("occurrences") - 1))
    )
    projected = all_weeks.withColumn(
        "date", F.date_add("date", F.col("week") * DAYS_PER_WEEK)
    )
    return projected.select(*CAMPAIGN_DAY, *PROJECTED_COLUMNS)


def plan_vs_actual(plans: DataFrame, tables: Warehouse) -> DataFrame:
    """Compare planned and actual clicks, revenue and commission, up to the latest traffic date."""
    measures = {
        "clicks": "clicks",
        "revenue": "revenue",
        "commission_paid": "commission",
    }
    plans_to_date = _clip_to_latest_traffic(
        get_planned_campaigns(plans, tables.campaigns), tables.traffic
    )
    planned = (
        _project_first_week(plans_to_date)
        .groupBy("campaign_id", "start_date", "end_date", "budget")
        .agg(
            *[
                F.sum(F.col(name) * F.col("occurrences")).alias(f"planned_{label}")
                for name, label in measures.items()
            ]
        )
    )
    actuals = tables.traffic.unionByName(tables.conversions, allowMissingColumns=True)
    in_date_range = F.col("date").between(F.col("start_date"), F.col("end_date"))
    comparison = (
        planned.join(
            aggregate_by_campaign(actuals, [*measures], ["date"]), "campaign_id", "left"
        )
        .groupBy(*planned.columns)
        .agg(
            *[
                total(F.when(in_date_range, F.col(name))).alias(f"actual_{label}")
                for name, label in measures.items()
            ]
        )
    )
    return comparison.select(
        "campaign_id",
        *[
            f"{prefix}_{label}"
            for label in measures.values()
            for prefix in ("planned", "actual")
        ],
        ratio_or_null("actual_revenue", "planned_revenue").alias("attainment"),
        ratio_or_null("actual_commission", "budget").alias("budget_used"),
    )


def campaign_delivery_gaps(campaigns: DataFrame, traffic: DataFrame) -> DataFrame:
    """Find runs of consecutive days without clicks in each campaign's date range, up to the latest traffic date.

    Gaps are derived with ``lag`` over the days with clicks, which avoids generating a full date spine.
    """
    date_ranges = _clip_to_latest_traffic(campaigns, traffic).select(
        "campaign_id", "start_date", "end_date"
    )
    active_days = traffic.filter(F.col("clicks") > 0).select(*CAMPAIGN_DAY).distinct()
    active_in_range = date_ranges.join(active_days, "campaign_id").filter(
        "date between start_date and end_date"
    )
    # Add a sentinel row on the day after end_date to close any trailing gap.
    boundaries = active_in_range.unionByName(
        date_ranges.withColumn("date", F.date_add("end_date", 1))
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("campaign_id").orderBy("date")
    )
    gaps = boundaries.select(
        "campaign_id",
        F.coalesce(F.date_add(previous_date, 1), "start_date").alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
    )
    return gaps.withColumn("days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("days") > 0
    )


def _project_first_week(planned: DataFrame) -> DataFrame:
    """Project each campaign's first seven days and count each weekday's occurrences. Later weeks are identical."""
    first_week = build_campaign_calendar(
        planned, F.least("end_date", F.date_add("start_date", DAYS_PER_WEEK - 1))
    )
    occurrences = (
        F.floor(F.datediff("end_date", "date") / DAYS_PER_WEEK).cast("int") + 1
    )
    projected = project_revenue(
        variant_uplift(project_clicks(apply_weekend_uplift(first_week)))
    )
    return projected.withColumn("occurrences", occurrences)


def _clip_to_latest_traffic(campaigns: DataFrame, traffic: DataFrame) -> DataFrame:
    """Cap ``end_date`` at the latest traffic date, including for open-ended campaigns. Drop empty date ranges."""
    cutoff = F.lit(traffic.agg(F.max("date").cast("string")).first()[0]).cast("date")
    clipped = campaigns.filter(F.col("start_date") <= cutoff).withColumn(
        "end_date", F.least("end_date", cutoff)
    )
    return clipped.filter(F.col("start_date") <= F.col("end_date"))
