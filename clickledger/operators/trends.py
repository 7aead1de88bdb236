"""Partner time series. All windows run over one row per partner and day or month, which avoids partition skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.ratios import quotient, ratio_or_infinity, ratio_or_null
from clickledger.functions.statistics import abs_exceeds
from clickledger.operators.insights import roi_segment
from clickledger.operators.kpis import with_kpis
from clickledger.operators.quality import OUTLIER_Z
from clickledger.operators.rollups import (
    aggregate_by_partner,
    aggregate_by_partner_month,
)
from clickledger.schemas import Warehouse


def compute_rolling_kpis(
    tables: Warehouse, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute totals, ``epc`` and ``roi`` over trailing calendar-day windows for each partner-day with data."""
    measures = ("clicks", "revenue", "commission_paid")
    activity = tables.traffic.unionByName(tables.conversions, allowMissingColumns=True)
    partner_window = Window.partitionBy("partner_id").orderBy(F.unix_date("date"))

    def cumulative_sum(name: str, days_ago: int) -> Column:
        return F.coalesce(
            F.sum(name).over(
                partner_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            ),
            F.lit(0),
        )

    def build_rolling_sums(days: int) -> Column:
        # Subtract cumulative sums: Spark recomputes sliding frames per row but updates expanding frames incrementally.
        sums = [
            (cumulative_sum(name, 0) - cumulative_sum(name, days)).alias(name)
            for name in measures
        ]
        return F.struct(F.lit(days).alias("window_days"), *sums)

    daily_totals = aggregate_by_partner(activity, tables.campaigns, measures, ["date"])
    rolling_totals = daily_totals.withColumn(
        "windows", F.array(*map(build_rolling_sums, window_days))
    )
    return with_kpis(
        rolling_totals.select("partner_id", "date", F.inline("windows")),
        ratio_or_null,
        ["epc", "roi"],
    )


def detect_daily_anomalies(
    conversions: DataFrame,
    campaigns: DataFrame,
    lookback_days: int = 28,
    min_days: int = 7,
    z_threshold: float = OUTLIER_Z,
) -> DataFrame:
    """Return partner-days with revenue over ``z_threshold`` standard deviations from the partner's trailing mean.

    The baseline covers preceding days only. Days without data are excluded rather than treated as zero.
    """
    baseline_window = (
        Window.partitionBy("partner_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_totals = aggregate_by_partner(conversions, campaigns, ["revenue"], ["date"])
    revenue = F.col("revenue").cast("double")
    with_baseline = daily_totals.withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window),
            "baseline_total": F.sum("revenue").over(baseline_window),
            "deviation": F.stddev_samp(revenue).over(baseline_window),
        }
    ).filter(F.col("baseline_days") >= min_days)
    return (
        with_baseline.withColumn(
            "baseline_mean", quotient("baseline_total", "baseline_days")
        )
        .withColumn(
            "z_score", ratio_or_null(revenue - F.col("baseline_mean"), "deviation")
        )
        .filter(abs_exceeds(F.col("z_score"), z_threshold))
        .select(
            "partner_id", "date", "revenue", "baseline_days", "baseline_mean", "z_score"
        )
    )


def compute_segment_migration(
    conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return each partner's monthly ROI segment, prior month's segment and consecutive months in the current one."""
    monthly_totals = aggregate_by_partner_month(
        conversions, campaigns, ["revenue", "commission_paid"]
    )
    partner_window = Window.partitionBy("partner_id").orderBy("month")
    is_consecutive_month = F.add_months(
        F.lag("month").over(partner_window), 1
    ) == F.col("month")
    monthly_segments = (
        with_kpis(monthly_totals, ratio_or_infinity, ["roi"])
        .withColumn("segment", roi_segment())
        .withColumn(
            "previous_segment",
            F.when(is_consecutive_month, F.lag("segment").over(partner_window)),
        )
        .withColumn("position", F.row_number().over(partner_window))
    )
    starts_streak = ~F.col("segment").eqNullSafe(F.col("previous_segment"))
    streak = (
        F.col("position")
        - F.max(F.when(starts_streak, F.col("position"))).over(partner_window)
        + 1
    )
    return monthly_segments.select(
        "partner_id",
        "month",
        "roi",
        "segment",
        "previous_segment",
        streak.alias("streak"),
    )
