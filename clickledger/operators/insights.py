"""Partner rankings, ROI segments and recommended actions.

``partner_kpis`` is the result of :func:`clickledger.operators.kpis.partner_performance`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import decimal_literal
from clickledger.functions.ratios import ratio_or_null
from clickledger.operators.kpis import PARTNER_GRAIN, net_revenue
from clickledger.operators.ordering import top_k
from clickledger.workspace import materialize

# Partners with ROI strictly below LOW_ROI need review; those strictly above HIGH_ROI qualify for more budget.
LOW_ROI = 1.0
HIGH_ROI = 4.0

PARTNERS_TO_SCALE = 2
PARTNERS_TO_REVIEW = 3


def compare_roi(threshold: float) -> Column:
    """Return -1, 0 or 1 if ``roi`` is below, equal to or above the threshold, using the exact underlying amounts."""
    commission = F.col("commission_paid")
    margin = net_revenue() - commission * decimal_literal(threshold)
    zero_commission_sign = F.signum(F.col("roi") - threshold)
    return F.when(commission == 0, zero_commission_sign).otherwise(
        F.signum(margin) * F.signum(commission)
    )


def roi_segment(below: float = LOW_ROI, above: float = HIGH_ROI) -> Column:
    """Classify ROI as ``low``, ``middle`` or ``high``. An ROI equal to either threshold is ``middle``."""
    return (
        F.when(compare_roi(below) < 0, "low")
        .when(compare_roi(above) > 0, "high")
        .otherwise("middle")
    )


def underperformers(partner_kpis: DataFrame, below: float = LOW_ROI) -> DataFrame:
    """Return low-ROI partners. Partners without sales have an ROI of 0 and are included."""
    return partner_kpis.filter(compare_roi(below) < 0).select(
        *PARTNER_GRAIN, "roi", "revenue"
    )


def high_potential(partner_kpis: DataFrame, above: float = HIGH_ROI) -> DataFrame:
    """Return high-ROI partners."""
    return partner_kpis.filter(compare_roi(above) > 0).select(
        *PARTNER_GRAIN, "roi", "revenue"
    )


def roi_segment_counts(
    partner_kpis: DataFrame, below: float = LOW_ROI, above: float = HIGH_ROI
) -> DataFrame:
    """Return one row with the counts of low-ROI and high-ROI partners."""
    return partner_kpis.agg(
        F.count_if(compare_roi(below) < 0).alias("low_roi_partners"),
        F.count_if(compare_roi(above) > 0).alias("high_roi_partners"),
    )


def top_by_revenue(partner_kpis: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` partners by revenue. Ties are broken by name, as in all other rankings."""
    return top_k(partner_kpis, [F.desc("revenue"), *PARTNER_GRAIN], k)


def top_by_roi(partner_kpis: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top ``k`` partners by ROI. Partners with revenue and zero commission rank first."""
    return top_k(
        partner_kpis.select(*PARTNER_GRAIN, "roi", "revenue"),
        [F.desc("roi"), *PARTNER_GRAIN],
        k,
    )


def get_partners_to_review(
    partner_kpis: DataFrame, k: int = PARTNERS_TO_REVIEW
) -> DataFrame:
    """Return the first ``k`` underperformers by name, which do not necessarily have the lowest ROI."""
    return top_k(underperformers(partner_kpis), PARTNER_GRAIN, k)


def efficiency_matrix(partner_kpis: DataFrame) -> DataFrame:
    """Select each partner's clicks, ROI and revenue for a scatter plot of volume against ROI."""
    return partner_kpis.select(*PARTNER_GRAIN, "clicks", "roi", "revenue")


def flag_efficiency_gaps(partner_kpis: DataFrame) -> DataFrame:
    """Flag partners with above-average clicks and a conversion rate below the pooled rate.

    ``missed_orders`` is the number of additional orders such a partner would get at the pooled rate.
    """
    partner_kpis = materialize(
        partner_kpis.select(
            *PARTNER_GRAIN, "clicks", "orders", "revenue", "roi", "conversion_rate"
        )
    )
    pooled_rate = ratio_or_null(F.sum("orders"), F.sum("clicks"))
    peer_stats = partner_kpis.agg(
        F.struct(F.avg("clicks").alias("clicks"), pooled_rate.alias("rate"))
    ).scalar()
    is_gap = (F.col("clicks") > F.col("peers.clicks")) & (
        F.col("conversion_rate") < F.col("peers.rate")
    )
    missed_orders = F.col("clicks") * F.col("peers.rate") - F.col("orders")
    gap_cols = {
        "is_gap": F.coalesce(is_gap, F.lit(False)),
        "missed_orders": F.when(is_gap, missed_orders).otherwise(0.0),
    }
    return (
        partner_kpis.withColumn("peers", peer_stats).withColumns(gap_cols).drop("peers")
    )


def recommendations(partner_kpis: DataFrame) -> DataFrame:
    """Return one row per recommended action and partner, with the number of partners the action applies to."""
    partner_kpis = materialize(
        partner_kpis.select(*PARTNER_GRAIN, "roi", "revenue", "commission_paid")
    )
    partner_count, low_roi_count, high_roi_count = partner_kpis.agg(
        F.count("*"),
        F.count_if(roi_segment() == "low"),
        F.count_if(roi_segment() == "high"),
    ).first()
    actions = {
        "scale": (
            top_by_revenue(partner_kpis, PARTNERS_TO_SCALE),
            min(partner_count, PARTNERS_TO_SCALE),
        ),
        "review": (
            get_partners_to_review(partner_kpis),
            min(low_roi_count, PARTNERS_TO_REVIEW),
        ),
        "renegotiate": (underperformers(partner_kpis), low_roi_count),
        "increase_budget": (high_potential(partner_kpis), high_roi_count),
    }
    action_dfs = [
        partners.withColumns(
            {"action": F.lit(action), "action_count": F.lit(count).cast("long")}
        ).select("action", *PARTNER_GRAIN, "roi", "revenue", "action_count")
        for action, (partners, count) in actions.items()
    ]
    return reduce(DataFrame.unionByName, action_dfs)
