"""Finance reports: commission statements, restatements, reconciliation and budgets.

Every stored row is counted once, and all amounts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    decimal_literal,
    all_not_null,
    total,
    sum_columns,
)
from clickledger.functions.ratios import quotient, ratio_or_null
from clickledger.functions.wallclock import truncate_to_month
from clickledger.operators.changes import get_latest_changes, rows_after
from clickledger.operators.fact import CAMPAIGN_DAY
from clickledger.operators.kpis import net_revenue
from clickledger.operators.lookups import join_campaigns_to_partners, lookup_join
from clickledger.operators.ordering import running_totals
from clickledger.operators.rollups import (
    aggregate_by_campaign,
    aggregate_by_partner,
    aggregate_by_partner_month,
)
from clickledger.schemas import Warehouse
from clickledger.workspace import broadcast_if_small, materialize

CORE_SHARE = 0.8
MAX_GROWTH = 2


def build_commission_statements(
    conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build monthly statements per partner. Negative balances are carried forward rather than clawed back."""
    revenue, zero = F.col("revenue"), F.lit(0)
    sales_and_refunds = conversions.withColumns(
        {"sales": F.greatest(revenue, zero), "refunds": F.least(revenue, zero)}
    )
    monthly_totals = aggregate_by_partner_month(
        sales_and_refunds, campaigns, ["sales", "refunds", "commission_paid"]
    )
    # The amount paid to date equals the running maximum of cumulative earnings, so no recursion is needed.
    partner_window = Window.partitionBy("partner_id").orderBy("month")
    statements = (
        monthly_totals.withColumn("commission", F.round("commission_paid", 2))
        .withColumn("earned", F.sum("commission").over(partner_window))
        .withColumn(
            "carried_out",
            F.col("earned") - F.greatest(F.max("earned").over(partner_window), zero),
        )
        .withColumn(
            "carried_in", F.coalesce(F.lag("carried_out").over(partner_window), zero)
        )
        .withColumn(
            "payable", F.greatest(F.col("carried_in") + F.col("commission"), zero)
        )
    )
    return statements.select(
        "partner_id",
        "month",
        "sales",
        "refunds",
        "commission",
        "carried_in",
        "payable",
        "carried_out",
    )


def compute_monthly_restatement(
    conversions: DataFrame, updates: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return orders, revenue and commission before and after the pending updates, for partner-months that change."""
    prefixes = {
        "orders": "orders",
        "revenue": "revenue",
        "commission_paid": "commission",
    }
    before_cols, after_cols = (
        [f"{prefix}_{suffix}" for prefix in prefixes.values()]
        for suffix in ("before", "after")
    )
    changed_ids = broadcast_if_small(
        updates.select("conversion_id", F.lit(True).alias("is_changed")).distinct()
    )
    existing = conversions.join(changed_ids, "conversion_id", "left").select(
        *CAMPAIGN_DAY,
        *[F.col(name).alias(alias) for name, alias in zip(prefixes, before_cols)],
        *[
            F.when(F.isnull("is_changed"), F.col(name)).alias(alias)
            for name, alias in zip(prefixes, after_cols)
        ],
    )
    upserts = rows_after(get_latest_changes(updates)).withColumnsRenamed(
        dict(zip(prefixes, after_cols))
    )
    monthly_totals = aggregate_by_partner_month(
        existing.unionByName(upserts, allowMissingColumns=True),
        campaigns,
        before_cols + after_cols,
    )
    has_changed = F.array_contains(
        F.array(
            *[F.col(old) != F.col(new) for old, new in zip(before_cols, after_cols)]
        ),
        True,
    )
    return monthly_totals.filter(has_changed).select(
        "partner_id",
        "month",
        *[name for pair in zip(before_cols, after_cols) for name in pair],
    )


def revenue_reconciliation(tables: Warehouse) -> DataFrame:
    """Reconcile booked and reported revenue per day: booked - orphaned - no_traffic + repeated = reported."""
    booked = tables.conversions.groupBy(*CAMPAIGN_DAY).agg(*sum_columns("revenue"))
    traffic_counts = tables.traffic.groupBy(*CAMPAIGN_DAY).agg(
        F.count("*").alias("copies")
    )
    known_campaigns = join_campaigns_to_partners(
        tables.campaigns, tables.partners
    ).select("campaign_id", "partner_id")
    campaign_days = booked.join(traffic_counts, [*CAMPAIGN_DAY], "left").join(
        known_campaigns, "campaign_id", "left"
    )
    revenue = F.col("revenue")
    fanout = F.col("copies")
    has_partner = all_not_null("partner_id")
    return campaign_days.groupBy("date").agg(
        total(revenue).alias("booked"),
        total(F.when(~has_partner, revenue)).alias("orphaned"),
        total(F.when(has_partner & fanout.isNull(), revenue)).alias("no_traffic"),
        total(F.when(has_partner, revenue * (fanout - 1))).alias("repeated"),
        total(F.when(has_partner, revenue * fanout)).alias("reported"),
    )


def compute_new_customer_mix(tables: Warehouse) -> DataFrame:
    """Compute revenue by customer type and commission per new-customer order, for each partner tier and month."""
    is_new = F.col("new_customer_flag")
    revenue = F.col("revenue")
    segment_measures = {
        "new_revenue": F.when(is_new, revenue),
        "returning_revenue": F.when(~is_new, revenue),
        "unknown_revenue": F.when(is_new.isNull(), revenue),
        "new_orders": F.when(is_new, F.col("orders")),
        "new_commission": F.when(is_new, F.col("commission_paid")),
    }
    segmented = tables.conversions.withColumns(
        {**segment_measures, "month": truncate_to_month("date")}
    )
    tiers = join_campaigns_to_partners(tables.campaigns, tables.partners).select(
        "campaign_id", "tier"
    )
    campaign_totals = aggregate_by_campaign(
        segmented, [*segment_measures, "revenue"], ["month"]
    ).join(tiers, "campaign_id")
    return (
        campaign_totals.groupBy("tier", "month")
        .agg(*sum_columns(*segment_measures, "revenue"))
        .withColumn("new_share", ratio_or_null("new_revenue", "revenue"))
        .withColumn("cost_per_new_order", ratio_or_null("new_commission", "new_orders"))
        .drop("revenue", "new_commission")
    )


def compute_revenue_concentration(
    conversions: DataFrame, campaigns: DataFrame, core_share: float = CORE_SHARE
) -> DataFrame:
    """Rank partners with positive revenue and compute their cumulative revenue shares.

    ``is_core`` flags the top partners needed to reach ``core_share``.
    """
    revenue = F.col("revenue")
    cumulative = F.col("cumulative")
    total_revenue = F.col("whole")
    partner_revenue = (
        aggregate_by_partner(conversions, campaigns, ["revenue"])
        .filter(revenue > 0)
        .withColumn("one", F.lit(1))
    )
    ranked = running_totals(
        partner_revenue,
        [F.desc("revenue"), "partner_id"],
        rank="one",
        cumulative="revenue",
    )
    return ranked.withColumn("whole", ranked.agg(F.sum(revenue)).scalar()).select(
        "partner_id",
        "rank",
        "revenue",
        quotient(revenue, total_revenue).alias("share"),
        quotient(cumulative, total_revenue).alias("cumulative_share"),
        (
            total_revenue * decimal_literal(core_share) - (cumulative - revenue) > 0
        ).alias("is_core"),
    )


def reallocate_budget(tables: Warehouse, max_growth: int = MAX_GROWTH) -> DataFrame:
    """Reallocate each vertical's commission spend in proportion to net revenue, capping each partner's growth.

    Uses water-filling: a partner gets the smaller of its cap and ``level`` times its net revenue. Partners reach their
    caps in descending ROI order. Assuming exactly the first k are capped gives a candidate level for each k, and the
    true level is the largest candidate, so one sorted pass replaces an iterative search.
    """
    spend, gain = F.col("spend"), F.col("gain")
    partner_totals = aggregate_by_partner(
        tables.conversions, tables.campaigns, ["revenue", "commission_paid"]
    )
    partners = (
        partner_totals.filter(F.col("commission_paid") > 0)
        .join(tables.partners.filter(all_not_null("vertical")), "partner_id")
        .select(
            "partner_id",
            "vertical",
            F.col("commission_paid").alias("spend"),
            quotient(net_revenue(), "commission_paid").alias("roi"),
            F.greatest(net_revenue(), F.lit(0)).alias("gain"),
        )
    )
    sort_keys = ["vertical", F.desc("roi"), "partner_id"]
    ranked = materialize(
        running_totals(partners, sort_keys, spend_so_far="spend", gain_so_far="gain")
    )
    preceding_spend = F.col("spend_so_far") - spend
    preceding_gain = F.col("gain_so_far") - gain
    vertical_totals = ranked.groupBy("vertical").agg(
        F.sum(spend).alias("budget"),
        F.min(preceding_spend).alias("spend_start"),
        F.max("gain_so_far").alias("gain_end"),
    )
    remaining_budget = F.col("budget") - max_growth * (
        preceding_spend - F.col("spend_start")
    )
    level = F.max(ratio_or_null(remaining_budget, F.col("gain_end") - preceding_gain))
    levels = (
        lookup_join(ranked, vertical_totals, ["vertical"])
        .groupBy("vertical")
        .agg(level.alias("level"))
    )
    allocation = F.when(
        gain > 0, F.least(max_growth * spend.cast("double"), F.col("level") * gain)
    ).otherwise(0.0)
    return lookup_join(ranked, levels, ["vertical"]).select(
        "partner_id", "vertical", "spend", "roi", allocation.alias("allocation")
    )
