"""Build the datasets for the performance dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.functions.ratios import ratio_or_infinity
from clickledger.operators import insights, kpis, report
from clickledger.operators.fact import MEASURES, Attribution, build_aggregated_fact
from clickledger.operators.quality import (
    ROW_LEVEL_CHECKS,
    build_fact_with_violations,
    report_violations,
)
from clickledger.schemas import Warehouse
from clickledger.workspace import stage

# Grouping keys for each panel.
PANELS = {
    "total": (),
    "day": ("date",),
    "partner": kpis.PARTNER_GRAIN,
    "campaign": kpis.CAMPAIGN_GRAIN,
    "variant": ("landing_page_variant",),
}


def build_dashboard_datasets(
    tables: Warehouse, attribution: Attribution = "repeat"
) -> dict[str, DataFrame]:
    """Return all datasets by name, from one join and aggregation. Quality checks always use ``repeat`` attribution."""
    amount_grouping = {"amount": ("row_revenue",)}
    if attribution == "repeat":
        aggregates = _aggregate_grouping_sets(
            build_fact_with_violations(tables),
            PANELS | amount_grouping,
            ["fact_rows", *ROW_LEVEL_CHECKS, *MEASURES],
        )
        violations = report_violations(aggregates["amount"])
    else:
        aggregates = _aggregate_grouping_sets(
            build_aggregated_fact(tables, attribution), PANELS, MEASURES
        )
        violations = report_violations(build_fact_with_violations(tables))
    partner_kpis = kpis.with_kpis(
        _select_non_null_groups(aggregates, "partner"), ratio_or_infinity
    )
    return {
        "summary": report.build_executive_summary(aggregates["total"]),
        "daily_trend": kpis.daily_trend(aggregates["day"], long=True),
        "top_partners": insights.top_by_revenue(partner_kpis),
        "efficiency_matrix": insights.efficiency_matrix(partner_kpis),
        "partner_drilldown": report.partner_drilldown(partner_kpis),
        "variants": kpis.compute_variant_performance(aggregates["variant"]),
        "campaigns": kpis.compute_campaign_performance(aggregates["campaign"]),
        "quality_findings": violations,
        "underperformers": insights.underperformers(partner_kpis),
        "high_potential": insights.high_potential(partner_kpis),
        "roi_segment_counts": insights.roi_segment_counts(partner_kpis),
        "panels": _union_panels(aggregates, partner_kpis),
    }


def _aggregate_grouping_sets(
    fact: DataFrame, groupings: Mapping[str, Sequence[str]], measures: Sequence[str]
) -> dict[str, DataFrame]:
    """Sum the measures for all grouping sets in one staged aggregation and return a DataFrame per set."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    grouped = fact.groupingSets(
        [list(grouping) for grouping in groupings.values()], *keys
    )
    aggregated = stage(
        grouped.agg(F.grouping_id().alias("grouping"), *sum_columns(*measures)),
        "dashboard-sums",
    )

    def get_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    return {
        name: aggregated.filter(F.col("grouping") == get_grouping_id(grouping))
        for name, grouping in groupings.items()
    }


def _select_non_null_groups(
    aggregates: Mapping[str, DataFrame], panel: str
) -> DataFrame:
    return (
        aggregates[panel]
        .filter(all_not_null(*PANELS[panel]))
        .select(*PANELS[panel], *MEASURES)
    )


def _union_panels(
    aggregates: Mapping[str, DataFrame], partner_kpis: DataFrame
) -> DataFrame:
    """Union the measures and ROI of all panels into one long-format table, for tools that need a single data source."""
    ranks = insights.top_by_revenue(partner_kpis).select(
        *kpis.PARTNER_GRAIN, F.col("rank").alias("top_rank")
    )
    panel_dfs = {
        "total": kpis.compute_overall_kpis(aggregates["total"]),
        "partner": partner_kpis.join(F.broadcast(ranks), [*kpis.PARTNER_GRAIN], "left"),
    }
    for panel in ("day", "campaign", "variant"):
        panel_dfs[panel] = kpis.with_kpis(
            _select_non_null_groups(aggregates, panel), ratio_or_infinity, ["roi"]
        )
    return reduce(
        DataFrame.unionByName,
        [
            _to_panel_rows(panel_dfs[panel], panel, *keys)
            for panel, keys in PANELS.items()
        ],
    )


def _to_panel_rows(
    df: DataFrame,
    panel: str,
    name_col: str | None = None,
    detail_col: str | None = None,
) -> DataFrame:
    top_rank = (
        F.col("top_rank") if "top_rank" in df.columns else F.lit(None).cast("int")
    )
    return df.select(
        F.lit(panel).alias("panel"),
        (F.col(name_col).cast("string") if name_col else F.lit("")).alias("name"),
        (F.col(detail_col) if detail_col else F.lit("")).alias("detail"),
        *MEASURES,
        "roi",
        top_rank.alias("top_rank"),
    )
