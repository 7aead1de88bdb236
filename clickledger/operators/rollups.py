"""Campaign- and partner-level aggregations that count each source row once.

Rows are always pre-aggregated by campaign before joining a dimension, so a high-volume campaign cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.functions.columns import (
    all_not_null,
    sum_columns,
    fill_nulls_with_zero,
)
from clickledger.functions.wallclock import truncate_to_month
from clickledger.operators.fact import SALES_MEASURES, TRAFFIC_MEASURES
from clickledger.operators.kpis import rollup
from clickledger.operators.lookups import join_campaigns_to_partners
from clickledger.schemas import Warehouse


def aggregate_by_campaign(
    df: DataFrame, measures: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures by campaign and ``group_by``, excluding rows with a null grouping key."""
    return rollup(df, ["campaign_id", *group_by], measures)


def aggregate_by_partner(
    df: DataFrame,
    campaigns: DataFrame,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sum the measures by ``partner_id`` and ``group_by``, excluding campaigns that are unknown or have no partner."""
    campaign_partners = campaigns.filter(all_not_null("partner_id")).select(
        "campaign_id", "partner_id"
    )
    campaign_totals = aggregate_by_campaign(df, measures, group_by).join(
        campaign_partners, "campaign_id"
    )
    return campaign_totals.groupBy("partner_id", *group_by).agg(*sum_columns(*measures))


def aggregate_by_partner_month(
    df: DataFrame, campaigns: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by ``partner_id`` and calendar ``month``."""
    return aggregate_by_partner(
        df.withColumn("month", truncate_to_month("date")),
        campaigns,
        measures,
        ["month"],
    )


def compute_campaign_funnels(tables: Warehouse) -> DataFrame:
    """Sum the traffic and sales measures over all dates for each campaign that has traffic."""
    traffic = aggregate_by_campaign(tables.traffic, TRAFFIC_MEASURES)
    sales = aggregate_by_campaign(tables.conversions, SALES_MEASURES)
    return traffic.join(sales, "campaign_id", "left").withColumns(
        fill_nulls_with_zero(*SALES_MEASURES)
    )


def join_verticals(campaign_metrics: DataFrame, tables: Warehouse) -> DataFrame:
    """Join the campaign and partner dimensions, keeping only campaigns whose partner has a vertical."""
    campaign_lookup = join_campaigns_to_partners(
        tables.campaigns, tables.partners.filter(all_not_null("vertical"))
    )
    return campaign_metrics.join(campaign_lookup, "campaign_id")
