"""Build the fact table used by all reports: traffic joined to its sales, campaign and partner.

Traffic is split by device and channel but conversions are not, so there are two ways to attribute sales:

* ``"repeat"`` joins every traffic row to every conversions row of its campaign-day. **This fan-out inflates sums**: a
  day with three traffic rows counts its revenue three times. It is the default because the reports are defined on it.
* ``"once"`` attributes a campaign-day's sales to its first traffic row. Sums are correct, except by device or channel.

Reports only need sums, so they use :func:`build_aggregated_fact`, which avoids the many-to-many join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    all_not_null,
    sum_columns,
    fill_nulls_with_zero,
)
from clickledger.operators.lookups import (
    join_campaigns_to_partners,
    lookup_join,
    salted_join,
)
from clickledger.operators.ordering import first_per_group
from clickledger.schemas import Warehouse

Attribution = Literal["repeat", "once"]

CAMPAIGN_DAY = ("campaign_id", "date")
ROW_IDS = ("traffic_id", "conversion_id")
TRAFFIC_MEASURES = ("impressions", "clicks")
SALES_MEASURES = ("orders", "revenue", "commission_paid")
MEASURES = (*TRAFFIC_MEASURES, *SALES_MEASURES)

TRAFFIC_COLUMNS = (
    "date",
    "campaign_id",
    "device_type",
    "channel",
    "clicks",
    "impressions",
)
LABEL_COLUMNS = ("partner_name", "vertical", "campaign_name", "landing_page_variant")
FACT_COLUMNS = (*TRAFFIC_COLUMNS, *SALES_MEASURES, *LABEL_COLUMNS)


def join_conversions(
    traffic: DataFrame, conversions: DataFrame, attribution: Attribution = "repeat"
) -> DataFrame:
    """Add orders, revenue and commission to traffic rows, defaulting to 0."""
    if _is_repeat_attribution(attribution):
        sales = conversions.select("conversion_id", *CAMPAIGN_DAY, *SALES_MEASURES)
        return salted_join(traffic, sales, CAMPAIGN_DAY, ROW_IDS, "left").withColumns(
            fill_nulls_with_zero(*SALES_MEASURES)
        )

    first_rows = first_per_group(
        traffic, CAMPAIGN_DAY, ["device_type", "channel", "traffic_id"]
    )
    first_row_ids = first_rows.select(
        *CAMPAIGN_DAY, F.col("traffic_id").alias("carrier_id")
    )
    sales = first_row_ids.join(aggregate_daily_sales(conversions), [*CAMPAIGN_DAY])
    is_first_row = F.col("traffic_id") == F.col("carrier_id")
    attributed_sales = {
        name: F.when(is_first_row, F.col(name)).otherwise(0) for name in SALES_MEASURES
    }
    return (
        lookup_join(traffic, sales, CAMPAIGN_DAY, "left")
        .withColumns(attributed_sales)
        .drop("carrier_id")
    )


def build_performance_fact(
    tables: Warehouse, attribution: Attribution = "repeat", with_ids: bool = False
) -> DataFrame:
    """Build the row-level fact table, dropping traffic of unknown campaigns or partners and sales without traffic.

    The join first counts the rows of each campaign-day, so apply :func:`filter_warehouse` beforehand.
    """
    fact = _join_labels(
        join_conversions(tables.traffic, tables.conversions, attribution), tables
    )
    id_cols = [name for name in ROW_IDS if with_ids and name in fact.columns]
    return fact.select(*id_cols, *FACT_COLUMNS)


def build_aggregated_fact(
    tables: Warehouse,
    attribution: Attribution = "repeat",
    traffic_sums: Mapping[str, Column] | None = None,
    sales_sums: Mapping[str, Column] | None = None,
    sales_keys: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table at campaign-day grain, with the underlying row count in ``fact_rows``.

    Rollups give the same results as on :func:`build_performance_fact`. Both tables are aggregated before the join and,
    under ``repeat`` attribution, each side's sums are multiplied by the other side's row count. A campaign-day with a
    million rows on both sides therefore processes two million rows instead of a trillion joined rows.

    ``traffic_sums`` and ``sales_sums`` are additional named expressions on each table to sum over the fact rows.
    ``sales_keys`` are additional grouping columns from conversions.
    """
    traffic_sums = {name: F.col(name) for name in TRAFFIC_MEASURES} | dict(
        traffic_sums or {}
    )
    sales_sums = {name: F.col(name) for name in SALES_MEASURES} | dict(sales_sums or {})
    traffic = _count_and_sum(tables.traffic, CAMPAIGN_DAY, "traffic_rows", traffic_sums)
    sales = _count_and_sum(
        tables.conversions, [*CAMPAIGN_DAY, *sales_keys], "sales_rows", sales_sums
    )
    traffic_fanout, sales_fanout = F.lit(1), F.lit(1)
    if _is_repeat_attribution(attribution):
        traffic_fanout, sales_fanout = F.coalesce("sales_rows", F.lit(1)), F.col(
            "traffic_rows"
        )
    campaign_days = traffic.join(sales, [*CAMPAIGN_DAY], "left").select(
        *CAMPAIGN_DAY,
        *sales_keys,
        (F.col("traffic_rows") * traffic_fanout).alias("fact_rows"),
        *[
            F.coalesce(F.col(name) * traffic_fanout, F.lit(0)).alias(name)
            for name in traffic_sums
        ],
        *[
            F.coalesce(F.col(name) * sales_fanout, F.lit(0)).alias(name)
            for name in sales_sums
        ],
    )
    return _join_labels(campaign_days, tables)


def aggregate_booked_daily(tables: Warehouse) -> DataFrame:
    """Sum the measures per campaign-day for known partners, counting each stored row once, even if its date is null.

    ``revenue_without_traffic`` is the revenue excluded from the fact table because it has no matching traffic row.
    """
    traffic = tables.traffic.select(
        *CAMPAIGN_DAY, *TRAFFIC_MEASURES, all_not_null("date").alias("can_pair")
    )
    combined = traffic.unionByName(
        tables.conversions.select(*CAMPAIGN_DAY, *SALES_MEASURES),
        allowMissingColumns=True,
    )
    unmatched_revenue = F.when(F.count_if("can_pair") == 0, F.sum("revenue")).alias(
        "revenue_without_traffic"
    )
    return _join_labels(
        combined.groupBy(*CAMPAIGN_DAY).agg(*sum_columns(*MEASURES), unmatched_revenue),
        tables,
    )


def get_reported_sales(tables: Warehouse) -> DataFrame:
    """Return each conversions row included in the fact table once, with its join fan-out in ``fact_rows``."""
    traffic_counts = tables.traffic.groupBy(*CAMPAIGN_DAY).agg(
        F.count("*").alias("fact_rows")
    )
    return lookup_join(
        tables.conversions, _join_labels(traffic_counts, tables), CAMPAIGN_DAY
    )


def aggregate_daily_sales(conversions: DataFrame) -> DataFrame:
    """Sum orders, revenue and commission per campaign-day, counting each stored row once."""
    return (
        conversions.filter(all_not_null(*CAMPAIGN_DAY))
        .groupBy(*CAMPAIGN_DAY)
        .agg(*sum_columns(*SALES_MEASURES))
    )


def filter_dates(
    fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Filter to an inclusive date range. Rows with a null date are kept only if neither bound is set."""
    if start is not None:
        fact = fact.filter(F.col("date") >= start)
    if end is not None:
        fact = fact.filter(F.col("date") <= end)
    return fact


def filter_verticals(
    fact: DataFrame, verticals: Sequence[str | None] | None = None
) -> DataFrame:
    """Filter to the listed verticals. ``None`` in the list matches null, and an empty list matches no rows."""
    if verticals is None:
        return fact
    is_listed = F.col("vertical").isin([name for name in verticals if name is not None])
    return fact.filter(
        is_listed | F.isnull("vertical") if None in verticals else is_listed
    )


def filter_warehouse(
    tables: Warehouse,
    start: dt.date | None = None,
    end: dt.date | None = None,
    verticals: Sequence[str | None] | None = None,
) -> Warehouse:
    """Push date and vertical filters down to the source tables. This is equivalent to filtering the fact table."""
    return tables._replace(
        partners=filter_verticals(tables.partners, verticals),
        traffic=filter_dates(tables.traffic, start, end),
        conversions=filter_dates(tables.conversions, start, end),
    )


def get_date_bounds(fact: DataFrame) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if there is no data."""
    return fact.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def get_distinct_verticals(fact: DataFrame) -> DataFrame:
    """Return the distinct verticals, including null."""
    return fact.select("vertical").distinct()


def filter_options(tables: Warehouse) -> DataFrame:
    """Return the dashboard filter options: each vertical in the fact table, with the overall date range."""
    date_range = F.array(F.min("date"), F.max("date")).alias("ends")
    campaigns = _join_labels(
        tables.traffic.groupBy("campaign_id").agg(date_range), tables
    )
    # Both branches reuse the same shuffle, so traffic is scanned once.
    dates = campaigns.select("vertical", F.explode("ends").alias("date")).distinct()
    bounds = get_date_bounds(dates).select(F.struct("first_date", "last_date")).scalar()
    return (
        get_distinct_verticals(dates)
        .withColumn("bounds", bounds)
        .select("vertical", "bounds.*")
    )


def _is_repeat_attribution(attribution: Attribution) -> bool:
    if attribution not in get_args(Attribution):
        raise ValueError(
            f"attribution must be one of {get_args(Attribution)}, not {attribution!r}"
        )
    return attribution == "repeat"


def _count_and_sum(
    df: DataFrame, keys: Sequence[str], count_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    sum_exprs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    return df.groupBy(*keys).agg(F.count("*").alias(count_col), *sum_exprs)


def _join_labels(df: DataFrame, tables: Warehouse) -> DataFrame:
    labels = join_campaigns_to_partners(tables.campaigns, tables.partners).select(
        "campaign_id", *LABEL_COLUMNS
    )
    return df.join(labels, "campaign_id")
