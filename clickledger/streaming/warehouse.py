"""Streaming jobs for traffic, conversions and the merchant's change feed. All tolerate out-of-order data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.jobs.merging import prepare_conversion_merge
from clickledger.operators.fact import (
    CAMPAIGN_DAY,
    SALES_MEASURES,
    build_performance_fact,
)
from clickledger.operators.lookups import lookup_join
from clickledger.operators.quality import (
    has_clicks_over_impressions,
    has_negative_amounts,
)
from clickledger.operators.rollups import aggregate_by_campaign
from clickledger.schemas import OPTIONAL_COLUMNS, SCHEMAS, Warehouse
from clickledger.sources.layouts import (
    BY_DAY,
    UNDATED_PARTITION,
    BucketPartitioning,
    Periods,
)
from clickledger.sources.store import Append, Replace, TableStore, Write
from clickledger.streaming.sinks import (
    merge_changed_partitions,
    write_stream_to_parquet,
    write_stream_to_store,
)
from clickledger.workspace import broadcast_if_small, materialize

ALERT_PERCENTS = (80, 100)
CAMPAIGN_BUCKETS = BucketPartitioning("campaign_id", span=4096)

_TOTALS = ("conversion_rows", *SALES_MEASURES)


def apply_change_feed(
    updates: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Merge each batch of changes into the ``conversions`` table at ``root`` and keep ``campaign_totals`` in sync.

    Totals are updated incrementally from the rows each batch removes and adds. They are fully recomputed only on the
    first run and after another job has modified ``conversions``.
    """

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        amounts = [
            (F.col(name) if sign > 0 else -F.col(name)).alias(name)
            for name in SALES_MEASURES
        ]
        return df.select("campaign_id", F.lit(sign).alias("conversion_rows"), *amounts)

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        totals = (
            existing.unionByName(deltas)
            .groupBy("campaign_id")
            .agg(*sum_columns(*_TOTALS))
        )
        return totals.filter(F.col("conversion_rows") > 0)

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        merge = prepare_conversion_merge(store, batch_df)
        deltas = to_deltas(merge.rows_before, -1).unionByName(
            to_deltas(merge.rows_after, 1)
        )
        if "campaign_totals" in store and store.version(
            "campaign_totals"
        ) >= store.version("conversions"):
            totals_write = merge_changed_partitions(
                store, "campaign_totals", deltas, CAMPAIGN_BUCKETS, apply_deltas
            )
        else:
            totals_write = Replace(
                "campaign_totals",
                apply_deltas(to_deltas(store.read("conversions"), 1), deltas),
                CAMPAIGN_BUCKETS,
            )
        return [*merge.writes, totals_write]

    return [write_stream_to_store(updates, root, "change_feed", build_writes, interval)]


def raise_quality_alerts(
    streams: Warehouse, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append the output of :func:`build_quality_alerts` to the ``quality_alerts`` Parquet directory.

    A row's alerts are emitted in the batch in which it arrives.
    """
    return [
        write_stream_to_parquet(
            build_quality_alerts(streams), root, "quality_alerts", interval
        )
    ]


def build_quality_alerts(tables: Warehouse) -> DataFrame:
    """Return one alert per failed check for each traffic or conversions row. Both tables may be streams."""
    known_campaigns = tables.campaigns.select(
        "campaign_id", F.lit(True).alias("is_known")
    )

    def build_table_alerts(
        df: DataFrame, table: str, check_name: str, is_invalid: Column
    ) -> DataFrame:
        id_column, *required_columns = [
            name
            for name in SCHEMAS[table].names
            if name not in OPTIONAL_COLUMNS.get(table, ())
        ]
        checks = [
            (check_name, "CRITICAL", is_invalid),
            (
                "unknown_campaign",
                "CRITICAL",
                all_not_null("campaign_id") & F.isnull("is_known"),
            ),
            ("missing_values", "WARNING", ~all_not_null(*required_columns)),
        ]
        failures = [
            F.when(
                has_failed,
                F.struct(
                    F.lit(name).alias("check_name"), F.lit(severity).alias("severity")
                ),
            )
            for name, severity, has_failed in checks
        ]
        return (
            df.join(known_campaigns, "campaign_id", "left")
            .withColumn("alert", F.explode(F.array(*failures)))
            .filter(all_not_null("alert"))
            .select(
                F.lit(table).alias("table_name"),
                F.col(id_column).alias("row_id"),
                "alert.*",
                *CAMPAIGN_DAY,
            )
        )

    traffic_alerts = build_table_alerts(
        tables.traffic,
        "traffic",
        "clicks_over_impressions",
        has_clicks_over_impressions(),
    )
    return traffic_alerts.unionByName(
        build_table_alerts(
            tables.conversions,
            "conversions",
            "negative_amounts",
            has_negative_amounts(),
        )
    )


def maintain_fact(
    streams: Warehouse, root: str, interval: str | None = None, layout: Periods = BY_DAY
) -> list[StreamingQuery]:
    """Maintain the fact table (see :func:`read_fact`) from traffic and conversion streams and static dimensions.

    A matching row may arrive arbitrarily late, so both sides are stored in tables rather than in stream-stream join
    state. ``matched_fact`` is append-only. Unmatched traffic stays in ``unmatched_fact`` until a match arrives.
    """

    def build_fact(traffic: DataFrame, conversions: DataFrame) -> DataFrame:
        return build_performance_fact(
            streams._replace(traffic=traffic, conversions=conversions), with_ids=True
        )

    def filter_to_campaign_days(
        existing: DataFrame, campaign_days: DataFrame
    ) -> DataFrame:
        # The joins scan each side twice, so restrict the stored rows to this batch's campaign-days first.
        return materialize(
            lookup_join(existing, campaign_days, CAMPAIGN_DAY, "left_semi")
        )

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        # A micro-batch gets no predicate pushdown or column pruning, so each use rescans both streams' files in full.
        traffic = materialize(
            batch_df.filter(all_not_null("traffic_id")).select(
                *SCHEMAS["traffic"].names
            )
        )
        sales = materialize(
            batch_df.filter(all_not_null("conversion_id")).select(
                *SCHEMAS["conversions"].names
            )
        )
        is_matched = all_not_null("conversion_id")
        partitions = None
        if "unmatched_fact" in store:
            has_history = _in_existing_partition(store)
            campaign_days = broadcast_if_small(
                _flag_campaign_days(
                    traffic.filter(has_history), sales.filter(has_history)
                )
            )
            partitions = store.parts_touched("unmatched_fact", campaign_days)
            traffic_days = campaign_days.filter("busy")
            sales_days = campaign_days.filter("sold")
            existing_sales = filter_to_campaign_days(
                store.read("conversions", partitions), traffic_days
            )
            existing_traffic = filter_to_campaign_days(
                store.read("traffic", partitions), sales_days
            )
            fact_df = (
                build_fact(traffic, existing_sales.unionByName(sales))
                .unionByName(
                    build_fact(existing_traffic, sales.filter(has_history)).filter(
                        is_matched
                    )
                )
                .unionByName(
                    lookup_join(
                        store.read("unmatched_fact", partitions),
                        sales_days,
                        CAMPAIGN_DAY,
                        "left_anti",
                    )
                )
            )
        else:
            fact_df = build_fact(traffic, sales)
        fact_df = materialize(fact_df)
        return [
            Append("traffic", traffic, layout),
            Append("conversions", sales, layout),
            Append("matched_fact", fact_df.filter(is_matched), layout),
            Replace("unmatched_fact", fact_df.filter(~is_matched), layout, partitions),
        ]

    combined_stream = streams.traffic.unionByName(
        streams.conversions, allowMissingColumns=True
    )
    return [
        write_stream_to_store(combined_stream, root, "fact", build_writes, interval)
    ]


def read_fact(store: TableStore) -> DataFrame:
    """Return the fact table as of the last committed batch, including the source row ids."""
    return store.read("matched_fact").unionByName(store.read("unmatched_fact"))


def maintain_budget_alerts(
    conversions: DataFrame, plans: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``budget_alerts``. Late data can shift or retract an alert, so affected campaigns are recomputed."""
    budgets = plans.filter(F.col("budget") > 0).select("campaign_id", "budget")

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        daily_commission = aggregate_by_campaign(
            batch_df, ["commission_paid"], ["date"]
        )
        spend = materialize(daily_commission.join(budgets, "campaign_id", "left_semi"))
        alerts = budget_alerts(spend, budgets)
        partitions = None
        if "budget_alerts" in store:
            affected_campaigns = broadcast_if_small(
                spend.select("campaign_id").distinct()
            )
            partitions = store.parts_touched("budget_alerts", affected_campaigns)
            spend_history = (
                store.read("daily_spend", partitions)
                .join(affected_campaigns, "campaign_id", "left_semi")
                .unionByName(spend)
            )
            unchanged_alerts = store.read("budget_alerts", partitions).join(
                affected_campaigns, "campaign_id", "left_anti"
            )
            alerts = unchanged_alerts.unionByName(budget_alerts(spend_history, budgets))
        return [
            Append("daily_spend", spend, CAMPAIGN_BUCKETS),
            Replace("budget_alerts", alerts, CAMPAIGN_BUCKETS, partitions),
        ]

    return [
        write_stream_to_store(
            conversions.select(*CAMPAIGN_DAY, "commission_paid"),
            root,
            "budget_alerts",
            build_writes,
            interval,
        )
    ]


def budget_alerts(
    conversions: DataFrame, budgets: DataFrame, percents: Sequence[int] = ALERT_PERCENTS
) -> DataFrame:
    """Return the first date on which each campaign's cumulative commission reached each percentage of its budget."""
    cumulative_spend = F.sum("commission_paid").over(
        Window.partitionBy("campaign_id").orderBy("date")
    )
    return (
        aggregate_by_campaign(conversions, ["commission_paid"], ["date"])
        .withColumn("spent", cumulative_spend)
        .join(budgets, "campaign_id")
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(F.col("spent") * 100 >= F.col("budget") * F.col("percent"))
        .groupBy("campaign_id", "percent")
        .agg(
            F.min("date").alias("date"),
            F.min_by("spent", "date").alias("spent"),
            F.max("budget").alias("budget"),
        )
    )


def _in_existing_partition(store: TableStore) -> Column:
    """Check whether a row's date partition already exists. If not, it cannot match a row from an earlier batch."""
    tables = ("traffic", "conversions", "unmatched_fact")
    partitions = {
        partition
        for table in tables
        for partition in store.parts_between(table, None, None)
    }
    return F.coalesce(
        store.layout("unmatched_fact").part().cast("string"), F.lit(UNDATED_PARTITION)
    ).isin(sorted(partitions))


def _flag_campaign_days(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each campaign-day in either table, flagged ``busy`` if it has traffic and ``sold`` if it has sales."""
    flags = F.bool_or(all_not_null("traffic_id")).alias("busy"), F.bool_or(
        all_not_null("conversion_id")
    ).alias("sold")
    return (
        traffic.unionByName(sales, allowMissingColumns=True)
        .groupBy(*CAMPAIGN_DAY)
        .agg(*flags)
    )
