"""Integrity audits of the stored tables: row counts, key constraints, and overall warehouse health."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    all_not_null,
    string_array_literal,
    total,
    sum_columns,
)
from clickledger.operators.fact import CAMPAIGN_DAY, MEASURES, build_aggregated_fact
from clickledger.operators.insights import top_by_roi
from clickledger.operators.kpis import (
    KPIS,
    PARTNER_GRAIN,
    compute_overall_kpis,
    partner_performance,
)
from clickledger.operators.ordering import top_k
from clickledger.operators.quality import (
    CHECKS,
    ROW_LEVEL_CHECKS,
    build_fact_with_violations,
    report_violations,
)
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize

# Unique constraints as (table, rule name, key columns).
UNIQUE_KEYS = (
    ("partners", "duplicate_id", ("partner_id",)),
    ("campaigns", "duplicate_id", ("campaign_id",)),
    ("traffic", "duplicate_id", ("traffic_id",)),
    ("conversions", "duplicate_id", ("conversion_id",)),
    ("partners", "duplicate_name", ("partner_name",)),
    ("conversions", "duplicate_day", CAMPAIGN_DAY),
)

# Foreign key constraints as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("campaigns", "partner_id", "partners"),
    ("traffic", "campaign_id", "campaigns"),
    ("conversions", "campaign_id", "campaigns"),
)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def build_load_summary(tables: Warehouse) -> DataFrame:
    """Return the row counts of the four warehouse tables and the derived fact table."""
    fact_count = build_aggregated_fact(tables).agg(
        F.lit("fact").alias("table_name"), total("fact_rows").alias("row_count")
    )
    return count_table_rows(tables._asdict()).unionByName(fact_count)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, to reconcile a copy with its source."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def compute_growth_by_date(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return pre- and post-load row counts and post-load measures per table and date. Dimensions get a null date."""
    before_dfs = [
        _select_dated_measures(name, df, ()) for name, df in before._asdict().items()
    ]
    after_dfs = [
        _select_dated_measures(name, df, MEASURES)
        for name, df in after._asdict().items()
    ]
    after_dfs = [df.withColumn("is_after", F.lit(True)) for df in after_dfs]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), before_dfs + after_dfs
    )
    counts = F.count_if(F.isnull("is_after")).alias("rows_before"), F.count(
        "is_after"
    ).alias("rows_after")
    return combined.groupBy("table_name", "date").agg(*counts, *sum_columns(*MEASURES))


def profile_file_columns(clicks: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Profile the string columns of a consolidated click table per source file, flagging those in its header."""
    dtypes = dict(clicks.dtypes)
    column_mappings = (
        file_columns.select("column_name", "table_column").distinct().collect()
    )
    string_columns = {
        name: column for name, column in column_mappings if dtypes[column] == "string"
    }
    value_map = F.map_from_arrays(
        string_array_literal(string_columns),
        F.array(*string_columns.values()).cast("array<string>"),
    )
    unpivoted = clicks.select(
        "file_name", F.explode(value_map).alias("column_name", "value")
    )
    value_counts = unpivoted.groupBy("file_name", "column_name", "value").count()
    profile = value_counts.groupBy("file_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        total(F.when(all_not_null("value"), F.col("count"))).alias("filled_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    joined = profile.join(file_columns, ["file_name", "column_name"], "left")
    return joined.select(
        *profile.columns[:2],
        all_not_null("table_column").alias("in_header"),
        *profile.columns[2:],
    )


def find_key_violations(tables: Warehouse) -> DataFrame:
    """Return the values that violate a unique or foreign key, with their row counts. Null keys are ignored."""
    tables_by_name = tables._asdict()

    def count_by_key(table: str, *columns: str) -> DataFrame:
        return (
            tables_by_name[table]
            .filter(all_not_null(*columns))
            .groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
        )

    def format_violations(
        violations: DataFrame, table: str, rule: str, *columns: str
    ) -> DataFrame:
        value = F.concat_ws(
            "|", *[F.col(name).cast("string") for name in columns]
        ).alias("value")
        return violations.select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            value,
            "row_count",
        )

    duplicates = [
        format_violations(
            count_by_key(table, *columns).filter(F.col("row_count") > 1),
            table,
            rule,
            *columns,
        )
        for table, rule, columns in UNIQUE_KEYS
    ]
    orphans = [
        format_violations(
            count_by_key(table, column).join(
                tables_by_name[parent], column, "left_anti"
            ),
            table,
            "orphan_key",
            column,
        )
        for table, column, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, duplicates + orphans)


def build_health_summary(tables: Warehouse) -> DataFrame:
    """Combine the fact row count, quality findings, overall KPIs and top three partners by ROI into one report."""
    agg_exprs = sum_columns("fact_rows", *MEASURES, *ROW_LEVEL_CHECKS)
    grouped = build_fact_with_violations(tables).groupingSets(
        [PARTNER_GRAIN, ["row_revenue"]], *PARTNER_GRAIN, "row_revenue"
    )
    rollups = materialize(
        grouped.agg((F.grouping("row_revenue") == 0).alias("is_by_amount"), *agg_exprs)
    )
    by_partner = rollups.filter(~F.col("is_by_amount"))
    by_amount = rollups.filter("is_by_amount")
    fact_count = by_partner.agg(total("fact_rows").alias("rows"))
    findings = top_k(report_violations(by_amount), ["seq"], len(CHECKS))
    kpis = compute_overall_kpis(by_partner).select(
        F.posexplode(F.array(*KPIS)).alias("index", "kpi")
    )
    top_partners = top_by_roi(partner_performance(by_partner))
    sections = [
        _build_section(fact_count, "load", F.lit(1), F.lit("rows"), "rows"),
        _build_section(findings, "quality", F.col("rank"), F.col("check_name"), "n"),
        _build_section(
            kpis, "kpi", F.col("index") + 1, F.get(F.lit(list(KPIS)), "index"), "kpi"
        ),
        _build_section(
            top_partners, "top_roi", F.col("rank"), F.col("partner_name"), "roi"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_section(
    df: DataFrame, section: str, position: Column, label: Column, value_column: str
) -> DataFrame:
    revenue = F.col("revenue") if "revenue" in df.columns else F.lit(None)
    return df.select(
        F.lit(section).alias("section"),
        position.alias("position"),
        label.alias("label"),
        F.col(value_column).cast("double").alias("value"),
        revenue.cast("double").alias("revenue"),
    )


def _select_dated_measures(
    table_name: str, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    available_columns = [name for name in ("date", *measures) if name in df.columns]
    return df.select(F.lit(table_name).alias("table_name"), *available_columns)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )
