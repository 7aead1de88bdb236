"""Data-quality checks on the fact table.

Functions that take ``fact`` check any row-level DataFrame with the fact columns. Those that take ``tables`` return the
same results for a warehouse without building the row-level fact.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import count_row_nulls, total, sum_columns
from clickledger.functions.statistics import abs_exceeds, weighted_mean_stddev
from clickledger.functions.wallclock import truncate_to_month
from clickledger.operators.fact import (
    CAMPAIGN_DAY,
    FACT_COLUMNS,
    LABEL_COLUMNS,
    ROW_IDS,
    SALES_MEASURES,
    TRAFFIC_COLUMNS,
    build_aggregated_fact,
    get_reported_sales,
)
from clickledger.operators.lookups import salted_join
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize, stage

OUTLIER_Z = 3.0


class QualityCheck(NamedTuple):
    name: str
    severity: str
    message: str


# Checks are listed in report order. Alerts match on the message text.
CHECKS = (
    QualityCheck(
        "clicks_over_impressions",
        "CRITICAL",
        "Found %d rows where Clicks > Impressions.",
    ),
    QualityCheck(
        "negative_amounts",
        "CRITICAL",
        "Found %d rows with negative Revenue or Commission.",
    ),
    QualityCheck("missing_values", "WARNING", "Found %d missing values in dataset."),
    QualityCheck(
        "revenue_outliers", "INFO", "Detected %d revenue outliers (>3 Std Dev)."
    ),
)
ALL_PASSED = QualityCheck("all", "PASSED", "All data quality checks passed.")

ROW_LEVEL_CHECKS = ("clicks_over_impressions", "negative_amounts", "missing_values")


def has_clicks_over_impressions() -> Column:
    return F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False))


def has_negative_amounts() -> Column:
    return F.coalesce(
        (F.col("revenue") < 0) | (F.col("commission_paid") < 0), F.lit(False)
    )


def clicks_over_impressions(fact: DataFrame) -> DataFrame:
    """Return rows with more clicks than impressions. Equal and null values pass the check."""
    return fact.filter(has_clicks_over_impressions())


def negative_amounts(fact: DataFrame) -> DataFrame:
    """Return rows with negative revenue or commission."""
    return fact.filter(has_negative_amounts())


def missing_values(fact: DataFrame) -> DataFrame:
    """Return one row with the count of null or NaN values across all columns."""
    return fact.agg(total(_count_missing_values(fact)).alias("missing_values"))


def revenue_outliers(
    fact: DataFrame, z_threshold: float = OUTLIER_Z, copies: Column | None = None
) -> DataFrame:
    """Add ``z_score`` over the positive-revenue rows and return those whose absolute score exceeds ``z_threshold``.

    Scores use the sample standard deviation, with ``copies`` as each row's frequency weight. A single row or zero
    variance yields no outliers.
    """
    sales = fact.filter(F.col("revenue") > 0)
    if "revenue" in _float_columns(fact):
        sales = sales.filter(~F.isnan("revenue"))
    stats = sales.agg(
        weighted_mean_stddev(F.col("revenue"), F.lit(1) if copies is None else copies)
    ).scalar()
    z_score = F.try_divide(
        F.col("revenue").cast("double") - stats["mean"], stats["deviation"]
    )
    return sales.withColumn("z_score", z_score).filter(
        abs_exceeds(F.col("z_score"), z_threshold)
    )


def find_warehouse_revenue_outliers(
    tables: Warehouse, z_threshold: float = OUTLIER_Z
) -> DataFrame:
    """Return the fact table's revenue outliers. Only the outlier sales are joined to traffic."""
    outlier_columns = (
        "conversion_id",
        "date",
        "campaign_id",
        "partner_name",
        "revenue",
        "z_score",
    )
    outliers = stage(
        revenue_outliers(
            get_reported_sales(tables), z_threshold, F.col("fact_rows")
        ).select(*outlier_columns),
        "outliers",
    )
    traffic = tables.traffic.select("traffic_id", *CAMPAIGN_DAY)
    return salted_join(traffic, outliers, CAMPAIGN_DAY, ROW_IDS, "inner").select(
        "traffic_id", *outlier_columns
    )


def quality_report(fact: DataFrame) -> DataFrame:
    """Return one row per check with violations, or a single PASSED row."""
    counts = fact.agg(
        F.count_if(has_clicks_over_impressions()).alias("clicks_over_impressions"),
        F.count_if(has_negative_amounts()).alias("negative_amounts"),
        total(_count_missing_values(fact)).alias("missing_values"),
    )
    return _counts_to_findings(
        counts.withColumn(
            "revenue_outliers", revenue_outliers(fact).agg(F.count("*")).scalar()
        )
    )


def build_fact_with_violations(tables: Warehouse) -> DataFrame:
    """Build the aggregated fact with violation counts, so that the checks and KPIs can share a single pass.

    The result has an additive count for each of ``ROW_LEVEL_CHECKS``, and uses ``row_revenue`` as an extra grouping
    key for outlier detection.
    """
    aggregated = build_aggregated_fact(
        tables._replace(
            conversions=tables.conversions.withColumn("row_revenue", F.col("revenue"))
        ),
        traffic_sums={
            "clicks_over_impressions": has_clicks_over_impressions().cast("long"),
            "missing_values": count_row_nulls(*TRAFFIC_COLUMNS),
        },
        sales_sums={"negative_amounts": has_negative_amounts().cast("long")},
        sales_keys=["row_revenue"],
    )
    return aggregated.withColumn(
        "missing_values",
        F.col("missing_values") + F.col("fact_rows") * count_row_nulls(*LABEL_COLUMNS),
    )


def report_violations(violations: DataFrame) -> DataFrame:
    """Build the quality report from :func:`build_fact_with_violations` or a rollup of it that keeps ``row_revenue``."""
    by_amount = violations.groupBy(F.col("row_revenue").alias("revenue")).agg(
        *sum_columns("fact_rows", *ROW_LEVEL_CHECKS)
    )
    by_amount = materialize(by_amount)
    outlier_count = revenue_outliers(by_amount, copies=F.col("fact_rows")).agg(
        total("fact_rows")
    )
    return _counts_to_findings(
        by_amount.agg(*sum_columns(*ROW_LEVEL_CHECKS)).withColumn(
            "revenue_outliers", outlier_count.scalar()
        )
    )


def build_warehouse_quality_report(tables: Warehouse) -> DataFrame:
    """Build the quality report for a warehouse's fact table."""
    return report_violations(build_fact_with_violations(tables))


def flag_critical_rows(fact: DataFrame) -> DataFrame:
    """Add a flag for each of the two critical checks, and the ``verdict``: ``clean`` or ``quarantined``."""
    flags = {
        "clicks_over_impressions": has_clicks_over_impressions(),
        "negative_amounts": has_negative_amounts(),
    }
    verdict = F.when(
        has_clicks_over_impressions() | has_negative_amounts(), "quarantined"
    ).otherwise("clean")
    return fact.withColumns(flags | {"verdict": verdict})


def profile_missing_values(tables: Warehouse) -> DataFrame:
    """Compute the null count and null rate of each fact column per month."""
    aggregated = build_aggregated_fact(
        tables,
        traffic_sums={
            f"null_{name}": count_row_nulls(name) for name in TRAFFIC_COLUMNS
        },
    )
    null_counts: Mapping[str, Column] = {
        **{name: F.sum(f"null_{name}") for name in TRAFFIC_COLUMNS},
        **{name: F.lit(0).cast("long") for name in SALES_MEASURES},
        **{
            name: F.sum(count_row_nulls(name) * F.col("fact_rows"))
            for name in LABEL_COLUMNS
        },
    }
    monthly_counts = aggregated.groupBy(truncate_to_month("date").alias("month")).agg(
        F.sum("fact_rows").alias("row_count"),
        *[count.alias(name) for name, count in null_counts.items()],
    )
    profile = monthly_counts.unpivot(
        ["month", "row_count"], [*FACT_COLUMNS], "column_name", "null_count"
    )
    return profile.withColumn("null_share", F.col("null_count") / F.col("row_count"))


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, type_name in df.dtypes if type_name in ("float", "double")]


def _count_missing_values(df: DataFrame) -> Column:
    return sum(
        (F.isnan(name).cast("long") for name in _float_columns(df)),
        count_row_nulls(*df.columns),
    )


def _counts_to_findings(counts: DataFrame) -> DataFrame:
    """Convert a single row of per-check counts into one row per finding."""

    def build_finding(seq: int, check: QualityCheck, count: Column) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(check.severity).alias("severity"),
            F.lit(check.name).alias("check_name"),
            count.cast("long").alias("n"),
            F.format_string(check.message, count).alias("message"),
        )

    results = F.array(
        *[
            build_finding(seq, check, F.col(check.name))
            for seq, check in enumerate(CHECKS, start=1)
        ]
    )
    findings = counts.select(
        F.filter(results, lambda result: result["n"] > 0).alias("found")
    )
    passed = F.array(build_finding(0, ALL_PASSED, F.lit(0)))
    return findings.select(
        F.inline(F.when(F.array_size("found") > 0, F.col("found")).otherwise(passed))
    )
