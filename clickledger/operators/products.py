"""Product-level click and revenue analytics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.functions.ratios import quotient
from clickledger.operators.clicks import current_clicks
from clickledger.operators.enrichment import attribute_revenue
from clickledger.operators.ordering import top_k_per_group

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Sketch counters per product that could reach min_share. This keeps the count error under a tenth of that share.
_COUNTERS_PER_PRODUCT = 32
_MERGE_GROUPS = 64


def get_top_products_per_source(click_log: DataFrame, k: int = 3) -> DataFrame:
    """Return each source's top ``k`` products by revenue, with their earnings per click."""
    clicks = current_clicks(
        click_log, "utm_source", "product_asin", "product_price", "is_converted"
    )
    products = (
        attribute_revenue(clicks.filter(all_not_null("utm_source", "product_asin")))
        .groupBy("utm_source", "product_asin")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if("is_converted").alias("orders"),
            F.sum("revenue_amt").alias("revenue"),
        )
    )
    top_products = top_k_per_group(
        products.filter(F.col("revenue") > 0),
        ["utm_source"],
        [F.desc("revenue"), "product_asin"],
        k,
    )
    return top_products.select(
        "utm_source",
        "rank",
        "product_asin",
        "clicks",
        "orders",
        "revenue",
        quotient("revenue", "clicks").alias("epc"),
    )


def estimate_order_value_quantiles(
    click_log: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Return the order count and approximate price quantiles per product category. Quantiles are not interpolated."""
    quantiles = F.percentile_approx(
        "product_price", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    category_stats = (
        click_log.filter(F.col("is_converted") & all_not_null("product_price"))
        .groupBy("product_category")
        .agg(F.count("*").alias("orders"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(f"p{pct}")
        for index, pct in enumerate(percentiles)
    ]
    return category_stats.select("product_category", "orders", *quantile_columns)


def find_frequent_products(click_log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products with at least ``min_share`` of clicks and none below half of that, with estimated counts.

    Each task builds a fixed-size frequent-items sketch, so the long tail of products is never shuffled. The
    sketches are merged in two stages, so that no single task receives all of them.
    """
    max_candidates = math.ceil(2 / min_share)
    n_counters = F.lit(math.ceil(_COUNTERS_PER_PRODUCT / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_asin"), n_counters
    )
    partial_sketches = (
        click_log.filter(all_not_null("product_asin"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(sketch.alias("sketch"), F.count("*").alias("clicks"))
    )
    # Spark cannot combine zero sketches, so group by a constant, which yields no rows for an empty log.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("clicks").alias("total_clicks"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    counts = merged.select(
        F.inline(candidates).alias("product_asin", "clicks"), "total_clicks"
    )
    return counts.filter(F.col("clicks") >= 0.75 * min_share * F.col("total_clicks"))
