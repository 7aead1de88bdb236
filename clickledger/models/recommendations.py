"""Product recommendations for each source, based on what sources with the same interests feature.

Each product appears in two popularity rankings (the ``shelf`` column), one for its category and one for the whole shop,
both ordered by the number of sources featuring it. A source's score for a product is its affinity for the ranking times
the product's share of that ranking. Scores decrease with rank, so a source's top ``k`` new products lie within the
first ``k + n`` positions, where ``n`` is the number it already features in that ranking. This gives the exact top ``k``
from a candidate set that is linear in the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import assign_ids, top_k_per_group
from clickledger.workspace import materialize

PAIR_KEY = ("utm_source", "product_asin")
MIN_PRODUCTS = 5
WHOLE_SHOP = "shop"

# Affinity for the shop-wide ranking, equivalent to featuring this many products in a category.
SHOP_INTEREST = 1.0

_POSITIONS_PER_CHUNK = 4_096


def featured_pairs(clicks: DataFrame) -> DataFrame:
    """Return the distinct source-product pairs, with the product's category."""
    return (
        clicks.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(F.max("product_category").alias("category"))
    )


def candidates(
    history: DataFrame, k: int = 10, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Score at least the top ``k`` new products in each ranking used by a source with ``min_products`` or more."""
    pairs = materialize(featured_pairs(history))
    products = pairs.groupBy("product_asin").agg(
        F.max("category").alias("category"), F.count("*").alias("sources")
    )
    ranking_keys = F.array_compact(
        F.array(F.lit(WHOLE_SHOP), F.concat(F.lit("category:"), "category"))
    )
    ranking_entries = products.select(
        F.explode(ranking_keys).alias("shelf"), "product_asin", "sources"
    )
    ranked_products = assign_ids(
        ranking_entries, "place", ["shelf", F.desc("sources"), "product_asin"]
    )
    ranking_stats = ranked_products.groupBy("shelf").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("sources").alias("shelf_sources"),
    )

    eligible_sources = (
        pairs.groupBy("utm_source").count().filter(F.col("count") >= min_products)
    )
    featured_counts = (
        lookup_join(pairs, ranking_entries, ["product_asin"])
        .groupBy("utm_source", "shelf")
        .agg(F.count("*").alias("featured"))
        .join(eligible_sources, "utm_source", "left_semi")
    )
    affinity = F.when(F.col("shelf") == WHOLE_SHOP, SHOP_INTEREST).otherwise(
        F.col("featured")
    )
    ranges = lookup_join(featured_counts, ranking_stats, ["shelf"]).select(
        "utm_source",
        (affinity / F.col("shelf_sources")).alias("weight"),
        "first",
        F.least("last", F.col("first") + F.col("featured") + (k - 1)).alias("last"),
    )
    return (
        lookup_join(_explode_ranges(ranges), ranked_products, ["place"])
        .join(pairs, [*PAIR_KEY], "left_anti")
        .select(*PAIR_KEY, "shelf", (F.col("weight") * F.col("sources")).alias("score"))
    )


def recommend(scored: DataFrame, k: int = 10) -> DataFrame:
    """Rank each source's :func:`candidates` and return the top ``k``."""
    products = scored.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
    top_products = top_k_per_group(
        products, ["utm_source"], [F.desc("score"), "product_asin"], k
    )
    return top_products.select("utm_source", "rank", "product_asin")


def most_featured(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the popularity baseline: for each source, the ``k`` new products featured by the most sources."""
    return recommend(scored.filter(F.col("shelf") == WHOLE_SHOP), k)


def compare_hits(
    recommended: DataFrame, baseline: DataFrame, holdout_clicks: DataFrame
) -> DataFrame:
    """Return one row counting the model and baseline recommendations that the sources later featured."""
    model_recommendations = recommended.withColumn("by_model", F.lit(True))
    all_recommendations = model_recommendations.unionByName(
        baseline.withColumn("by_model", F.lit(False))
    )
    hits = all_recommendations.join(
        holdout_clicks.select(*PAIR_KEY).distinct(), [*PAIR_KEY], "left_semi"
    )
    return hits.agg(
        F.count_if("by_model").alias("model_hits"),
        F.count_if(~F.col("by_model")).alias("baseline_hits"),
    )


def _explode_ranges(ranges: DataFrame) -> DataFrame:
    """Return one row per ``place`` from ``first`` to ``last``. Long ranges are chunked and spread across partitions."""
    chunks = ranges.withColumn(
        "chunk", F.explode(F.sequence("first", "last", F.lit(_POSITIONS_PER_CHUNK)))
    )
    chunk_end = F.least("last", F.col("chunk") + (_POSITIONS_PER_CHUNK - 1))
    return chunks.repartition("utm_source", "chunk").withColumn(
        "place", F.explode(F.sequence("chunk", chunk_end))
    )
