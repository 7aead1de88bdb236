"""Audience reach (distinct visitor counts). Sketches have a fixed size regardless of a source's volume."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total
from clickledger.operators.clicks import with_click_date
from clickledger.operators.ordering import top_k

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_BITS = 14

MAX_COMPARED_SOURCES = 63


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first: the sketch ignores empty strings, which must count as a distinct value here.
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_source_reach(click_log: DataFrame) -> DataFrame:
    """Return the exact delivery count and approximate distinct visitor and session counts per source."""
    return (
        click_log.filter(all_not_null("utm_source"))
        .groupBy("utm_source")
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("users"),
            F.hll_sketch_estimate(distinct_sketch("session_id")).alias("sessions"),
        )
    )


def build_daily_visitor_sketches(click_log: DataFrame) -> DataFrame:
    """Build a visitor sketch per channel and day. The sketches are small enough to retain indefinitely."""
    clicks = with_click_date(
        click_log.filter(all_not_null("user_id", "timestamp", "utm_medium"))
    )
    return clicks.groupBy(F.col("utm_medium").alias("channel"), "date").agg(
        distinct_sketch("user_id").alias("sketch")
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing windows by merging daily sketches. A day may have several sketches."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    grouped = exploded.groupBy("channel", F.date_add("date", age).alias("date"))
    return grouped.agg(F.min(age).alias("age"), *estimates).filter(age == 0).drop("age")


def compute_audience_overlap(click_log: DataFrame, n_sources: int = 20) -> DataFrame:
    """Compute the visitor union, intersection and Jaccard similarity for each pair of the top sources.

    Each visitor is aggregated to one bitmask of the sources that reached them. This takes a single shuffle, evenly
    partitioned by visitor, and gives exact counts.
    """
    if n_sources > MAX_COMPARED_SOURCES:
        raise ValueError(
            f"At most {MAX_COMPARED_SOURCES} sources fit into a visitor's bit mask."
        )
    visits = click_log.filter(all_not_null("utm_source", "user_id"))
    top_sources = top_k(
        visits.groupBy("utm_source").count(), [F.desc("count"), "utm_source"], n_sources
    )
    source_names = sorted(row["utm_source"] for row in top_sources.collect())
    source_array = F.lit(source_names).cast("array<string>")

    source_index = (F.array_position(source_array, F.col("utm_source")) - 1).cast("int")
    source_bit = F.call_function("shiftleft", F.lit(1).cast("long"), source_index)
    visitor_masks = (
        visits.filter(F.col("utm_source").isin(source_names))
        .groupBy("user_id")
        .agg(F.bit_or(source_bit).alias("mask"))
    )
    mask_counts = visitor_masks.groupBy("mask").agg(F.count("*").alias("users"))

    pairs = F.from_json(
        F.lit(str([[*pair] for pair in combinations(range(len(source_names)), 2)])),
        "array<array<int>>",
    )
    index_a = F.col("pair")[0]
    index_b = F.col("pair")[1]
    n_matched_sources = F.getbit("mask", index_a) + F.getbit("mask", index_b)
    overlaps = (
        mask_counts.withColumn("pair", F.explode(pairs))
        .groupBy(
            F.get(source_array, index_a).alias("source_a"),
            F.get(source_array, index_b).alias("source_b"),
        )
        .agg(
            total(F.when(n_matched_sources > 0, F.col("users"))).alias("union_users"),
            total(F.when(n_matched_sources == 2, F.col("users"))).alias("shared_users"),
        )
    )
    return overlaps.withColumn("jaccard", F.col("shared_users") / F.col("union_users"))
