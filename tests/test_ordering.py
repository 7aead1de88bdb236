"""Tests for global ranking, running totals and joins on skewed keys."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.operators.fact import SALES_MEASURES, join_conversions
from clickledger.operators.lookups import lookup_join, salted_join
from clickledger.operators.ordering import (
    assign_ids,
    running_totals,
    top_k_per_group,
    with_lead,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    spark_settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 1,000 rows, two thirds of which share the same key."""
    key = F.when(F.col("id") % 3 > 0, 500).otherwise(F.col("id"))
    return spark.range(1000, numPartitions=5).select(key.alias("key"), "id")


def test_ids_are_consecutive_in_sort_order(skewed):
    numbered = assign_ids(skewed, "number", ["key", F.desc("id")], after=10)
    expected = sorted(collect_sorted_rows(skewed), key=lambda row: (row[0], -row[1]))
    assert collect_sorted_rows(numbered) == [
        (number, *row) for number, row in enumerate(expected, 11)
    ]


def test_assign_ids_distributes_hot_key_across_partitions(skewed):
    partition_sizes = (
        assign_ids(skewed, "number", ["key", "id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 250


def test_names_sort_by_code_point_with_nulls_last(spark):
    names = ["", "B", "a", "～", "\U0001f600", None]
    numbered = assign_ids(
        spark.createDataFrame(pa.table({"name": names[::-1]})), "id", ["name"]
    )
    assert [name for _, name in collect_sorted_rows(numbered)] == names


def test_running_totals_are_exact_across_partitions(skewed):
    amounts = skewed.withColumn(
        "amount",
        F.when(F.col("id") % 7 > 0, ((F.col("id") - 400) / 100).cast("decimal(9,2)")),
    )
    rows = collect_sorted_rows(running_totals(amounts, ["key", "id"], so_far="amount"))
    assert [row[3] for row in rows] == list(
        accumulate(row[2] or Decimal(0) for row in rows)
    )


def test_lead_crosses_block_boundaries(skewed):
    rows = collect_sorted_rows(
        with_lead(skewed, ["key", "id"], "next", F.col("id"), block=7)
    )
    assert [row[2] for row in rows] == [row[1] for row in rows[1:]] + [None]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in physical_plan(
        top_k_per_group(skewed, ["key"], ["id"], 2)
    )


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = spark.createDataFrame(pa.table({"key": ["a", None]}))
    lookup = df.withColumn("value", F.lit(1))
    assert collect_sorted_rows(lookup_join(df, lookup, ["key"], "left")) == [
        (None, None),
        ("a", 1),
    ]
    assert collect_sorted_rows(
        lookup_join(df, lookup, ["key"], "left", match_nulls=True)
    ) == [(None, 1), ("a", 1)]


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    totals = spark.range(100).groupBy((F.col("id") % 10 - 1).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(spark, low_skew_thresholds):
        lookup_result = lookup_join(df, totals, ["key"])
        plain_result = df.join(totals, "key")
        assert len(lookup_result.collect()) == len(plain_result.collect())
    assert "skew=true" in physical_plan(lookup_result)
    assert "skew=true" not in physical_plan(plain_result)


@pytest.mark.parametrize(
    ("pairs_per_tile", "how"), [(1, "left"), (40, "inner"), (40, "left")]
)
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, skewed, pairs_per_tile, how
):
    left = spark.createDataFrame(
        pa.table({"key": [500, 500, 3, 4, None], "left_id": range(5)})
    )
    salted = salted_join(left, skewed, ["key"], ("left_id", "id"), how, pairs_per_tile)
    assert_same_rows(salted, left.join(skewed, "key", how))
    assert (
        max(
            size for _, size in salted.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_fact_join_distributes_key_skewed_on_both_sides(spark, broadcast_limit):
    join_keys = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias(
        "campaign_id"
    ), F.current_date().alias("date")
    df = spark.range(30_000, numPartitions=1)
    measures = [F.lit(1).alias(name) for name in SALES_MEASURES]
    traffic = df.select(F.col("id").alias("traffic_id"), *join_keys)
    conversions = df.select(F.col("id").alias("conversion_id"), *join_keys, *measures)
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with spark_settings(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        partition_counts = (
            join_conversions(traffic, conversions)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    partition_sizes = [size for _, size in partition_counts]
    assert (
        sum(partition_sizes) == 100_020_000
        and max(partition_sizes) < sum(partition_sizes) / 10
    )
