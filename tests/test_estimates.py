"""Tests comparing sketch estimates and graph results with exact values computed in Python."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.operators import products, reach
from clickledger.operators.identity import connected_components
from clickledger.plans import audience
from tests.support import read_pandas_table, collect_sorted_rows


def is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(1, 0.03 * expected)


def test_source_reach(spark, data_dir):
    clicks_by_source = read_pandas_table(data_dir, "click_log").groupby("utm_source")
    expected = clicks_by_source.agg(
        rows=("click_id", "size"),
        users=("user_id", "nunique"),
        sessions=("session_id", "nunique"),
    )
    estimates = collect_sorted_rows(audience.approx_partner_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == list(expected["rows"].items())
    for source, _, users, sessions in estimates:
        assert is_within_tolerance(
            users, expected.at[source, "users"]
        ) and is_within_tolerance(sessions, expected.at[source, "sessions"])


def test_rolling_reach(spark, data_dir):
    log = read_pandas_table(data_dir, "click_log").dropna(
        subset=["user_id", "timestamp", "utm_medium"]
    )
    log["day"] = log["timestamp"].dt.normalize()
    estimates = collect_sorted_rows(audience.approx_rolling_reach(spark, data_dir))
    assert len(estimates) == log.groupby(["utm_medium", "day"]).ngroups
    for channel, day, *user_counts in estimates:
        channel_log = log[log["utm_medium"] == channel]
        age_days = (pd.Timestamp(day) - channel_log["day"]).dt.days
        assert all(
            is_within_tolerance(
                n, channel_log[age_days.between(0, days - 1)]["user_id"].nunique()
            )
            for n, days in zip(user_counts, (1, 7, 28))
        )


def test_order_value_quantiles(spark, data_dir):
    log = read_pandas_table(data_dir, "click_log").fillna({"product_category": "none"})
    orders = log[log["is_converted"].eq(True) & log["product_price"].notna()].groupby(
        "product_category"
    )
    estimates = collect_sorted_rows(
        audience.approx_order_value_quantiles(spark, data_dir)
    )
    assert len(estimates) == orders.ngroups
    for category, count, *quantiles in estimates:
        prices = np.sort(
            orders.get_group("none" if category is None else category)["product_price"]
        )
        assert count == len(prices)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            assert (
                np.abs(
                    np.flatnonzero(prices == estimate) + 1 - probability * count
                ).min()
                <= 1 + 0.001 * count
            )


def test_frequent_products(spark, data_dir):
    counts = read_pandas_table(data_dir, "click_log")["product_asin"].value_counts()
    result = collect_sorted_rows(audience.approx_frequent_products(spark, data_dir))
    shares = counts / counts.sum()
    assert (
        set(shares[shares >= 0.002].index)
        <= {row[0] for row in result}
        <= set(shares[shares >= 0.001].index)
    )
    assert all(
        (clicks, total) == (counts[product], counts.sum())
        for product, clicks, total in result
    )


def test_sketches_remain_accurate_beyond_capacity(spark):
    num_rows, row_id = 600_000, F.col("id")
    product = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 1500 < 5, "just enough")
        .otherwise(row_id.cast("string"))
    )
    log_df = spark.range(num_rows, numPartitions=6).select(
        F.lit("alpha").alias("utm_source"),
        product.alias("product_asin"),
        row_id.cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("session_id"),
    )
    counts = dict(
        collect_sorted_rows(
            products.find_frequent_products(log_df), "product_asin", "clicks"
        )
    )
    assert counts == pytest.approx(
        {"hot": num_rows / 3, "just enough": num_rows * 0.002}, abs=num_rows * 0.0003
    )
    (_, _, users, sessions), *_ = collect_sorted_rows(
        reach.estimate_source_reach(log_df)
    )
    assert is_within_tolerance(users, num_rows) and sessions == 0


def test_connected_components_of_long_chain_large_star_and_isolated_node(spark):
    chain = random.Random(5).sample(range(20_000), 20_000)
    edges = (
        list(zip(chain, chain[1:]))
        + [(30_000, leaf) for leaf in range(20_000, 30_000)]
        + [(-1, -1)]
    )
    src_nodes, dst_nodes = zip(*edges)
    components = connected_components(
        spark.createDataFrame(pa.table({"start": src_nodes, "end": dst_nodes}))
    )
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [
        (-1, -1, 1),
        (0, 19_999, 20_000),
        (20_000, 30_000, 10_001),
    ]
