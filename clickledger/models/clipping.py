"""Iterative sigma clipping of revenue, so that extreme values do not mask smaller outliers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.statistics import ROUNDING_MARGIN, weighted_mean_stddev
from clickledger.operators.lookups import lookup_join
from clickledger.operators.quality import OUTLIER_Z
from clickledger.operators.rollups import join_verticals
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize

# Amounts within this many cents of either bound get their own bucket. A task receives up to twice that many rows.
EDGE_CENTS = 500_000

_STATE_SCHEMA = "vertical string, low long, high long, rounds int, is_stable boolean, kept long, mean double, deviation double"


def clip_revenue(
    tables: Warehouse, z_threshold: float = OUTLIER_Z, edge_cents: int = EDGE_CENTS
) -> DataFrame:
    """Sigma-clip each vertical's sales at ``z_threshold`` standard deviations until convergence, and summarise the rest.

    Clipping only narrows the range of amounts, but takes dozens of small iterations. Each Spark pass therefore builds
    a histogram with one-cent buckets near both bounds and one summary bucket in between, then runs as many iterations
    on it as possible. Another pass is needed only when a cutoff falls inside the summary bucket.
    """
    sales = join_verticals(tables.conversions.where(F.col("revenue") > 0), tables)
    cents = F.round(F.col("revenue") * 100).cast("long").alias("cents")
    amount_counts = materialize(
        sales.groupBy("vertical", cents).agg(F.count("*").alias("rows"))
    )
    bounds = amount_counts.groupBy("vertical").agg(
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        F.sum("rows").alias("all_rows"),
    )

    pending = bounds.withColumn("rounds", F.lit(0))
    converged = []
    while not converged or not pending.isEmpty():
        buckets = _bucket_amounts(
            amount_counts,
            pending.select("vertical", "low", "high", "rounds"),
            edge_cents,
        )
        state = materialize(
            buckets.groupBy("vertical").applyInPandas(
                _make_clip_function(z_threshold * ROUNDING_MARGIN), _STATE_SCHEMA
            )
        )
        pending = state.where(~F.col("is_stable"))
        converged.append(state.where("is_stable"))

    return (
        reduce(DataFrame.unionByName, converged)
        .join(bounds.select("vertical", "all_rows"), "vertical")
        .select(
            "vertical",
            "rounds",
            "kept",
            (F.col("all_rows") - F.col("kept")).alias("removed"),
            (F.col("mean") / 100).alias("mean_revenue"),
            F.when(F.col("kept") > 1, F.col("deviation") / 100).alias("stddev_revenue"),
            (F.col("high") / 100).alias("max_revenue"),
        )
    )


def _bucket_amounts(
    amount_counts: DataFrame, bounds: DataFrame, edge_cents: int
) -> DataFrame:
    """Bucket the in-range amounts: one bucket per amount near either bound, and one summary bucket for the rest."""
    cents = F.col("cents")
    low = F.col("low")
    high = F.col("high")
    bucket_key = F.when((cents - low < edge_cents) | (high - cents < edge_cents), cents)
    return (
        lookup_join(amount_counts, bounds, ["vertical"])
        .where(cents.between(low, high))
        .groupBy("vertical", "rounds", bucket_key)
        .agg(
            F.sum("rows").alias("rows"),
            F.min(cents).alias("low"),
            F.max(cents).alias("high"),
            weighted_mean_stddev(cents, F.col("rows")).alias("spread"),
        )
        .select("vertical", "rounds", "rows", "low", "high", "spread.*")
        .fillna({"deviation": 0.0})
    )


def _make_clip_function(z_threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def clip_buckets(buckets: pd.DataFrame) -> pd.DataFrame:
        vertical = buckets["vertical"].iat[0]
        n_iterations = buckets["rounds"].iat[0]
        while True:
            n_rows = buckets["rows"].sum()
            mean = np.average(buckets["mean"], weights=buckets["rows"])
            sums_of_squares = (buckets["rows"] - 1) * buckets[
                "deviation"
            ] ** 2 + buckets["rows"] * (buckets["mean"] - mean) ** 2
            min_cents = buckets["low"].min()
            max_cents = buckets["high"].max()
            stddev = (
                np.sqrt(sums_of_squares.sum() / (n_rows - 1))
                if min_cents < max_cents
                else 0.0
            )
            low = int(np.ceil(mean - z_threshold * stddev))
            high = int(np.floor(mean + z_threshold * stddev))
            has_converged = min_cents == max_cents or (
                low <= min_cents and max_cents <= high
            )
            if has_converged:
                low, high = min_cents, max_cents
                break
            n_iterations += 1
            buckets = buckets[(buckets["high"] >= low) & (buckets["low"] <= high)]
            if buckets["low"].min() < low or buckets["high"].max() > high:
                break
        return pd.DataFrame(
            [(vertical, low, high, n_iterations, has_converged, n_rows, mean, stddev)]
        )

    return clip_buckets
