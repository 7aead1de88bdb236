"""Bootstrap confidence intervals for each vertical's ROI by resampling its campaigns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import sum_columns
from clickledger.functions.draws import DEFAULT_SEED
from clickledger.functions.ratios import quotient
from clickledger.operators.kpis import net_revenue
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import assign_ids
from clickledger.operators.rollups import aggregate_by_campaign, join_verticals
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize, distribute_library

REPLICATES = 4_000
CAMPAIGNS_PER_BLOCK = 20_000


def roi_intervals(
    tables: Warehouse,
    confidence: float = 0.95,
    n_replicates: int = REPLICATES,
    block_size: int = CAMPAIGNS_PER_BLOCK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each vertical's ROI and percentile bootstrap interval, over campaigns with positive commission.

    A vertical's campaigns are split into blocks, and a task holds one block at a time. Each replicate allocates its
    draws across blocks with one multinomial sample, so this is an exact bootstrap of the whole vertical at any scale.
    """
    campaign_totals = aggregate_by_campaign(
        tables.conversions, ["revenue", "commission_paid"]
    ).where(F.col("commission_paid") > 0)
    enriched = join_verticals(campaign_totals, tables).withColumn("net", net_revenue())
    enriched = enriched.select("vertical", "campaign_id", "net", "commission_paid")
    campaigns = assign_ids(materialize(enriched), "place", ["vertical", "campaign_id"])
    roi = quotient("net", "commission_paid")
    vertical_stats = campaigns.groupBy("vertical").agg(
        F.count("*").alias("campaigns"),
        quotient(F.sum("net"), F.sum("commission_paid")).alias("roi"),
        F.min(roi).alias("lowest"),
        F.max(roi).alias("highest"),
        F.min("place").alias("first_place"),
    )
    blocks = lookup_join(campaigns, vertical_stats, ["vertical"]).select(
        "vertical",
        F.xxhash64("vertical", F.lit(seed)).alias("vertical_seed"),
        "campaigns",
        F.floor((F.col("place") - F.col("first_place")) / block_size).alias("block"),
        "campaign_id",
        F.col("net").cast("double"),
        F.col("commission_paid").cast("double"),
    )
    distribute_library(blocks.sparkSession)

    def resample_block(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        vertical = key[0]
        vertical_seed = int(key[1]) % 2**64
        n_campaigns = int(key[2])
        block_index = int(key[3])
        amounts = block_pdf.sort_values("campaign_id")[
            ["net", "commission_paid"]
        ].to_numpy()
        n_rows = len(amounts)
        rng = np.random.default_rng([vertical_seed, block_index])
        draw_counts = block_draws(
            block_index, block_size, n_campaigns, n_replicates, vertical_seed
        )
        replicate_weights = (
            np.bincount(rng.integers(n_rows, size=n_draws), minlength=n_rows)
            for n_draws in draw_counts
        )
        totals = pd.DataFrame(
            np.array([weights @ amounts for weights in replicate_weights]),
            columns=["net", "commission_paid"],
        )
        return totals.assign(vertical=vertical, replicate=np.arange(n_replicates))

    tail_prob = (1 - confidence) / 2
    # Blocks are small but compute-heavy. An explicit partition count stops AQE from coalescing them by size.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = (
        blocks.repartition(n_partitions, "vertical", "block")
        .groupBy("vertical", "vertical_seed", "campaigns", "block")
        .applyInPandas(
            resample_block,
            "vertical string, replicate long, net double, commission_paid double",
        )
        .groupBy("vertical", "replicate")
        .agg(*sum_columns("net", "commission_paid"))
        .groupBy("vertical")
        .agg(
            F.percentile(roi, tail_prob).alias("roi_low"),
            F.percentile(roi, 1 - tail_prob).alias("roi_high"),
        )
    )
    # Clamp the bounds so that rounding error cannot push them outside the range a resample could produce.
    clamped_bounds = [
        F.least(F.greatest(name, "lowest"), "highest").alias(name)
        for name in ("roi_low", "roi_high")
    ]
    return vertical_stats.join(bounds, "vertical").select(
        "vertical", "campaigns", "roi", *clamped_bounds
    )


def block_draws(
    block_index: int, block_size: int, n_campaigns: int, n_replicates: int, seed: int
) -> np.ndarray:
    """Return how many of each replicate's ``n_campaigns`` draws are allocated to the given block.

    The block range is repeatedly bisected, and a binomial sample seeded by the range splits its draws between the
    halves. All tasks therefore derive the same multinomial sample, while each computes only the path to its own block.
    """
    draw_counts = np.full(n_replicates, n_campaigns)
    start = 0
    stop = -(-n_campaigns // block_size)
    while stop - start > 1:
        mid = (start + stop) // 2
        left_prob = (
            (mid - start)
            * block_size
            / (min(stop * block_size, n_campaigns) - start * block_size)
        )
        left_counts = np.random.default_rng([seed, start, stop]).binomial(
            draw_counts, left_prob
        )
        draw_counts, start, stop = (
            (left_counts, start, mid)
            if block_index < mid
            else (draw_counts - left_counts, mid, stop)
        )
    return draw_counts
