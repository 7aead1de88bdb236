"""Skew-tolerant joins, and dimension lookups by UTM tag and id.

The partner and campaign tables grow with the programme, so nothing here forces a broadcast. Spark broadcasts a side
if it is small enough, and otherwise shuffles and splits the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total
from clickledger.workspace import broadcast_if_small

CAMPAIGN_TAGS = ("utm_source", "utm_campaign")

PAIRS_PER_TILE = 1_000_000

_SALT_COLUMNS = ("_left_salt", "_right_salt")
_TILE_COLUMNS = ("_grid", *_SALT_COLUMNS)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle. A plain join would
    reuse the partitioning of a table that was just grouped by the same keys, leaving the hot key in one task. Null-safe
    keys hash differently, which forces a separate shuffle of the lookup table and lets AQE split the key.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_columns: tuple[str, str],
    how: Literal["inner", "left"],
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many join, salting each key by its output size. ``id_columns`` names each side's unique row id.

    AQE detects skew by input size, but a few megabytes on each side can produce billions of pairs. Both sides are
    therefore counted first, so filter them before calling this. A key with more than ``pairs_per_tile`` pairs is split
    into a grid of (left salt, right salt) tiles: each row is hashed to one salt and replicated across the other side's.
    """
    keys = list(keys)
    salt_grids = _compute_salt_grids(left, right, keys, pairs_per_tile)
    n_tiles = salt_grids.agg(
        total(F.col("_left_salts") * F.col("_right_salts"))
    ).first()[0]
    if not n_tiles:
        return left.join(right, keys, how)
    salt_grids = broadcast_if_small(
        salt_grids.withColumn("_grid", F.monotonically_increasing_id())
    )
    # An explicit partition count stops Spark from coalescing the salted partitions or skipping the shuffle.
    n_partitions = min(
        n_tiles, 8 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def add_salts(
        df: DataFrame, id_column: str, own_salt: str, other_salt: str
    ) -> DataFrame:
        salted = lookup_join(df, salt_grids, keys).withColumn(
            own_salt, F.pmod(F.xxhash64(id_column), F.col(f"{own_salt}s"))
        )
        replicated = salted.withColumn(
            other_salt, F.explode(F.sequence(F.lit(0), F.col(f"{other_salt}s") - 1))
        )
        return replicated.drop(f"{own_salt}s", f"{other_salt}s").repartition(
            n_partitions, *_TILE_COLUMNS
        )

    skewed = (
        add_salts(left, id_columns[0], *_SALT_COLUMNS)
        .join(
            add_salts(right, id_columns[1], *reversed(_SALT_COLUMNS)).drop(*keys),
            [*_TILE_COLUMNS],
        )
        .drop(*_TILE_COLUMNS)
    )
    non_skewed = lookup_join(left, salt_grids, keys, "left_anti").join(
        lookup_join(right, salt_grids, keys, "left_anti"), keys, how
    )
    return non_skewed.unionByName(skewed)


def get_partner_keys(partners: DataFrame) -> DataFrame:
    """Return the ``(utm_source, partner_id)`` lookup. Duplicate names resolve to the latest id."""
    return partners.groupBy(F.col("partner_name").alias("utm_source")).agg(
        F.max("partner_id").alias("partner_id")
    )


def campaign_keys(campaigns: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the ``(utm_source, utm_campaign, campaign_id)`` lookup. Duplicate tag pairs resolve to the latest id."""
    return (
        join_campaigns_to_partners(campaigns, partners)
        .groupBy(
            F.col("partner_name").alias("utm_source"),
            F.col("campaign_name").alias("utm_campaign"),
        )
        .agg(F.max("campaign_id").alias("campaign_id"))
    )


def join_campaigns_to_partners(campaigns: DataFrame, partners: DataFrame) -> DataFrame:
    """Inner-join campaigns to their partners, taking ``vertical`` from the partner."""
    return campaigns.drop("vertical").join(partners, "partner_id")


def lookup_partner_id(
    df: DataFrame, partners: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Add ``partner_id`` by ``utm_source``, null if unmatched. By default a null source matches a null partner name."""
    return lookup_join(
        df, get_partner_keys(partners), ["utm_source"], "left", match_nulls
    )


def lookup_campaign_id(
    df: DataFrame, campaign_lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``campaign_id`` by looking up each row's UTM tags in :func:`campaign_keys`. Null tags never match."""
    return lookup_join(df, campaign_lookup, CAMPAIGN_TAGS, how)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_tile: int
) -> DataFrame:
    """Return the keys that exceed ``pairs_per_tile``, with each side's salt count. Square tiles minimize replication.

    Keys found only on the left side are excluded, because AQE can split that side without salting.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    n_left = F.greatest(F.count_if("_is_left"), F.lit(1))
    n_right = F.nullif(F.count_if(~F.col("_is_left")), F.lit(0))

    def count_salts(n_own: Column, n_other: Column) -> Column:
        return F.ceil(
            n_own
            / F.greatest(F.lit(math.sqrt(pairs_per_tile)), pairs_per_tile / n_other)
        )

    salt_counts = count_salts(n_left, n_right).alias("_left_salts"), count_salts(
        n_right, n_left
    ).alias("_right_salts")
    return (
        tagged_keys.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*salt_counts)
        .filter("_left_salts * _right_salts > 1")
    )
