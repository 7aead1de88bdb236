"""Repair key and referential integrity violations in the warehouse, recording the outcome for every row.

Each row is assigned the first matching ``action`` and the ``target_id`` of the surviving row it maps to:

* ``orphan``: the referenced partner or campaign is missing or is itself an orphan. ``target_id`` is null.
* ``duplicate``: a traffic or conversions row whose values match those of a row with a larger id.
* ``merged``: a row with a larger id has the same natural key: name for partners, partner and name for campaigns, and
  campaign and date for conversions. Keys containing a null never match.
* ``kept``: all other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.operators.fact import SALES_MEASURES
from clickledger.operators.lookups import lookup_join
from clickledger.schemas import SCHEMAS, Warehouse, conform_to_schema
from clickledger.workspace import run_in_parallel, stage

ID_COLUMNS = {name: SCHEMAS[name].names[0] for name in Warehouse._fields}


class RepairResult(NamedTuple):
    """Repaired tables, a ``(table_name, id, action, target_id)`` map of all rows, and unmodified quarantined rows."""

    tables: Warehouse
    id_map: DataFrame
    quarantined: dict[str, DataFrame]


def repair(tables: Warehouse) -> RepairResult:
    """Merge rows that share a natural key, remap foreign keys, and quarantine orphans and duplicates."""
    partners = _assign_repair_actions(
        _with_max_id(tables.partners, ["partner_name"], "partner_id"), "partner_id"
    )
    campaigns_with_parent = _with_parent_id(tables.campaigns, partners, "partner_id")
    campaigns = _assign_repair_actions(
        _with_max_id(
            campaigns_with_parent, ["parent_id", "campaign_name"], "campaign_id"
        ),
        "campaign_id",
    )
    tasks = partial(_assign_traffic_actions, tables.traffic), partial(
        _assign_conversion_actions, tables.conversions
    )
    traffic, conversions = run_in_parallel(
        partners.sparkSession, [partial(task, campaigns) for task in tasks]
    )
    classified = Warehouse(partners, campaigns, traffic, conversions)._asdict()

    parent_id = F.col("parent_id")
    action = F.col("action")
    column_updates = {
        "partners": {},
        "campaigns": {"partner_id": parent_id},
        "traffic": {"campaign_id": parent_id},
        "conversions": {"campaign_id": parent_id}
        | {name: F.coalesce(f"all_{name}", name) for name in SALES_MEASURES},
    }
    repaired = {
        name: conform_to_schema(
            classified[name].filter(action == "kept").withColumns(column_updates[name]),
            name,
        )
        for name in classified
    }
    id_maps = [
        df.select(
            F.lit(name).alias("table_name"),
            F.col(ID_COLUMNS[name]).alias("id"),
            "action",
            "target_id",
        )
        for name, df in classified.items()
    ]
    is_quarantined = action.isin("orphan", "duplicate")
    quarantined = {
        name: classified[name]
        .filter(is_quarantined)
        .select(*SCHEMAS[name].names, action.alias("reason"))
        for name in ("campaigns", "traffic", "conversions")
    }
    return RepairResult(
        Warehouse(**repaired), reduce(DataFrame.union, id_maps), quarantined
    )


def _assign_traffic_actions(traffic: DataFrame, campaigns: DataFrame) -> DataFrame:
    df = _with_parent_id(
        _with_latest_duplicate_id(traffic, "traffic_id"), campaigns, "campaign_id"
    )
    return _assign_repair_actions(
        df.withColumn("largest_id", F.col("last_copy")), "traffic_id"
    )


def _assign_conversion_actions(
    conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    df = stage(
        _with_parent_id(
            _with_latest_duplicate_id(conversions, "conversion_id"),
            campaigns,
            "campaign_id",
        ),
        "repair",
    )
    is_latest_copy = F.col("conversion_id") == F.col("last_copy")
    sums = [
        F.sum(F.when(is_latest_copy, F.col(name))).alias(f"all_{name}")
        for name in SALES_MEASURES
    ]
    with_daily_totals = _with_max_id(df, ["parent_id", "date"], "conversion_id", *sums)
    return _assign_repair_actions(
        with_daily_totals.withColumn(
            "largest_id", F.coalesce("largest_id", "last_copy")
        ),
        "conversion_id",
    )


def _with_parent_id(df: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Add ``parent_id``, the foreign key resolved to the surviving parent row, or null for orphans."""
    return lookup_join(
        df,
        parents.select(join_key, F.col("target_id").alias("parent_id")),
        [join_key],
        "left",
    )


def _with_latest_duplicate_id(df: DataFrame, id_column: str) -> DataFrame:
    value_columns = [name for name in df.columns if name != id_column]
    return lookup_join(
        df,
        df.groupBy(*value_columns).agg(F.max(id_column).alias("last_copy")),
        value_columns,
        match_nulls=True,
    )


def _with_max_id(
    df: DataFrame, key_columns: Sequence[str], id_column: str, *extra_aggs: Column
) -> DataFrame:
    return lookup_join(
        df,
        df.groupBy(*key_columns).agg(F.max(id_column).alias("largest_id"), *extra_aggs),
        key_columns,
        "left",
    )


def _assign_repair_actions(df: DataFrame, id_column: str) -> DataFrame:
    row_id = F.col(id_column)
    target_id = F.coalesce("largest_id", id_column)
    has_parent = all_not_null("parent_id") if "parent_id" in df.columns else F.lit(True)
    is_duplicate = (
        row_id < F.col("last_copy") if "last_copy" in df.columns else F.lit(False)
    )
    action = (
        F.when(~has_parent, "orphan")
        .when(is_duplicate, "duplicate")
        .when(row_id < target_id, "merged")
    )
    repair_columns = {
        "action": action.otherwise("kept"),
        "target_id": F.when(has_parent, target_id),
    }
    return stage(df.withColumns(repair_columns), "repair")
