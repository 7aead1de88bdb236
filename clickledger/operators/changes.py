"""Merge logic for applying a batch of changes to the conversions or traffic table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.operators.fact import SALES_MEASURES
from clickledger.operators.lookups import CAMPAIGN_TAGS, lookup_join, lookup_campaign_id
from clickledger.operators.ordering import assign_ids, first_per_group
from clickledger.schemas import conform_to_schema
from clickledger.workspace import materialize

CHANGE_VERSION = ("reported_at", "update_id")


class DailyTableSpec(NamedTuple):
    """A daily table aggregated from clicks. ``needs`` lists the columns that must be non-null for a click to count."""

    table: str
    id_column: str
    key: tuple[str, ...]
    measures: tuple[str, ...]
    needs: tuple[str, ...]


CONVERSIONS = DailyTableSpec(
    table="conversions",
    id_column="conversion_id",
    key=("date", "campaign_id"),
    measures=SALES_MEASURES,
    needs=("timestamp", *CAMPAIGN_TAGS),
)
TRAFFIC = DailyTableSpec(
    table="traffic",
    id_column="traffic_id",
    key=(*CONVERSIONS.key, "device_type", "channel"),
    measures=("clicks",),
    needs=(*CONVERSIONS.needs, "device_type", "utm_medium"),
)


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each conversion by ``reported_at``, breaking ties by the highest ``update_id``."""
    return first_per_group(
        updates, ["conversion_id"], [F.desc(name) for name in CHANGE_VERSION]
    )


def drop_stale_changes(changes: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Keep only changes newer than every change already applied to their conversion, including deletes."""
    version = F.struct(*CHANGE_VERSION)
    applied_versions = applied_changes.groupBy("conversion_id").agg(
        F.max(version).alias("applied")
    )
    is_newer = F.isnull("applied") | (version > F.col("applied"))
    return (
        changes.join(applied_versions, "conversion_id", "left")
        .filter(is_newer)
        .drop("applied")
    )


def rows_after(changes: DataFrame) -> DataFrame:
    """Return the full conversions row (post-image) for each of the latest changes, excluding deletes."""
    return conform_to_schema(
        changes.filter(F.col("change_type") != "delete"), "conversions"
    )


def classify_changes(changes: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Classify the latest changes by their actual ``effect``, which may differ from the declared ``change_type``."""
    was_stored = F.col("was_stored")
    is_delete = F.col("change_type") == "delete"
    effect = (
        F.when(was_stored & is_delete, "deleted")
        .when(was_stored, "updated")
        .when(is_delete, "ignored")
    )
    existing_ids = existing_rows.select(
        "conversion_id", F.lit(True).alias("was_stored")
    )
    return changes.join(existing_ids, "conversion_id", "left").select(
        "conversion_id", *CHANGE_VERSION, effect.otherwise("inserted").alias("effect")
    )


def validate_inserts(inserts: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Add a ``refusal`` reason if the conversion already exists or appears earlier in the batch, otherwise null."""
    first_inserts = inserts.groupBy("conversion_id").agg(
        F.min("update_id").alias("first_claim")
    )
    first_inserts = first_inserts.join(
        existing_ids.withColumn("is_stored", F.lit(True)), "conversion_id", "left"
    )
    is_duplicate = F.col("update_id") > F.col("first_claim")
    rejection_reason = F.when(F.col("is_stored"), "already_stored").when(
        is_duplicate, "repeated_in_batch"
    )
    return (
        lookup_join(inserts, first_inserts, ["conversion_id"])
        .withColumn("refusal", rejection_reason)
        .drop("first_claim", "is_stored")
    )


def compute_increments(click_aggregates: DataFrame, spec: DailyTableSpec) -> DataFrame:
    """Sum click aggregates per non-null table key, keeping zero totals. The input must include ``campaign_id``."""
    return (
        click_aggregates.filter(all_not_null(*spec.key))
        .groupBy(*spec.key)
        .agg(*sum_columns(*spec.measures))
    )


def find_rejected_clicks(
    clicks: DataFrame, campaign_keys: DataFrame, specs: Sequence[DailyTableSpec]
) -> DataFrame:
    """Return one row per click and table that rejects it, with the ``table_name`` and ``reason``."""

    def check_requirements(spec: DailyTableSpec) -> Column:
        null_checks = [F.when(F.isnull(name), f"missing_{name}") for name in spec.needs]
        reason = F.coalesce(
            *null_checks, F.when(F.isnull("campaign_id"), "unknown_campaign")
        )
        return F.struct(F.lit(spec.table).alias("table_name"), reason.alias("reason"))

    validated = lookup_campaign_id(clicks, campaign_keys).select(
        "*", F.inline(F.array(*map(check_requirements, specs)))
    )
    return validated.filter(all_not_null("reason"))


def match_increments(
    increments: DataFrame, existing_rows: DataFrame, spec: DailyTableSpec, last_id: int
) -> DataFrame:
    """Assign each increment an ID and an upsert ``action``: update its key's lowest-ID row, or insert a new row."""
    id_column = spec.id_column
    min_ids = existing_rows.groupBy(*spec.key).agg(F.min(id_column).alias(id_column))
    joined = materialize(increments.join(min_ids, [*spec.key], "left"))
    updates = joined.filter(all_not_null(id_column)).withColumn(
        "action", F.lit("updated")
    )
    inserts = assign_ids(
        joined.filter(F.isnull(id_column)).drop(id_column), id_column, spec.key, last_id
    )
    return updates.unionByName(inserts.withColumn("action", F.lit("inserted")))


def apply_increments(
    existing_rows: DataFrame, increments: DataFrame, spec: DailyTableSpec
) -> DataFrame:
    """Upsert matched increments, adding to existing measures. Other columns are unchanged, or null in new rows."""
    updates = increments.filter(F.col("action") == "updated")
    deltas = updates.select(spec.id_column, F.struct(*spec.measures).alias("added"))
    delta = F.col("added")
    updated_measures = {
        name: F.coalesce(F.col(name) + delta[name], name, delta[name])
        for name in spec.measures
    }
    merged = (
        existing_rows.join(deltas, spec.id_column, "left")
        .withColumns(updated_measures)
        .drop("added")
    )
    return merged.unionByName(
        increments.filter(F.col("action") == "inserted").drop("action"),
        allowMissingColumns=True,
    )
