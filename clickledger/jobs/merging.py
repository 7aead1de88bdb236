"""Incremental loads and upserts into a published warehouse.

Only the partitions affected by a batch are rewritten. Each job also appends its changes to an audit table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.functions.draws import DEFAULT_SEED
from clickledger.operators import changes
from clickledger.operators.clicks import with_click_date
from clickledger.operators.dimensions import get_new_dimension_rows
from clickledger.operators.enrichment import with_sales
from clickledger.operators.ingest import click_cells
from clickledger.operators.lookups import campaign_keys, lookup_campaign_id
from clickledger.operators.ordering import largest_id
from clickledger.schemas import conform_to_schema
from clickledger.sources.layouts import BucketPartitioning
from clickledger.sources.store import Append, Replace, TableStore, Write
from clickledger.workspace import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    stage,
)

log = logging.getLogger(__name__)

Report = dict[str, dict[str, int]]

EFFECTS = ("inserted", "updated", "deleted", "ignored")
CHANGE_BUCKETS = BucketPartitioning("conversion_id", span=1 << 20)


class ConversionMerge(NamedTuple):
    """A prepared merge into the conversions table that has not been committed yet."""

    rows_before: DataFrame
    rows_after: DataFrame
    effects: DataFrame
    writes: list[Write]


def append_conversions(store: TableStore, updates: DataFrame, batch_id: str) -> None:
    """Append the inserts in ``updates``, rejecting those that would violate the primary key.

    Appended ids are recorded in ``appended_conversions``, and rejected rows with their reason in ``refused_conversions``.
    """
    marker = f"conversions appended from {batch_id}"
    if _is_done(store, marker):
        return
    inserts = updates.filter(F.col("change_type") == "insert").distinct()
    incoming_ids = broadcast_if_small(inserts.select("conversion_id").distinct())
    existing_ids = (
        store.read("conversions")
        .select("conversion_id")
        .join(incoming_ids, "conversion_id", "left_semi")
    )
    validated = materialize(changes.validate_inserts(inserts, existing_ids)).withColumn(
        "batch_id", F.lit(batch_id)
    )
    accepted = validated.filter(F.isnull("refusal"))
    store.commit(
        Append("conversions", conform_to_schema(accepted, "conversions")),
        Append(
            "appended_conversions",
            accepted.select("batch_id", "conversion_id", "update_id"),
        ),
        Append("refused_conversions", validated.filter(all_not_null("refusal"))),
        progress={marker: True},
    )


def prepare_conversion_merge(store: TableStore, updates: DataFrame) -> ConversionMerge:
    """Prepare the merge of ``updates`` into the conversions table without committing it.

    The ``applied_changes`` audit table records every applied change, so a stale change in a later batch
    cannot overwrite a newer value or reinsert a deleted row.
    """
    latest_changes = changes.get_latest_changes(updates)
    if "applied_changes" in store:
        incoming_ids = broadcast_if_small(updates.select("conversion_id").distinct())
        change_history = store.read(
            "applied_changes", store.parts_touched("applied_changes", incoming_ids)
        )
        latest_changes = changes.drop_stale_changes(
            latest_changes,
            change_history.join(incoming_ids, "conversion_id", "left_semi"),
        )
    latest_changes = materialize(latest_changes)
    changed_ids = broadcast_if_small(latest_changes.select("conversion_id"))
    rows_after = changes.rows_after(latest_changes)

    # Changes lack their row's current partition. Look it up by scanning only ids and dates; the id range prunes most files.
    id_range = latest_changes.agg(
        F.min("conversion_id"), F.max("conversion_id")
    ).first()
    date_lookup = (
        store.read("conversions")
        .select("conversion_id", "date")
        .filter(F.col("conversion_id").between(*id_range))
    )
    affected_dates = (
        date_lookup.join(changed_ids, "conversion_id", "left_semi")
        .select("date")
        .union(rows_after.select("date"))
    )
    partitions = store.parts_touched("conversions", affected_dates)
    existing = store.read("conversions", partitions)
    rows_before = materialize(existing.join(changed_ids, "conversion_id", "left_semi"))
    effects = changes.classify_changes(latest_changes, rows_before)
    writes = [
        Replace(
            "conversions",
            existing.join(changed_ids, "conversion_id", "left_anti").unionByName(
                rows_after
            ),
            parts=partitions,
        ),
        Append("applied_changes", effects, CHANGE_BUCKETS),
    ]
    return ConversionMerge(rows_before, rows_after, effects, writes)


def upsert_conversions(store: TableStore, updates: DataFrame) -> dict[str, int]:
    """Merge corrections, late-arriving sales and deletions into conversions, and return the count per effect."""
    merge = prepare_conversion_merge(store, updates)
    store.commit(*merge.writes)
    effect_counts = _count_by_value(merge.effects, "effect", EFFECTS)
    log.info("Merged changes into the conversions of %s: %s", store.root, effect_counts)
    return effect_counts


def register_dimensions(
    store: TableStore, clicks: DataFrame, seed: int = DEFAULT_SEED
) -> None:
    """Insert the new partners and campaigns referenced by ``clicks``. Existing rows and ids never change."""
    store.commit(*_build_dimension_appends(store, clicks, seed))


def merge_traffic(store: TableStore, clicks: DataFrame, batch_id: str) -> Report:
    """Merge a batch of clicks into traffic, for existing campaigns only. See :func:`load_clicks`."""
    return _merge_clicks(store, clicks, batch_id, [changes.TRAFFIC])


def merge_conversions(store: TableStore, clicks: DataFrame, batch_id: str) -> Report:
    """Merge a click batch's observed sales into conversions, for existing campaigns only. See :func:`load_clicks`."""
    return _merge_clicks(store, clicks, batch_id, [changes.CONVERSIONS])


def load_clicks(
    store: TableStore, clicks: DataFrame, batch_id: str, seed: int = DEFAULT_SEED
) -> Report:
    """Insert a batch's new partners and campaigns, and merge its clicks and observed sales, in one atomic commit.

    Returns inserted and updated row counts per table. ``traffic_changes`` and ``conversions_changes`` record the rows,
    and ``uncounted_clicks`` records rejected clicks with their reason. Loads are idempotent per table and ``batch_id``.
    """
    return _merge_clicks(
        store,
        clicks,
        batch_id,
        [changes.TRAFFIC, changes.CONVERSIONS],
        register=True,
        seed=seed,
    )


def _merge_clicks(
    store: TableStore,
    clicks: DataFrame,
    batch_id: str,
    table_specs: Sequence[changes.DailyTableSpec],
    register: bool = False,
    seed: int = DEFAULT_SEED,
) -> Report:
    markers = {spec: f"{spec.table} merged from {batch_id}" for spec in table_specs}
    pending = [spec for spec in table_specs if not _is_done(store, markers[spec])]
    if not pending:
        return {}
    clicks = with_click_date(clicks)
    batch_id_col = F.lit(batch_id).alias("batch_id")
    click_aggregates = stage(
        click_cells(with_sales(clicks, seed=seed), F.min("click_id").alias("click_id")),
        "click-cells",
    )
    dimensions = {name: store.read(name) for name in ("partners", "campaigns")}
    dimension_writes = (
        _build_dimension_appends(store, click_aggregates, seed) if register else []
    )
    dimensions |= {
        write.table: dimensions[write.table].unionByName(write.rows)
        for write in dimension_writes
    }
    campaign_lookup = broadcast_if_small(campaign_keys(**dimensions))
    report = {
        write.table: {"inserted": write.rows.count(), "updated": 0}
        for write in dimension_writes
    }

    def build_merge_writes(spec: changes.DailyTableSpec) -> list[Write]:
        increments = materialize(
            changes.compute_increments(
                lookup_campaign_id(click_aggregates, campaign_lookup, "inner"), spec
            )
        )
        partitions = store.parts_touched(spec.table, increments)
        existing = store.read(spec.table, partitions)
        max_id = store.largest_id(spec.table)
        if max_id is None:
            max_id = largest_id(store.read(spec.table), spec.id_column)
        upserts = changes.match_increments(increments, existing, spec, max_id)
        counts = report[spec.table] = _count_by_value(
            upserts, "action", ("inserted", "updated")
        )
        merged = changes.apply_increments(existing, upserts, spec)
        return [
            Replace(
                spec.table,
                merged,
                parts=partitions,
                largest_id=max_id + counts["inserted"],
            ),
            Append(
                f"{spec.table}_changes",
                upserts.select(batch_id_col, spec.id_column, "action", *spec.measures),
            ),
        ]

    merge_writes = run_in_parallel(
        store.spark, [partial(build_merge_writes, spec) for spec in pending]
    )
    quarantine_write = Append(
        "uncounted_clicks",
        changes.find_rejected_clicks(clicks, campaign_lookup, pending).select(
            "*", batch_id_col
        ),
    )
    store.commit(
        *dimension_writes,
        *chain(*merge_writes),
        quarantine_write,
        progress={markers[spec]: True for spec in pending},
    )
    log.info("Loaded %s into %s: %s", batch_id, store.root, report)
    return report


def _build_dimension_appends(
    store: TableStore, clicks: DataFrame, seed: int
) -> list[Append]:
    partners, campaigns = get_new_dimension_rows(
        clicks, store.read("partners"), store.read("campaigns"), seed
    )
    return [
        Append("partners", conform_to_schema(partners, "partners")),
        Append("campaigns", conform_to_schema(campaigns, "campaigns")),
    ]


def _count_by_value(
    rows: DataFrame, column: str, values: Sequence[str]
) -> dict[str, int]:
    return (
        rows.agg(*[F.count_if(F.col(column) == value).alias(value) for value in values])
        .first()
        .asDict()
    )


def _is_done(store: TableStore, marker: str) -> bool:
    if marker in store.progress:
        log.info("Nothing to do: %s already has %s", store.root, marker)
    return marker in store.progress
