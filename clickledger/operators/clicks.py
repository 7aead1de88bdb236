"""Click log cleaning: date parsing, deduplication and detection of inconsistent source tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.functions.wallclock import to_micros
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import first_per_group
from clickledger.workspace import broadcast_if_small, materialize

# Above this size, the IDs of clicks with conflicting deliveries use a shuffle join instead of a broadcast join.
MAX_BROADCAST_CONFLICTS_BYTES = 4 * 1024 * 1024


def with_click_date(clicks: DataFrame) -> DataFrame:
    """Add the wall-clock ``date`` of each click. A string ``timestamp`` is parsed, raising an error if invalid."""
    if dict(clicks.dtypes)["timestamp"] == "string":
        parsed = F.col("timestamp").try_cast("timestamp_ntz")
        error = F.raise_error(F.concat(F.lit("Not a timestamp: "), "timestamp"))
        clicks = clicks.withColumn(
            "timestamp", F.when(all_not_null("timestamp"), F.coalesce(parsed, error))
        )
    return clicks.withColumn("date", F.col("timestamp").cast("date"))


def with_referrer_host(clicks: DataFrame) -> DataFrame:
    """Replace ``referrer_url`` with its lowercase ``host``, which is null if the value is not a URL."""
    host = F.lower(F.regexp_extract("referrer_url", r"^\w+://([^/?#]+)", 1))
    return clicks.withColumn("host", F.nullif(host, F.lit(""))).drop("referrer_url")


def current_clicks(
    click_log: DataFrame, *columns: str, reread_conflicts: bool = False
) -> DataFrame:
    """Return ``click_id`` and the requested columns from each click's latest delivery.

    Ties are broken by sorting on the log's columns from left to right. Columns after the last requested one cannot
    change the result, so they are neither read nor shuffled.

    Unrequested columns before it matter only when tied deliveries differ in a requested one. ``reread_conflicts``
    keeps them out of the shuffle for all other clicks, at the cost of a checkpoint and, if any differ, a second scan.
    """
    payload_columns = _payload_columns(click_log)
    last_requested_index = max(payload_columns.index(name) for name in columns)
    order_by = [F.desc("received_at"), *payload_columns[: last_requested_index + 1]]

    def select_latest(deliveries: DataFrame) -> DataFrame:
        return first_per_group(deliveries, ["click_id"], order_by).select(
            "click_id", *columns
        )

    if not reread_conflicts:
        return select_latest(click_log)
    clicks = materialize(_resolve_latest_values(click_log, columns))
    conflicts = broadcast_if_small(
        clicks.filter(F.isnull("agreed")).select("click_id"),
        MAX_BROADCAST_CONFLICTS_BYTES,
    )
    resolved = select_latest(
        lookup_join(click_log, conflicts, ["click_id"], "left_semi", match_nulls=True)
    )
    return (
        clicks.filter(all_not_null("agreed"))
        .select("click_id", "agreed.*")
        .union(resolved)
    )


def first_deliveries(click_log: DataFrame) -> DataFrame:
    """Return each click's earliest delivery, breaking ties by sorting on the columns from left to right."""
    return first_per_group(
        click_log, ["click_id"], ["received_at", *_payload_columns(click_log)]
    )


def deduplicate_clicks(click_log: DataFrame) -> DataFrame:
    """Return the full row selected by :func:`current_clicks`, with a ``deliveries`` count and ``first_received_at``.

    This is a single aggregation, so any number of duplicates is combined map-side before the shuffle.
    """
    sort_key = [(-to_micros("received_at")).alias("_age")]
    for name in _payload_columns(click_log):
        sort_key += [F.isnull(name).alias(f"_{name}_is_null"), F.col(name)]
    clicks = click_log.groupBy("click_id").agg(
        F.min(F.struct(*sort_key)).alias("latest"),
        F.max("received_at").alias("received_at"),
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    return clicks.select("*", "latest.*").select(
        *click_log.columns, "deliveries", "first_received_at"
    )


def source_spelling_variants(clicks: DataFrame) -> DataFrame:
    """Find source tags that differ only in case or padding, each with the most common spelling and its own share."""
    spellings = (
        clicks.filter(all_not_null("utm_source"))
        .groupBy("utm_source")
        .agg(F.count("*").alias("clicks"))
        .withColumn("normal_form", F.lower(F.trim("utm_source")))
    )
    variant_groups = spellings.groupBy("normal_form").agg(
        F.min_by("utm_source", F.struct(-F.col("clicks"), "utm_source")).alias(
            "preferred"
        ),
        F.sum("clicks").alias("family_clicks"),
        F.count("*").alias("spellings"),
    )
    return lookup_join(
        spellings, variant_groups.filter(F.col("spellings") > 1), ["normal_form"]
    ).select(
        "utm_source",
        "preferred",
        "clicks",
        (F.col("clicks") / F.col("family_clicks")).alias("share"),
    )


def _resolve_latest_values(click_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each click's latest ``columns`` in the ``agreed`` struct, which is null if tied deliveries conflict."""
    values = F.struct(*columns).alias("values")
    min_values = F.min(
        F.struct(F.isnull("received_at"), -to_micros("received_at"), values)
    )["values"]
    max_values = F.max(F.struct("received_at", values))["values"]
    return click_log.groupBy("click_id").agg(
        F.when(min_values == max_values, max_values).alias("agreed")
    )


def _payload_columns(click_log: DataFrame) -> Sequence[str]:
    return [
        name for name in click_log.columns if name not in ("click_id", "received_at")
    ]
