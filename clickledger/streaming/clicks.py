"""Streaming jobs for click events.

When a row must be counted no matter how late it arrives, no watermark can bound Spark's state. Those jobs keep no
streaming state and merge each micro-batch into their stored table instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.functions.ratios import ratio_or_null
from clickledger.functions.wallclock import HOUR, from_micros, to_micros
from clickledger.operators.clicks import first_deliveries, with_click_date
from clickledger.operators.enrichment import TRAFFIC_GRAIN, with_sales
from clickledger.operators.fact import SALES_MEASURES
from clickledger.operators.ingest import count_traffic, sales_agg_exprs
from clickledger.operators.kpis import with_kpis
from clickledger.operators.lookups import lookup_partner_id
from clickledger.operators.visitors import VISIT_GAP, assign_visits, summarize_visits
from clickledger.sources import click_csv
from clickledger.sources.layouts import BY_DAY, BucketPartitioning
from clickledger.sources.store import Append, Replace, TableStore, Write
from clickledger.streaming.sinks import (
    merge_changed_partitions,
    write_stream_to_parquet,
    write_stream_to_store,
)
from clickledger.workspace import broadcast_if_small, materialize

# Deliveries received more than this many hours before or after their event time are quarantined in ``set_aside``.
MAX_DELAY_HOURS = 24

CLICK_BUCKETS = BucketPartitioning("click_id", span=1 << 22, count=4096)

DEDUPLICATED_CLICK_COLUMNS = (
    "click_id",
    "received_at",
    "timestamp",
    "user_id",
    "utm_source",
    "utm_campaign",
    "product_price",
    "is_converted",
)


def ingest_click_files(
    file_stream: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each incoming CSV file's clicks to ``clicks`` and its malformed lines to ``rejected_lines``.

    Later files may add new columns, so undeclared columns are collected in the ``other_columns`` map.
    """

    def parse_files(batch_df: DataFrame) -> DataFrame:
        # These are literal paths listed by the stream. Escape special characters so Spark doesn't treat them as globs.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch_df.collect()
        ]
        return click_csv.ClickFiles(file_stream.sparkSession, paths).lines(
            with_others=True
        )

    def build_writes(_: TableStore, lines: DataFrame) -> list[Write]:
        # Populate the cache first. The writes run concurrently, so each would otherwise parse the files itself.
        lines.count()
        return [
            Append("clicks", click_csv.filter_accepted_clicks(lines), BY_DAY),
            Append("rejected_lines", click_csv.rejected_lines(lines)),
        ]

    return [
        write_stream_to_store(
            file_stream,
            root,
            "click_files",
            build_writes,
            interval,
            prepare=parse_files,
        )
    ]


def maintain_daily_traffic(
    deliveries: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update ``daily_traffic``, rewriting only the date partitions present in each batch.

    Late clicks are counted on their event date.
    """

    def merge_counts(existing: DataFrame, batch_counts: DataFrame) -> DataFrame:
        last_received_at = F.max("last_received_at").alias("last_received_at")
        return (
            existing.unionByName(batch_counts)
            .groupBy(*TRAFFIC_GRAIN)
            .agg(*sum_columns("clicks", "late_clicks"), last_received_at)
        )

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        is_late = F.col("received_at").cast("date") > F.col("date")
        extra_aggs = F.count_if(is_late).alias("late_clicks"), F.max(
            "received_at"
        ).alias("last_received_at")
        return [
            merge_changed_partitions(
                store,
                "daily_traffic",
                count_traffic(batch_df, *extra_aggs),
                BY_DAY,
                merge_counts,
            )
        ]

    clicks = with_click_date(deliveries).withColumnRenamed("utm_medium", "channel")
    return [
        write_stream_to_store(
            clicks.select(*TRAFFIC_GRAIN, "received_at"),
            root,
            "daily_traffic",
            build_writes,
            interval,
        )
    ]


def keep_first_deliveries(
    deliveries: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate by ``click_id`` across batches, appending each click's first delivery to ``first_deliveries``."""

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        new_clicks = first_deliveries(batch_df)
        if "first_deliveries" in store:
            click_ids = broadcast_if_small(batch_df.select("click_id").distinct())
            existing_clicks = store.read(
                "first_deliveries", store.parts_touched("first_deliveries", click_ids)
            )
            duplicate_ids = existing_clicks.select("click_id").join(
                click_ids, "click_id", "left_semi"
            )
            new_clicks = new_clicks.join(duplicate_ids, "click_id", "left_anti")
        return [Append("first_deliveries", new_clicks, CLICK_BUCKETS)]

    return [
        write_stream_to_store(
            deliveries.select(*DEDUPLICATED_CLICK_COLUMNS),
            root,
            "first_deliveries",
            build_writes,
            interval,
        )
    ]


def maintain_partner_windows(
    deliveries: DataFrame, partners: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``partner_windows``: clicks, sales and ROI per partner in 24-hour windows that slide every 6 hours.

    Each batch's totals are added to the stored totals, so files may arrive in any order. Every row is either counted
    or quarantined in the ``set_aside`` Parquet directory with a rejection reason.
    """
    group_keys = ("partner_id", "window_start", "date")

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return with_kpis(
            df.groupBy(*group_keys).agg(*sum_columns("clicks", *SALES_MEASURES)),
            ratio_or_null,
            ["roi"],
        )

    def merge_totals(existing: DataFrame, batch_totals: DataFrame) -> DataFrame:
        return aggregate_windows(existing.unionByName(batch_totals))

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        # Treat timestamps as UTC so that windows align with wall-clock time. Look up partners after aggregating, when
        # a skewed source has been reduced to one row per window.
        valid_clicks = with_sales(
            batch_df.filter(
                _timing_rejection_reason().isNull() & all_not_null("utm_source")
            )
        )
        source_windows = (
            valid_clicks.groupBy(
                "utm_source",
                F.window(
                    F.timestamp_micros(to_micros("timestamp")), "24 hours", "6 hours"
                ),
            )
            .agg(F.count("*").alias("clicks"), *sales_agg_exprs())
            .withColumn("window_start", from_micros(F.unix_micros("window.start")))
            .withColumn("date", F.col("window_start").cast("date"))
        )
        batch_totals = aggregate_windows(
            lookup_partner_id(source_windows, partners).filter(
                all_not_null("partner_id")
            )
        )
        return [
            merge_changed_partitions(
                store, "partner_windows", batch_totals, BY_DAY, merge_totals
            )
        ]

    reason = F.coalesce(
        _timing_rejection_reason(), F.when(F.isnull("partner_id"), "unknown_partner")
    )
    flagged_deliveries = lookup_partner_id(
        deliveries, partners, match_nulls=False
    ).withColumn("reason", reason)
    return [
        write_stream_to_store(
            deliveries, root, "partner_windows", build_writes, interval
        ),
        write_stream_to_parquet(
            flagged_deliveries.filter(all_not_null("reason")),
            root,
            "set_aside",
            interval,
        ),
    ]


def maintain_visits(
    deliveries: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Sessionize clicks into visits (see :func:`read_visits`). Deliveries must arrive in ``received_at`` order.

    A visit is appended to ``closed_visits`` once no delivery within the allowed lateness can extend it. Until then its
    clicks are buffered in ``open_clicks``, where a late click can extend it or merge it with another visit. A table is
    used because ``session_window`` state would hold all of a crawler's click ids in a single value.
    """

    def build_writes(store: TableStore, batch_df: DataFrame) -> list[Write]:
        open_clicks = (
            store.read("open_clicks") if "open_clicks" in store else batch_df.limit(0)
        )
        out_of_order_reason = F.when(
            to_micros("timestamp") < _compute_watermark(open_clicks), "out_of_order"
        )
        reason = F.coalesce(
            F.when(F.isnull("user_id"), "missing_user"),
            _timing_rejection_reason(),
            out_of_order_reason,
        )
        visit_clicks = materialize(
            assign_visits(batch_df.filter(reason.isNull()).unionByName(open_clicks))
        )
        is_open = to_micros("visit_end") + VISIT_GAP >= _compute_watermark(visit_clicks)
        return [
            Append("closed_visits", summarize_visits(visit_clicks.filter(~is_open))),
            Replace("open_visits", summarize_visits(visit_clicks.filter(is_open))),
            Replace(
                "open_clicks", visit_clicks.filter(is_open).select(*batch_df.columns)
            ),
            Append(
                "set_aside",
                batch_df.withColumn("reason", reason).filter(all_not_null("reason")),
            ),
        ]

    clicks = deliveries.select(
        "click_id", "user_id", "timestamp", "is_converted", "received_at"
    )
    return [write_stream_to_store(clicks, root, "visits", build_writes, interval)]


def read_visits(store: TableStore) -> DataFrame:
    """Return all visits, both closed and open."""
    return store.read("closed_visits").unionByName(store.read("open_visits"))


def _timing_rejection_reason() -> Column:
    delay = to_micros("received_at") - to_micros("timestamp")
    max_delay = MAX_DELAY_HOURS * HOUR
    return (
        F.when(delay.isNull(), "missing_timestamp")
        .when(delay > max_delay, "too_late")
        .when(delay < -max_delay, "too_early")
    )


def _compute_watermark(clicks: DataFrame) -> Column:
    """Return the earliest event time allowed for later deliveries, in microseconds, or null if ``clicks`` is empty."""
    max_received_micros = clicks.agg(to_micros(F.max("received_at"))).first()[0]
    return F.lit(max_received_micros).cast("long") - MAX_DELAY_HOURS * HOUR
