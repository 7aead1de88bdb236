"""Queries that replay stored tables through a streaming job in micro-batches and return its output table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.columns import cast_decimals_to_double, total
from clickledger.functions.wallclock import to_micros
from clickledger.operators.fact import MEASURES, SALES_MEASURES
from clickledger.plans.inputs import (
    click_log,
    restore_click_files,
    create_scratch_warehouse,
)
from clickledger.schemas import Warehouse
from clickledger.session import clone_session
from clickledger.sources.click_csv import read_clicks
from clickledger.sources.files import HadoopFileSystem
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import read_table, read_warehouse
from clickledger.streaming import clicks, warehouse
from clickledger.streaming.feeds import (
    REPLAY_BATCHES,
    ReplaySource,
    await_all,
    replay,
    read_click_file_stream,
)
from clickledger.workspace import new_scratch_path


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw click files in micro-batches and aggregate the clicks by file and date."""
    landing_dir = restore_click_files(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    files_per_batch = math.ceil(
        len(HadoopFileSystem(spark).names(landing_dir)) / REPLAY_BATCHES
    )
    await_all(
        clicks.ingest_click_files(
            read_click_file_stream(spark, landing_dir, files_per_batch), root
        )
    )
    store = TableStore(spark, root)
    # With no input files, no micro-batch runs and the table is never created.
    clicks_df = (
        store.read("clicks") if "clicks" in store else read_clicks(spark, landing_dir)
    )
    daily_totals = clicks_df.groupBy("file_name", "date").agg(
        F.count("*").alias("clicks"),
        F.count_distinct("utm_source").alias("sources"),
        total("product_price").alias("price_total"),
    )
    return cast_decimals_to_double(daily_totals)


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the click stream into daily counts of total and late-arriving clicks."""
    return _replay_clicks(spark, data_dir, clicks.maintain_daily_traffic).read(
        "daily_traffic"
    )


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream, keeping the first delivery of each click."""
    return cast_decimals_to_double(
        _replay_clicks(spark, data_dir, clicks.keep_first_deliveries).read(
            "first_deliveries"
        )
    )


def stream_partner_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, sales and ROI per partner over 24-hour sliding windows."""
    # Spark never coalesces state partitions and checkpoints each one in every micro-batch, so use one per core.
    spark = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    )
    partners = read_table(spark, data_dir, "partners")
    store = _replay_clicks(
        spark,
        data_dir,
        lambda stream, root: clicks.maintain_partner_windows(stream, partners, root),
    )
    windows = store.read("partner_windows").select(
        "partner_id", "window_start", "clicks", *SALES_MEASURES, "roi"
    )
    return cast_decimals_to_double(windows)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks into visits using a 30-minute inactivity gap."""
    return clicks.read_visits(_replay_clicks(spark, data_dir, clicks.maintain_visits))


def stream_conversions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the conversions change feed in micro-batches and return the totals per campaign."""
    root = create_scratch_warehouse(spark, data_dir, "conversions").root
    replay(
        [_replay_source_by_id(spark, data_dir, "conversion_updates")],
        lambda feed: warehouse.apply_change_feed(feed, root),
    )
    return cast_decimals_to_double(TableStore(spark, root).read("campaign_totals"))


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming traffic and conversion rows with invalid values, nulls or an unknown campaign."""
    return spark.read.parquet(
        f"{_replay_warehouse(spark, data_dir, warehouse.raise_quality_alerts)}/quality_alerts"
    )


def stream_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally from separate traffic and conversions streams."""
    root = _replay_warehouse(spark, data_dir, warehouse.maintain_fact)
    fact = cast_decimals_to_double(warehouse.read_fact(TableStore(spark, root)))
    return fact.select(
        "traffic_id",
        "conversion_id",
        "date",
        "campaign_id",
        "partner_name",
        "vertical",
        *MEASURES,
    )


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each campaign's cumulative commission first reached 80% and 100% of its budget."""
    plans = read_table(spark, data_dir, "campaign_plans")
    root = new_scratch_path(spark, "stream")
    source = _replay_source_by_id(spark, data_dir, "conversions")
    replay([source], lambda sales: warehouse.maintain_budget_alerts(sales, plans, root))
    return cast_decimals_to_double(TableStore(spark, root).read("budget_alerts"))


def _replay_source_by_id(
    spark: SparkSession, data_dir: str, table: str
) -> ReplaySource:
    df = read_table(spark, data_dir, table)
    return ReplaySource(table, df, F.col(df.columns[0]))


def _replay_clicks(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], Sequence[StreamingQuery]],
) -> TableStore:
    root = new_scratch_path(spark, "stream")
    replay(
        [
            ReplaySource(
                "click_log", click_log(spark, data_dir), to_micros("received_at")
            )
        ],
        lambda stream: job(stream, root),
    )
    return TableStore(spark, root)


def _replay_warehouse(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, str], Sequence[StreamingQuery]],
) -> str:
    tables = read_warehouse(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    sources = [
        _replay_source_by_id(spark, data_dir, table)
        for table in ("traffic", "conversions")
    ]
    replay(
        sources,
        lambda traffic, sales: job(
            tables._replace(traffic=traffic, conversions=sales), root
        ),
    )
    return root
