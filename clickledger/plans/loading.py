"""Queries that load, publish and update a warehouse. Each runs its job on a scratch copy and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    cast_decimals_to_double,
    all_not_null,
    sum_columns,
    fill_nulls_with_zero,
)
from clickledger.jobs import backfill, loading, maintenance, merging
from clickledger.operators.fact import MEASURES, SALES_MEASURES, TRAFFIC_MEASURES
from clickledger.operators.integrity import profile_file_columns
from clickledger.operators.lookups import join_campaigns_to_partners
from clickledger.plans.inputs import restore_click_files, create_scratch_warehouse
from clickledger.schemas import Warehouse
from clickledger.sources.click_csv import CLICK_COLUMNS, read_clicks
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import read_table, read_warehouse
from clickledger.workspace import new_scratch_path


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the raw click files and return totals per campaign."""
    root = new_scratch_path(spark, "warehouse")
    loading.refresh_warehouse(spark, restore_click_files(spark, data_dir), root)
    tables = read_warehouse(spark, root)
    dim_columns = (
        "campaign_id",
        "partner_id",
        "partner_name",
        "campaign_name",
        "vertical",
        "landing_page_variant",
    )
    return _with_campaign_totals(
        join_campaigns_to_partners(tables.campaigns, tables.partners).select(
            *dim_columns
        ),
        tables,
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click log into all four tables in a single commit and return totals per campaign."""
    store = create_scratch_warehouse(spark, data_dir, *Warehouse._fields)
    max_existing_id = store.read("campaigns").agg(F.max("campaign_id")).scalar()
    merging.load_clicks(
        store, read_table(spark, data_dir, "click_log"), batch_id="click_log"
    )
    tables = read_warehouse(spark, store.root)
    is_new = F.coalesce(F.col("campaign_id") > max_existing_id, F.lit(True)).alias(
        "is_new"
    )
    with_partner = tables.campaigns.join(tables.partners, "partner_id", "left")
    campaigns = with_partner.select(
        "campaign_id", "partner_id", "partner_name", "campaign_name", is_new
    )
    return _with_campaign_totals(campaigns, tables).drop("impressions")


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the warehouse that satisfies its key constraints and return the action taken for each row."""
    store = maintenance.repair_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    join_keys = F.lit("conversions").alias("table_name"), F.col("conversion_id").alias(
        "id"
    )
    sales = store.read("conversions").select(*join_keys, *SALES_MEASURES)
    return cast_decimals_to_double(
        store.read("id_map").join(sales, ["table_name", "id"], "left")
    )


def click_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw click files into typed rows with a click date, regardless of each file's column order."""
    clicks = read_clicks(spark, restore_click_files(spark, data_dir))
    leading_columns = [
        "file_name",
        "click_id",
        "user_id",
        "session_id",
        "timestamp",
        "date",
    ]
    return cast_decimals_to_double(
        clicks.select(
            *leading_columns,
            *[name for name in CLICK_COLUMNS if name not in leading_columns],
        )
    )


def click_csv_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the raw click files into one table with a merged schema and profile each file's string columns."""
    store = loading.consolidate_click_files(
        spark, restore_click_files(spark, data_dir), new_scratch_path(spark, "clicks")
    )
    return profile_file_columns(store.read("clicks"), store.read("file_columns"))


def click_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, incomplete and malformed lines in each raw click file. Malformed lines are quarantined."""
    return loading.validate_click_files(
        spark,
        restore_click_files(spark, data_dir),
        new_scratch_path(spark, "validation"),
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables, read them back and return row, null and distinct counts per column."""
    return loading.publish_warehouse(
        read_warehouse(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click log, returning the latest record and delivery count for each click."""
    raw_clicks = read_table(spark, data_dir, "click_log")
    return cast_decimals_to_double(
        loading.clean_click_log(raw_clicks, new_scratch_path(spark, "clean-clicks"))
    )


def conversions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending inserts to conversions and return the table with new rows flagged."""
    store = create_scratch_warehouse(spark, data_dir, "conversions")
    merging.append_conversions(
        store, read_table(spark, data_dir, "conversion_updates"), batch_id="pending"
    )
    conversions = store.read("conversions")
    with_batch_id = conversions.join(
        store.read("appended_conversions"), "conversion_id", "left"
    )
    return cast_decimals_to_double(
        with_batch_id.select(
            *conversions.columns, all_not_null("batch_id").alias("appended")
        )
    )


def conversions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending changes into conversions and return each row with its last applied update ID."""
    store = create_scratch_warehouse(spark, data_dir, "conversions")
    merging.upsert_conversions(store, read_table(spark, data_dir, "conversion_updates"))
    applied_changes = store.read("applied_changes").select(
        "conversion_id", F.col("update_id").alias("last_update_id")
    )
    return cast_decimals_to_double(
        store.read("conversions").join(applied_changes, "conversion_id", "left")
    )


def traffic_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click log into traffic and mark each row as kept, updated or inserted."""
    store = create_scratch_warehouse(
        spark, data_dir, "partners", "campaigns", "traffic"
    )
    merging.merge_traffic(
        store, read_table(spark, data_dir, "click_log"), batch_id="click_log"
    )
    return _read_with_merge_actions(store, "traffic", "traffic_id")


def conversions_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click log's observed sales into conversions and mark each row as kept, updated or inserted."""
    store = create_scratch_warehouse(
        spark, data_dir, "partners", "campaigns", "conversions"
    )
    merging.merge_conversions(
        store, read_table(spark, data_dir, "click_log"), batch_id="click_log"
    )
    return cast_decimals_to_double(
        _read_with_merge_actions(store, "conversions", "conversion_id")
    )


def dimensions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new partners and campaigns from the click log and return all rows of both dimensions."""
    store = create_scratch_warehouse(spark, data_dir, "partners", "campaigns")
    original_tables = {table: store.read(table) for table in store.tables}
    merging.register_dimensions(store, read_table(spark, data_dir, "click_log"))

    def read_dimension(table: str, id_column: str, name_column: str) -> DataFrame:
        max_existing_id = original_tables[table].agg(F.max(id_column)).scalar()
        return store.read(table).select(
            F.lit(table).alias("table_name"),
            F.col(id_column).alias("id"),
            "partner_id",
            F.col(name_column).alias("name"),
            F.coalesce(F.col(id_column) > max_existing_id, F.lit(True)).alias("is_new"),
        )

    partners = read_dimension("partners", "partner_id", "partner_name")
    return partners.unionByName(
        read_dimension("campaigns", "campaign_id", "campaign_name")
    )


def partner_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily partner table in two runs: the first stops after one month and the second resumes."""
    root = new_scratch_path(spark, "backfill")
    backfill.backfill_partner_days(spark, data_dir, root, max_months=1)
    backfill.backfill_partner_days(spark, data_dir, root)
    return cast_decimals_to_double(TableStore(spark, root).read(backfill.TABLE))


def _with_campaign_totals(campaigns: DataFrame, tables: Warehouse) -> DataFrame:
    def sum_by_campaign(
        df: DataFrame, count_column: str, measures: tuple[str, ...]
    ) -> DataFrame:
        return df.groupBy("campaign_id").agg(
            F.count("*").alias(count_column), *sum_columns(*measures)
        )

    totals = campaigns.join(
        sum_by_campaign(tables.traffic, "traffic_rows", TRAFFIC_MEASURES),
        "campaign_id",
        "left",
    )
    totals = totals.join(
        sum_by_campaign(tables.conversions, "conversion_rows", SALES_MEASURES),
        "campaign_id",
        "left",
    )
    agg_columns = ("traffic_rows", "conversion_rows", *MEASURES)
    return cast_decimals_to_double(
        totals.select(*campaigns.columns, *agg_columns).withColumns(
            fill_nulls_with_zero(*agg_columns)
        )
    )


def _read_with_merge_actions(
    store: TableStore, table: str, id_column: str
) -> DataFrame:
    actions = store.read(f"{table}_changes").select(id_column, "action")
    return store.read(table).join(actions, id_column, "left").fillna({"action": "kept"})
