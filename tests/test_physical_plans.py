"""Physical plan checks for scans and join strategies, which results on small datasets would not reveal."""

from __future__ import annotations

import datetime as dt
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from clickledger.operators import fact, kpis
from clickledger.operators.clicks import current_clicks
from clickledger.operators.ingest import build_warehouse
from clickledger.plans.catalog import QUERIES
from clickledger.sources.click_csv import ClickFiles, rejected_lines
from clickledger.sources.warehouse import read_table, read_warehouse
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

# Queries at risk of using a cross join for a grand total, or an unpartitioned window.
SHUFFLE_PRONE_QUERIES = (
    "daily_traffic",
    "filter_options",
    "partner_leaderboard",
    "partner_efficiency_gaps",
    "partner_revenue_concentration",
    "quality_report",
    "revenue_outliers",
    "plan_vs_actual",
    "approx_audience_overlap",
)


def find_file_scans(df, table_name: str) -> list[str]:
    return [
        line
        for line in physical_plan(df).splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def capture_dataframes(build_df) -> list:
    """Return the result of ``build_df`` and every DataFrame it checkpoints, calls ``first`` on or writes to Parquet."""
    with (
        patch.object(
            DataFrame, "checkpoint", autospec=True, side_effect=DataFrame.checkpoint
        ) as checkpoint_spy,
        patch.object(
            DataFrame, "first", autospec=True, side_effect=DataFrame.first
        ) as first_spy,
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        result_df = build_df()
    intermediate_dfs = [
        call.args[0]
        for call in checkpoint_spy.call_args_list + first_spy.call_args_list
    ]
    return [
        result_df,
        *intermediate_dfs,
        *(call.args[0]._df for call in write_spy.call_args_list),
    ]


@pytest.mark.parametrize("name", SHUFFLE_PRONE_QUERIES)
def test_plans_have_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, awkward_dir, name
):
    for df in capture_dataframes(lambda: QUERIES[name](spark, awkward_dir)):
        plan = physical_plan(df)
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\(\S+ (ASC|DESC)|windowspecdefinition\(specifiedwindowframe",
            plan,
        )


def test_fact_date_filter_is_pushed_down_to_both_scans(spark, awkward_dir):
    fact_df = fact.filter_dates(
        fact.build_aggregated_fact(read_warehouse(spark, awkward_dir)),
        dt.date(2025, 4, 1),
    )
    for table in ("traffic", "conversions"):
        (scan,) = find_file_scans(fact_df, table)
        assert "GreaterThanOrEqual(date,2025-04-01)" in scan


def test_review_period_bounds_are_pushed_down_to_every_fact_scan(spark, awkward_dir):
    dfs = capture_dataframes(
        lambda: QUERIES["fact_in_review_period"](spark, awkward_dir)
    )
    scans = [
        scan
        for df in dfs
        for table in ("traffic", "conversions")
        for scan in find_file_scans(df, table)
    ]
    assert len(scans) == 4
    assert all(
        "GreaterThanOrEqual(date,2025-04-01), LessThanOrEqual(date,2025-06-30)" in scan
        for scan in scans
    )


def test_build_warehouse_scans_click_log_once(spark, awkward_dir):
    dfs = capture_dataframes(
        lambda: build_warehouse(read_table(spark, awkward_dir, "click_log")).traffic
    )
    assert sum(len(find_file_scans(df, "click_log")) for df in dfs) == 1


def test_dashboard_refresh_scans_traffic_once(spark, awkward_dir):
    dfs = capture_dataframes(lambda: QUERIES["dashboard_refresh"](spark, awkward_dir))
    assert sum(len(find_file_scans(df, "traffic")) for df in dfs) == 1


def test_daily_trend_reads_only_traffic_join_keys_and_does_not_force_broadcast(
    spark, awkward_dir
):
    trend_df = kpis.daily_trend(
        fact.build_aggregated_fact(read_warehouse(spark, awkward_dir))
    )
    assert find_file_scans(trend_df, "traffic")[0].endswith(
        "struct<campaign_id:bigint,date:date>"
    )
    assert "Broadcast" not in physical_plan(trend_df)


def test_filter_options_reuses_exchange_to_scan_traffic_once(spark, awkward_dir):
    options_df = fact.filter_options(read_warehouse(spark, awkward_dir))
    options_df.collect()
    assert (
        "ReusedExchange" in options_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplication_prunes_unused_columns(spark, awkward_dir):
    (scan,) = find_file_scans(
        current_clicks(
            read_table(spark, awkward_dir, "click_log"), "user_id", "utm_source"
        ),
        "click_log",
    )
    assert "referrer_url" not in scan


def test_quarantine_scans_once_for_malformed_lines_and_once_for_duplicate_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("timestamp\n")
    assert (
        physical_plan(rejected_lines(ClickFiles(spark, str(tmp_path)).lines())).count(
            "FileScan text"
        )
        == 2
    )
