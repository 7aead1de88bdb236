"""Tests for KPIs, segments, quality checks and the stakeholder report against hand-calculated results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickledger.operators import insights, kpis, quality, report
from clickledger.operators.fact import (
    build_aggregated_fact,
    filter_dates,
    filter_verticals,
    build_performance_fact,
)
from clickledger.operators.integrity import find_key_violations
from clickledger.sources.warehouse import read_warehouse
from tests.support import assert_same_rows, collect_sorted_rows, warehouse

# Name, impressions, clicks, orders, revenue and commission.
EDGE_CASES = [
    ("bad_clicks", 0, 3, 0, 0, 0),
    ("edge_high", 100, 10, 1, 50, 10),
    ("edge_low", 100, 10, 1, 20, 10),
    ("free", 100, 5, 1, 30, 0),
    ("no_sales", 500, 10, 0, 0, 0),
    ("no_traffic", 0, 0, 0, 0, 0),
    ("normal", 1000, 20, 2, 100, 25),
    ("refund", 100, 4, 1, -40, -10),
]


def make_single_day_warehouse(spark, rows):
    """Build a single-day warehouse with one partner, campaign and landing page variant per input row."""
    indexed_rows = list(enumerate(rows))
    return warehouse(
        spark,
        partners=[(i, row[0], "Tech") for i, row in indexed_rows],
        campaigns=[
            (i, i, "spring", None, None, None, row[0]) for i, row in indexed_rows
        ],
        traffic=[
            (i, i, "2025-01-01", "Mobile", "Email", *row[1:3])
            for i, row in indexed_rows
        ],
        conversions=[(i, i, "2025-01-01", *row[3:]) for i, row in indexed_rows],
    )


@pytest.fixture(scope="module")
def fact(spark):
    return build_performance_fact(
        make_single_day_warehouse(spark, EDGE_CASES)
    ).checkpoint()


def test_partner_variant_and_overall_kpis_handle_division_by_zero_differently(fact):
    partner_rois = collect_sorted_rows(
        kpis.partner_performance(fact), "partner_name", "roi"
    )
    assert [roi for _, roi in partner_rois] == [0, 4, 1, math.inf, 0, 0, 3, 3]
    variant_cvrs = collect_sorted_rows(
        kpis.compute_variant_performance(fact), "landing_page_variant", "cvr"
    )
    assert [cvr for _, cvr in variant_cvrs] == [0, 0.1, 0.1, 0.2, 0, None, 0.1, 0.25]
    for name in ("free", "refund"):
        assert (
            kpis.compute_overall_kpis(
                fact.filter(F.col("partner_name") == name)
            ).first()["roi"]
            == 0
        )


def test_roi_segment_thresholds_are_exclusive(fact):
    perf_df = kpis.partner_performance(fact)
    assert collect_sorted_rows(insights.underperformers(perf_df), "partner_name") == [
        ("bad_clicks",),
        ("no_sales",),
        ("no_traffic",),
    ]
    assert collect_sorted_rows(insights.high_potential(perf_df), "partner_name") == [
        ("free",)
    ]
    assert collect_sorted_rows(
        insights.roi_segment_counts(perf_df, below=3.5, above=0.5)
    ) == [(6, 5)]
    assert collect_sorted_rows(
        insights.top_by_roi(perf_df), "rank", "partner_name"
    ) == [(1, "free"), (2, "edge_high"), (3, "normal")]


def test_roi_thresholds_detect_differences_beyond_double_precision(spark):
    rows = [("just_below", 1, 1, 1, "2000000000000.00", "1000000000000.000001")]
    perf_df = kpis.partner_performance(
        build_aggregated_fact(make_single_day_warehouse(spark, rows))
    )
    assert collect_sorted_rows(insights.underperformers(perf_df), "roi") == [(1.0,)]


def test_quality_report_lists_findings_in_order_with_messages(fact):
    assert collect_sorted_rows(
        quality.quality_report(fact), "seq", "severity", "message"
    ) == [
        (1, "CRITICAL", "Found 1 rows where Clicks > Impressions."),
        (2, "CRITICAL", "Found 1 rows with negative Revenue or Commission."),
    ]
    flagged_df = quality.flag_critical_rows(fact)
    clean_df = flagged_df.filter("verdict = 'clean'")
    quarantined_df = flagged_df.filter("verdict = 'quarantined'")
    assert collect_sorted_rows(quality.quality_report(clean_df)) == [
        (0, "PASSED", "all", 0, "All data quality checks passed.")
    ]
    assert clean_df.count() + quarantined_df.count() == len(EDGE_CASES)


def test_nan_counts_as_missing_and_is_excluded_from_outlier_detection(spark):
    df = spark.sql(
        "select explode(array_repeat(10d, 10) || array(1000d, double('nan'), null)) as revenue"
    )
    assert collect_sorted_rows(quality.missing_values(df)) == [(2,)]
    assert collect_sorted_rows(quality.revenue_outliers(df), "revenue") == [(1000,)]


@pytest.mark.parametrize(
    ("revenues", "outliers"),
    [
        ([10] * 10 + [1000], 1),
        ([10] * 9 + [1000] + [0, -5] * 10, 0),
        ([100] * 17 + ["99.9", "100.1"], 0),
        (["0.1"] * 30, 0),
        ([10], 0),
    ],
    ids=[
        "just over",
        "zeros and refunds don't count",
        "exactly three",
        "no spread",
        "one row",
    ],
)
def test_outliers_strictly_exceed_three_sample_standard_deviations(
    spark, revenues, outliers
):
    tables = make_single_day_warehouse(
        spark, [("p", 1, 1, 1, revenue, 0) for revenue in revenues]
    )
    assert quality.find_warehouse_revenue_outliers(tables).count() == outliers


@pytest.mark.parametrize("attribution", ["repeat", "once"])
def test_aggregated_fact_totals_match_full_fact(spark, awkward_dir, attribution):
    tables = read_warehouse(spark, awkward_dir)
    aggregated_df = build_aggregated_fact(tables, attribution)
    full_df = build_performance_fact(tables, attribution)
    for summarise in (kpis.totals, kpis.partner_performance):
        assert_same_rows(summarise(aggregated_df), summarise(full_df))


def test_warehouse_quality_report_matches_full_fact_report(spark, awkward_dir):
    tables = read_warehouse(spark, awkward_dir)
    findings = collect_sorted_rows(quality.build_warehouse_quality_report(tables))
    assert len(findings) == len(quality.CHECKS)
    assert findings == collect_sorted_rows(
        quality.quality_report(build_performance_fact(tables))
    )


def test_reports_avoid_join_fan_out_on_skewed_campaign_day(spark):
    base_tables = make_single_day_warehouse(spark, [("hot", 10, 1, 1, 2, 1)])
    exploded_ids = F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    skewed_tables = base_tables._replace(
        traffic=base_tables.traffic.withColumn("traffic_id", exploded_ids),
        conversions=base_tables.conversions.withColumn("conversion_id", exploded_ids),
    )
    assert collect_sorted_rows(
        kpis.totals(build_aggregated_fact(skewed_tables)), "clicks", "revenue"
    ) == [(4 * 10**10, Decimal(8 * 10**10))]
    assert collect_sorted_rows(
        quality.build_warehouse_quality_report(skewed_tables), "severity"
    ) == [("PASSED",)]


def test_unknown_attribution_is_rejected(spark):
    with pytest.raises(ValueError, match="attribution"):
        build_performance_fact(warehouse(spark), "twice")


def test_filters_keep_all_rows_by_default_and_none_for_empty_list(spark):
    values = "(date'2025-01-01', 'Tech'), (date'2025-01-02', 'Home'), (null, null)"
    df = spark.sql(f"select * from values {values} as t(date, vertical)")
    day = dt.date(2025, 1, 2)
    assert [
        filter_dates(df, *bounds).count()
        for bounds in [(), (day,), (None, day), (day, day)]
    ] == [3, 1, 2, 1]
    assert [
        filter_verticals(df, names).count()
        for names in (None, [], ["Tech"], ["Tech", None])
    ] == [3, 0, 1, 2]


def test_duplicate_ids_are_key_violations(spark):
    tables = warehouse(spark, partners=[(1, "a"), (1, "b")], traffic=[(7,), (7,), (7,)])
    violations = collect_sorted_rows(find_key_violations(tables))
    assert violations == [
        ("partners", "duplicate_id", "1", 2),
        ("traffic", "duplicate_id", "7", 3),
    ]


def test_stakeholder_report_renders_expected_markdown(spark):
    partner_sales = [
        ("p1", 12, "79.95", "22.91"),
        ("p2", 13, "59.99", "14.52"),
        ("p3", 6, "25.99", "6.84"),
    ]
    partner_sales.append(("p4|x", 2, "25.99", "5.25"))
    rows = [
        (name, 1000, clicks, 1, *amounts) for name, clicks, *amounts in partner_sales
    ]
    rows += [(f"z{i:02}", 1000, 1, 0, 0, 0) for i in range(1, 63)]
    report_df = report.build_stakeholder_report(
        build_aggregated_fact(make_single_day_warehouse(spark, rows)),
        dt.datetime(2025, 7, 1, 8, 5),
    )
    assert [
        markdown for _, _, markdown in collect_sorted_rows(report_df) if markdown
    ] == [
        "# Affiliate programme report",
        "Generated on 2025-07-01 08:05:00",
        "## Summary",
        "- Revenue: $191.92",
        "- Commission paid: $49.52",
        "- ROI: 287.6%",
        "- Orders: 4",
        "## Partners to scale",
        "- p1 (revenue $79.95, ROI 2.49)",
        "- p2 (revenue $59.99, ROI 3.13)",
        "## Partners to review",
        "Partners with an ROI below 1: 62",
        "- z01",
        "- z02",
        "- z03",
        "## Leaderboard",
        "| Partner | Revenue | ROI | EPC |",
        "| --- | ---: | ---: | ---: |",
        "| p1 | $79.95 | 2.49 | $6.66 |",
        "| p2 | $59.99 | 3.13 | $4.61 |",
        "| p3 | $25.99 | 2.80 | $4.33 |",
        "| p4\\|x | $25.99 | 3.95 | $12.99 |",
        "| z01 | $0.00 | 0.00 | $0.00 |",
    ]
