"""Tests for campaign plans, commission statements and budgets against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clickledger.operators import enrichment, finance, planning, trends
from tests.support import collect_sorted_rows, table, warehouse


def make_sales_warehouse(spark, sales):
    """Build a warehouse from (partner_id, date, revenue, commission) rows, with one campaign per partner."""
    partner_ids = {partner_id for partner_id, *_ in sales}
    return warehouse(
        spark,
        partners=[(partner_id, f"p{partner_id}", "Tech") for partner_id in partner_ids],
        campaigns=[(partner_id, partner_id) for partner_id in partner_ids],
        conversions=[
            (i, partner_id, day, 1, *amounts)
            for i, (partner_id, day, *amounts) in enumerate(sales)
        ],
    )


def test_campaign_projection_applies_weekend_uplift(spark):
    friday, monday = "2024-01-05", "2024-01-08"
    date_ranges = {1: (friday, monday), 2: (monday, friday), 3: (friday, monday)}
    campaigns_df = table(
        spark,
        "campaigns",
        [(i, 1, "c", None, *bounds, "B") for i, bounds in date_ranges.items()],
    )
    plans = [
        (i, impressions, "0.025", "0.04", 10, "0.2")
        for i, impressions in ((1, 1000), (2, 1000), (3, 10))
    ]
    projection_df = planning.project_campaign_plans(
        table(spark, "campaign_plans", plans), campaigns_df
    )
    weekday = (1000, 25, 1.15, 17.25, 3.45)
    weekend = (1200, 30, 1.38, 20.70, 4.14)
    assert [
        tuple(map(float, row[2:])) for row in collect_sorted_rows(projection_df)
    ] == [weekday, weekend, weekend, weekday]


def test_commission_is_computed_from_unrounded_revenue(spark):
    df = spark.sql(
        "select 0.000333 as expected_orders, 15.01 as aov, 1.0004 as commission_rate"
    )
    assert collect_sorted_rows(
        planning.project_revenue(df), "revenue", "commission_paid"
    ) == [(0, Decimal("0.01"))]


def test_negative_balance_carries_forward_across_inactive_months(spark):
    commissions = {
        "2025-01-15": "10.005",
        "2025-02-15": "-30",
        "2025-05-15": "12",
        "2025-06-15": "20",
    }
    tables = make_sales_warehouse(
        spark, [(1, day, 0, amount) for day, amount in commissions.items()]
    )
    statements_df = finance.build_commission_statements(
        tables.conversions, tables.campaigns
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            statements_df, "month", "carried_in", "payable", "carried_out"
        )
    ] == [
        (0, Decimal("10.01"), 0),
        (0, 0, -30),
        (-30, 0, -18),
        (-18, 2, 0),
    ]


@pytest.mark.parametrize(
    ("first", "second", "is_core"),
    [("80.00", "20.00", False), ("80.03", "20.01", True)],
)
def test_core_partner_cutoff_uses_exact_revenue_share(spark, first, second, is_core):
    tables = make_sales_warehouse(spark, [(1, None, first, 0), (2, None, second, 0)])
    ranked_df = finance.compute_revenue_concentration(
        tables.conversions, tables.campaigns
    )
    assert collect_sorted_rows(ranked_df, "rank", "is_core") == [
        (1, True),
        (2, is_core),
    ]


@pytest.mark.parametrize(
    ("losing_spend", "expected"),
    [(10, [20, 200 / 3, 100 / 3, 0]), (500, [20, 100, 100, 0])],
    ids=["the budget is used up", "everyone is capped"],
)
def test_budget_is_reallocated_to_high_roi_partners_capped_at_double_spend(
    spark, losing_spend, expected
):
    sales = [
        (1, None, 1010, 10),
        (2, None, 150, 50),
        (3, None, 100, 50),
        (4, None, 0, losing_spend),
    ]
    allocations = collect_sorted_rows(
        finance.reallocate_budget(make_sales_warehouse(spark, sales)),
        "partner_id",
        "allocation",
    )
    assert [amount for _, amount in allocations] == pytest.approx(expected)


def test_missing_month_resets_segment_streak(spark):
    tables = make_sales_warehouse(
        spark, [(1, day, 10, 10) for day in ("2024-12-31", "2025-01-01", "2025-03-01")]
    )
    monthly_segments = collect_sorted_rows(
        trends.compute_segment_migration(tables.conversions, tables.campaigns)
    )
    assert [row[3:] for row in monthly_segments] == [
        ("low", None, 1),
        ("low", "low", 2),
        ("low", None, 1),
    ]


@pytest.mark.parametrize(
    ("operator", "unknown", "result"),
    [
        (planning.project_clicks, "ctr", "clicks"),
        (planning.variant_uplift, "cvr", "expected_orders"),
        (planning.project_revenue, "aov", "revenue"),
        (planning.project_revenue, "commission_rate", "commission_paid"),
        (lambda df: enrichment.estimate_impressions(df, "ctr"), "ctr", "impressions"),
    ],
)
def test_null_rate_propagates_to_result(spark, operator, unknown, result):
    rates = {"ctr": "0.1", "cvr": "0.1", "aov": 20, "commission_rate": "0.1"} | {
        unknown: None
    }
    input_exprs = (
        "1000L as impressions",
        "100L as clicks",
        "10 as expected_orders",
        "'B' as landing_page_variant",
    )
    assert collect_sorted_rows(
        operator(table(spark, "campaign_plans", [rates]).selectExpr("*", *input_exprs)),
        result,
    ) == [(None,)]
