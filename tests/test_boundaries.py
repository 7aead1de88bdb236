"""Boundary-value tests for complex queries, with hand-calculated expected results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from clickledger.plans.catalog import QUERIES
from tests.support import collect_sorted_rows, write_data_dir

MONDAY = dt.datetime(2025, 6, 2)
MICROSECOND, WEEK = 1e-6, 168 * 3600
ONE_CAMPAIGN = {"partners": [(1, "alpha", "Tech")], "campaigns": [(1, 1)]}


def day(offset: int) -> dt.date:
    return MONDAY.date() + dt.timedelta(offset)


def clicks(*rows: tuple) -> list[dict]:
    """Build click records from (user/session ID, seconds since Monday 00:00, UTM source/medium, price if converted)."""
    return [
        {
            "click_id": click_id,
            "user_id": user_id,
            "session_id": user_id,
            "utm_source": utm_tag,
            "utm_medium": utm_tag,
        }
        | {
            "timestamp": MONDAY + dt.timedelta(seconds=offset_seconds),
            "received_at": MONDAY,
        }
        | {"is_converted": bool(price), "product_price": price}
        for click_id, (user_id, offset_seconds, utm_tag, price) in enumerate(rows)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_data_dir(tmp_path, **tables))
    )


def test_attribution_window_is_exactly_168_hours(answer):
    touches = [
        ("u", -MICROSECOND, "stale", None),
        ("u", 0, "first", None),
        ("u", 5, "last", None),
    ]
    log = clicks(*touches, ("u", WEEK, "last", 30))
    assert answer("multi_touch_attribution", click_log=log) == [
        ("first", 1, 30, 0, 10),
        ("last", 2, 0, 30, 20),
    ]


def test_median_averages_middle_values_for_even_session_count(answer):
    entry_clicks = [(session_id, 0, "entry", None) for session_id in "abcd"]
    log = clicks(
        *entry_clicks,
        ("b", 10, "other", 5),
        ("c", 25, "other", None),
        ("d", 900, "other", None),
    )
    assert answer("session_funnel", click_log=log) == [("entry", 4, 7, 3, 1, 17.5)]


def test_burst_requires_ten_clicks_within_sixty_seconds_inclusive(answer):
    log = clicks(
        *[(user_id, 0, "s", None) for user_id in "ab" * 9],
        ("a", 60, "s", None),
        ("b", 60 + MICROSECOND, "s", None),
    )
    assert answer("click_burst_detection", click_log=log) == [("s", 20, 1, 1, 0.05)]


def test_cohort_week_ends_on_sunday_at_midnight(answer):
    log = clicks(
        ("a", WEEK - MICROSECOND, "mail", None),
        ("a", WEEK, "ads", 5),
        ("b", 0, "mail", None),
    )
    expected = [(day(0), "mail", 0, 2, 2, 0, 1.0), (day(0), "mail", 1, 2, 1, 1, 0.5)]
    assert answer("visitor_cohort_retention", click_log=log) == expected


def test_cube_allocates_sales_by_clicks_and_distinguishes_nulls_from_subtotals(answer):
    traffic = [
        (n, 1, day(0), device, "Email", 10, n)
        for n, device in ((0, "Tablet"), (1, None), (3, "Mobile"))
    ]
    cube = answer(
        "device_channel_cube",
        **ONE_CAMPAIGN,
        traffic=traffic,
        conversions=[(1, 1, day(0), 2, 100, 20)],
    )
    assert len(cube) == 12 and [row for row in cube if row[0] in (5, 7)] == [
        (5, None, None, None, 1, 0.5, 25, 5, 25),
        (5, None, "Mobile", None, 3, 1.5, 75, 15, 25),
        (7, None, None, None, 4, 2, 100, 20, 25),
    ]


def test_welch_t_statistic_with_two_campaigns_per_variant(answer):
    variant_orders = list(enumerate([("A", 1), ("A", 3), ("B", 5), ("B", 7), ("b", 8)]))
    result = answer(
        "variant_significance",
        partners=ONE_CAMPAIGN["partners"],
        campaigns=[
            {"campaign_id": n, "partner_id": 1, "landing_page_variant": variant}
            for n, (variant, _) in variant_orders
        ],
        traffic=[
            {"traffic_id": n, "campaign_id": n, "clicks": 8} for n, _ in variant_orders
        ],
        conversions=[(n, n, day(0), orders) for n, (_, orders) in variant_orders],
    )
    expected_stats = (
        2,
        2,
        0.25,
        0.75,
        2.0,
        pytest.approx(0.5 / math.sqrt(1 / 64 + 1 / 64)),
        True,
    )
    assert result == [(None, *expected_stats), ("Tech", *expected_stats)]


def test_rolling_windows_span_exactly_7_and_28_calendar_days(answer):
    sales = [
        (n, 1, day(n), 1, revenue, 0)
        for n, revenue in ((0, 1), (6, 2), (7, 4), (27, 8), (28, 16))
    ]
    windows = answer("partner_rolling_kpis", **ONE_CAMPAIGN, conversions=sales)
    assert [row[4] for row in windows if row[2] == 7] == [1, 3, 6, 8, 24]
    assert [row[4] for row in windows if row[2] == 28] == [1, 3, 7, 15, 30]


def test_anomaly_requires_7_baseline_days_in_last_28_and_z_score_above_3(answer):
    baseline = list(enumerate([9, 9, 9, 10, 11, 11, 11]))
    latest_by_partner = {1: (28, "13.01"), 2: (28, "13.00"), 3: (29, "99")}
    daily_rows = [
        (partner, day(n), 1, revenue)
        for partner, latest in latest_by_partner.items()
        for n, revenue in [*baseline, latest]
    ]
    sales = [
        (conversion_id, *values) for conversion_id, values in enumerate(daily_rows)
    ]
    anomalies = answer(
        "partner_daily_anomalies",
        campaigns=[(n, n) for n in latest_by_partner],
        conversions=sales,
    )
    assert anomalies == [(1, day(28), 13.01, 7, 10, pytest.approx(3.01))]


def test_plan_vs_actual_covers_campaign_start_to_latest_traffic_date(answer):
    result = answer(
        "plan_vs_actual",
        campaigns=[(1, 1, None, None, day(4), day(30), "A")],
        campaign_plans=[(1, 1000, "0.01", "0.1", 20, "0.25", 40)],
        traffic=[(n, 1, day(n), None, None, None, 6) for n in (3, 4, 5)],
        conversions=[(n, 1, day(n), 1, 11, 5) for n in (3, 4, 5, 6)],
    )
    # The plan expects 10 clicks on Friday and 12 on Saturday, with a 10% conversion rate and an order value of 20.
    assert result == [(1, 22, 12, 44, 22, 11, 10, 0.5, 0.25)]


def test_finds_leading_and_trailing_gaps_up_to_latest_traffic_date(answer):
    traffic = [
        (n, 1, day(n), None, None, None, count)
        for n, count in ((-1, 5), (2, 5), (3, 0), (4, 5), (6, None))
    ]
    gaps = answer(
        "campaign_delivery_gaps",
        campaigns=[(1, 1, None, None, day(0), day(30))],
        traffic=traffic,
    )
    assert gaps == [
        (1, day(0), day(1), 2),
        (1, day(3), day(3), 1),
        (1, day(5), day(6), 2),
    ]


def test_reconciliation_reports_orphaned_unmatched_and_duplicated_revenue(answer):
    result = answer(
        "revenue_reconciliation",
        partners=ONE_CAMPAIGN["partners"],
        campaigns=[(1, 1), (2, 1), (3, 9)],
        traffic=[
            (1, 1, day(0)),
            (2, 1, day(0)),
            (3, 1, day(0)),
            (4, 3, day(0)),
            (5, 1, None),
        ],
        conversions=[
            (1, 1, day(0), 1, 100),
            (2, 2, day(0), 1, 20),
            (3, 3, day(0), 1, 3),
            (4, 1, None, 1, 7),
        ],
    )
    assert result == [(None, 7, 0, 7, 0, 0), (day(0), 123, 3, 20, 200, 300)]


def test_date_change_across_month_boundary_restates_only_affected_months(answer):
    existing_sales = [(1, 1, "2025-01-31", 1, 10, 2), (2, 1, "2025-03-01", 1, 10, 2)]
    date_changes = [(1, 1, "2025-04-01"), (2, 1, "2025-02-01"), (3, 2, "2025-03-31")]
    updates = [
        (change_id, "update", conversion_id, date, 1, 10, 2, 1, None, MONDAY)
        for change_id, conversion_id, date in date_changes
    ]
    assert answer(
        "partner_monthly_restatement",
        **ONE_CAMPAIGN,
        conversions=existing_sales,
        conversion_updates=updates,
    ) == [
        (1, dt.date(2025, 1, 1), 1, 0, 10, 0, 2, 0),
        (1, dt.date(2025, 2, 1), 0, 1, 0, 10, 0, 2),
    ]
