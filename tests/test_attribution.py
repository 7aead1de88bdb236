"""Tests for attribution: which rows are shuffled, and credit for duplicate, conflicting or incomplete deliveries."""

from __future__ import annotations

import datetime as dt
import random
from unittest.mock import patch

import pytest

from clickledger.operators import attribution, clicks
from clickledger.plans import audience, audience_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    table,
    write_data_dir,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

START = dt.datetime(2025, 6, 2)


def make_delivery(click_id: int | None, day: int, **overrides) -> dict:
    timestamp = START + dt.timedelta(day)
    return {
        "click_id": click_id,
        "user_id": "u",
        "timestamp": timestamp,
        "received_at": timestamp,
        "utm_source": "a",
        **overrides,
    }


def make_deliveries_with_duplicates() -> list[dict]:
    """Generate synthetic deliveries with many ties on click ID and arrival time, plus some exact duplicates."""
    choices = {
        "click_id": [None, *range(150)],
        "user_id": [None, "", "u", "v"],
        "session_id": [None, "s", "t"],
        "timestamp": [None, *(START + dt.timedelta(day) for day in range(0, 70, 7))],
        "product_price": [None, "0", "-3.50", "10"],
        "utm_source": [None, "", "a", "A", "b"],
        "is_converted": [None, False, False, True],
        "received_at": [None, START, START + dt.timedelta(1)],
    }
    rng = random.Random(5)
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(400)
    ]
    return (
        rows
        + rows[::3]
        + [make_delivery(None, 2, utm_source=source) for source in "ba"]
    )


def test_only_conflicting_deliveries_are_sorted_by_all_columns(spark):
    sale = {"is_converted": True, "product_price": 30}
    duplicates = [
        make_delivery(1, 0),
        make_delivery(1, 0),
        make_delivery(1, 0, session_id="s"),
    ]
    corrections = [
        make_delivery(2, 1),
        make_delivery(2, 1, utm_source="b", received_at=START + dt.timedelta(2)),
    ]
    conflicts = [
        make_delivery(3, 2, referrer_url="y"),
        make_delivery(3, 2, referrer_url="x", **sale),
        make_delivery(3, 2),
    ]
    with patch.object(
        clicks, "first_per_group", side_effect=clicks.first_per_group
    ) as first_per_group_spy:
        result = attribution.multi_touch_attribution(
            table(spark, "click_log", duplicates + corrections + conflicts)
        )
    assert collect_sorted_rows(result) == [("a", 2, 30, 30, 20), ("b", 1, 0, 0, 10)]
    assert (
        collect_sorted_rows(first_per_group_spy.call_args.args[0], "click_id")
        == [(3,)] * 3
    )


def test_unattributed_clicks_are_excluded_from_second_sort(spark):
    sale = make_delivery(4, 20, is_converted=True, product_price=10)
    log = [
        make_delivery(1, 12),
        make_delivery(2, 13),
        make_delivery(3, 19, user_id="v"),
        sale,
        make_delivery(5, 20),
        make_delivery(6, 21),
    ]
    with patch.object(
        attribution, "running_totals", side_effect=attribution.running_totals
    ) as running_totals_spy:
        result = attribution.multi_touch_attribution(table(spark, "click_log", log))
    assert collect_sorted_rows(result) == [("a", 2, 10, 10, 10)]
    assert collect_sorted_rows(
        running_totals_spy.call_args.args[0].filter("is_click = 1"), "click_id"
    ) == [(2,), (4,)]


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_reread_conflicts_selects_same_deliveries(spark, broadcast_limit):
    log_df = table(spark, "click_log", make_deliveries_with_duplicates())
    columns = ("utm_source", "is_converted")
    with patch.object(clicks, "MAX_BROADCAST_CONFLICTS_BYTES", broadcast_limit):
        deduplicated_df = clicks.current_clicks(log_df, *columns, reread_conflicts=True)
    assert_same_rows(deduplicated_df, clicks.current_clicks(log_df, *columns))


@pytest.mark.parametrize(
    "log",
    [make_deliveries_with_duplicates(), [make_delivery(1, 0)], []],
    ids=["untidy", "no sale", "empty"],
)
def test_attribution_matches_reference_sql(spark, tmp_path, log):
    data_dir = write_data_dir(
        tmp_path, click_log=[row for row in log if row["click_id"] is not None]
    )
    result = audience.multi_touch_attribution(spark, data_dir).toArrow()
    assert_matches_sql(result, data_dir, audience_sql.MULTI_TOUCH_ATTRIBUTION)
