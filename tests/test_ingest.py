"""Tests for building the four warehouse tables from clicks, with observed and modelled sales."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickledger.operators import enrichment
from clickledger.operators.clicks import with_click_date
from clickledger.operators.dimensions import build_campaigns, build_partners
from clickledger.operators.fact import SALES_MEASURES, build_performance_fact
from clickledger.operators.ingest import build_warehouse, compute_source_totals
from clickledger.operators.kpis import (
    compute_campaign_performance,
    partner_performance,
    totals,
)
from clickledger.sources.warehouse import read_table
from tests.support import assert_same_rows, collect_sorted_rows, table

COLUMNS = "click_id timestamp utm_source utm_medium utm_campaign device_type product_price is_converted commission_rate"
CLICKS = [
    (1, "2024-01-05 09:00:00", "zeta", "Social", "spring", "Mobile", 40, True, 0.25),
    (2, "2024-01-05 10:00:00", "zeta", "Social", "spring", "Desktop", 15, False, 0.25),
    (3, "2024-01-05 23:59:59", "zeta", "Social", "spring", "Mobile", 240, False, 0.25),
    (4, "2024-01-06 00:00:00", "alpha", "Email", "spring", "Mobile", 100, True, 0.1),
    (5, "2024-01-06 08:00:00", "alpha", "Email", "spring", None, 20, True, 0.1),
    (6, "2024-01-07 08:00:00", "mid", "Organic", "winter", "Tablet", None, False, 0.2),
]


@pytest.fixture(scope="module")
def built(spark):
    return build_warehouse(
        table(
            spark, "click_log", [dict(zip(COLUMNS.split(), click)) for click in CLICKS]
        )
    )


@pytest.fixture(scope="module")
def log(spark, sample_dir):
    return read_table(spark, sample_dir, "click_log")


def test_ids_are_consecutive_in_first_seen_order(built):
    assert collect_sorted_rows(built.partners, "partner_id", "partner_name") == [
        (1, "zeta"),
        (2, "alpha"),
        (3, "mid"),
    ]
    assert collect_sorted_rows(built.campaigns, "campaign_id", "partner_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(built.traffic, "traffic_id", "clicks") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
    ]


def test_click_with_null_device_adds_revenue_but_no_traffic(built):
    assert collect_sorted_rows(
        built.conversions, "conversion_id", "orders", "revenue"
    ) == [(1, 1, 40), (2, 2, 120), (3, 0, 0)]


@pytest.mark.parametrize(
    ("attribution", "expected"), [("repeat", (4, 200, 32)), ("once", (3, 160, 22))]
)
def test_repeat_attribution_inflates_totals(built, attribution, expected):
    fact = build_performance_fact(built, attribution)
    assert collect_sorted_rows(totals(fact), *SALES_MEASURES) == [expected]
    assert collect_sorted_rows(partner_performance(fact), "partner_name", "roi") == [
        ("alpha", 9),
        ("mid", 0),
        ("zeta", 3),
    ]


def test_campaign_performance_groups_by_name_and_variant(built):
    fact = build_performance_fact(built).withColumn("landing_page_variant", F.lit("A"))
    assert collect_sorted_rows(
        compute_campaign_performance(fact), "campaign_name", "clicks"
    ) == [("spring", 4), ("winter", 1)]


def test_single_pass_source_totals_match_warehouse_totals(log):
    columns = ["partner_name", "clicks", *SALES_MEASURES]
    warehouse_totals = partner_performance(build_performance_fact(build_warehouse(log)))
    source_totals = compute_source_totals(enrichment.with_sales(with_click_date(log)))
    assert_same_rows(source_totals.select(columns), warehouse_totals.select(columns))


def test_click_date_keeps_local_date_and_rejects_invalid_timestamps(spark):
    clicks = spark.sql(
        "select explode(array('2025-08-04T23:30:00-08:00', null)) as timestamp"
    )
    assert collect_sorted_rows(with_click_date(clicks), "date") == [
        (None,),
        (dt.date(2025, 8, 4),),
    ]
    with pytest.raises(Exception, match="Not a timestamp: soon"):
        with_click_date(spark.sql("select 'soon' as timestamp")).collect()


def test_propensity_follows_price_rule_within_bounds(spark):
    expected = {
        None: None,
        -20: 0.01,
        -10: 0.15,
        0: 0.15,
        15: 0.10,
        40: 0.05,
        240: 0.01,
        990: 0.01,
    }
    scored = enrichment.score_propensity(
        table(spark, "click_log", [{"product_price": price} for price in expected])
    )
    assert dict(
        collect_sorted_rows(scored, "product_price", "cvr_prob")
    ) == pytest.approx(expected, abs=1e-12)


def test_estimates_impressions_from_known_ctr(spark):
    traffic = spark.sql(
        "select * from values (10, 0.03), (10, 2), (10, 0) as t(clicks, rate)"
    )
    assert collect_sorted_rows(
        enrichment.estimate_impressions(traffic, "rate"), "impressions"
    ) == [(10,), (10,), (333,)]


def test_modelled_sales_match_conversion_probabilities_and_commission_range(log):
    modelled = enrichment.with_sales(log.select("click_id", "product_price")).toPandas()
    for _, group in modelled.groupby(modelled["product_price"].astype(float) < 40):
        expected = group["cvr_prob"].sum()
        assert abs(group["is_converted"].sum() - expected) < 4 * math.sqrt(expected)
    sales = modelled[modelled["revenue_amt"] != 0]
    rates = (sales["commission_amt"] / sales["revenue_amt"]).astype(float)
    assert 0.2 <= rates.min() < 0.205 and 0.295 < rates.max() <= 0.3
    assert not modelled[modelled["product_price"].isna()]["is_converted"].any()


def test_labels_are_uniformly_distributed_and_independent_of_other_rows(log):
    partners = build_partners(log)
    verticals = dict(collect_sorted_rows(partners, "partner_name", "vertical"))
    variants = collect_sorted_rows(
        build_campaigns(log, partners), "landing_page_variant"
    )
    for labels, cardinality in ((list(verticals.values()), 5), (variants, 2)):
        counts = Counter(labels).values()
        assert len(counts) == cardinality and all(
            abs(n - len(labels) / cardinality) < 2 * math.sqrt(len(labels))
            for n in counts
        )
    tablet_partners = build_partners(log.where("device_type = 'Tablet'").repartition(3))
    assert (
        dict(collect_sorted_rows(tablet_partners, "partner_name", "vertical")).items()
        < verticals.items()
    )
