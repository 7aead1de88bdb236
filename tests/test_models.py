"""Tests that compare the models with brute-force NumPy implementations and evaluate them on held-out dates."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.jobs import training
from clickledger.models import (
    bootstrap,
    clipping,
    clusters,
    forecast,
    fraud,
    markov,
    propensity,
    screening,
)
from clickledger.plans import inputs_sql, modelling
from clickledger.sources.warehouse import read_table, read_warehouse
from tests.support import (
    assert_same_rows,
    read_pandas_table,
    collect_sorted_rows,
    run_sql,
    table,
)

CLICK_CUTOFF = pd.Timestamp(modelling.CLICK_CUTOFF)
TRAFFIC_CUTOFF = pd.Timestamp(modelling.TRAFFIC_CUTOFF)


def current_clicks(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"WITH {inputs_sql.CURRENT_CLICKS} FROM current_clicks"
    ).to_pandas()


def read_with_partner_columns(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read the rows that match a campaign, adding ``partner_id`` and partner columns such as ``vertical``."""
    df = read_pandas_table(data_dir, table_name).merge(
        read_pandas_table(data_dir, "campaigns")[["campaign_id", "partner_id"]]
    )
    return df.merge(read_pandas_table(data_dir, "partners"), how="left")


def test_markov_removal_effects_match_iterative_reference(spark, data_dir):
    clicks = current_clicks(data_dir).dropna(
        subset=["user_id", "timestamp", "utm_medium"]
    )
    transition_counts = Counter()
    for _, journey in clicks.sort_values(["timestamp", "click_id"]).groupby("user_id"):
        state = "<start>"
        for channel, is_converted in zip(
            journey["utm_medium"], journey["is_converted"]
        ):
            transition_counts.update(
                [(state, channel), (channel, "<sale>")]
                if is_converted
                else [(state, channel)]
            )
            state = "<start>" if is_converted else channel
        transition_counts[state, "<loss>"] += state != "<start>"
    transition_matrix = pd.Series(transition_counts).unstack(fill_value=0)
    transition_matrix = transition_matrix.div(transition_matrix.sum(axis=1), axis=0)

    def compute_conversion_prob(removed_state: str) -> float:
        probs = pd.Series({"<sale>": 1.0})
        for _ in range(300):
            probs = transition_matrix @ probs.reindex(
                transition_matrix.columns, fill_value=0.0
            )
            probs["<sale>"], probs[removed_state] = 1.0, 0.0
        return probs["<start>"]

    expected_effects = {
        name: 1 - compute_conversion_prob(name) / compute_conversion_prob("<loss>")
        for name in clicks["utm_medium"].unique()
    }
    result = collect_sorted_rows(modelling.markov_channel_attribution(spark, data_dir))
    assert {channel: effect for channel, effect, _ in result} == pytest.approx(
        expected_effects
    )
    assert sum(orders for *_, orders in result) == pytest.approx(
        clicks["is_converted"].eq(True).sum()
    )


def test_markov_attribution_is_independent_of_tile_size(spark, awkward_dir):
    log = read_table(spark, awkward_dir, "click_log").withColumn(
        "utm_medium", F.col("product_asin")
    )
    assert_same_rows(
        markov.channel_attribution(log, states_per_tile=9),
        markov.channel_attribution(log),
    )


def test_markov_attribution_handles_thousands_of_channels(spark):
    clicks = [
        {
            "click_id": n,
            "user_id": n // 2,
            "timestamp": "2025-07-01",
            "utm_medium": f"{n:04d}",
        }
        | {"is_converted": n % 4 == 1}
        for n in range(6000)
    ]
    attribution = collect_sorted_rows(
        markov.channel_attribution(table(spark, "click_log", clicks))
    )
    assert [orders for *_, orders in attribution] == pytest.approx(
        [0.5, 0.5, 0, 0] * 1500
    )


def test_bootstrap_block_draws_follow_joint_multinomial_distribution():
    draws = np.array(
        [bootstrap.block_draws(block, 40, 170, 20_000, seed=1) for block in range(5)]
    )
    probs = np.array([40, 40, 40, 40, 10]) / 170
    assert (draws.sum(axis=0) == 170).all() and draws.mean(axis=1) == pytest.approx(
        170 * probs, rel=0.01
    )
    assert np.cov(draws) == pytest.approx(
        170 * (np.diag(probs) - np.outer(probs, probs)), abs=1.0
    )


def test_markov_attribution_is_zero_without_conversions(spark):
    log = table(
        spark,
        "click_log",
        [
            {
                "click_id": 1,
                "user_id": "u",
                "timestamp": "2025-07-01",
                "utm_medium": "Email",
            }
        ],
    )
    assert collect_sorted_rows(markov.channel_attribution(log)) == [("Email", 0, 0)]


@pytest.mark.parametrize("edge_cents", [clipping.EDGE_CENTS, 30_000])
def test_sigma_clipping_matches_brute_force_reference(spark, data_dir, edge_cents):
    expected = []
    for vertical, sales in (
        read_with_partner_columns(data_dir, "conversions")
        .query("revenue > 0")
        .groupby("vertical")["revenue"]
    ):
        inliers, iterations = sales, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stddev = inliers.std() if len(inliers) > 1 else None
        expected.append(
            (
                vertical,
                iterations,
                len(inliers),
                len(sales) - len(inliers),
                inliers.mean(),
                stddev,
                inliers.max(),
            )
        )
    result = clipping.clip_revenue(
        read_warehouse(spark, data_dir), edge_cents=edge_cents
    )
    assert collect_sorted_rows(result) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("block_size", [bootstrap.CAMPAIGNS_PER_BLOCK, 40])
def test_bootstrap_intervals_match_numpy_reference(spark, data_dir, block_size):
    totals = (
        read_with_partner_columns(data_dir, "conversions")
        .groupby(["vertical", "campaign_id"])[["revenue", "commission_paid"]]
        .sum()
    )
    totals = totals[totals["commission_paid"] > 1e-9]
    result = collect_sorted_rows(
        bootstrap.roi_intervals(read_warehouse(spark, data_dir), block_size=block_size)
    )
    assert [row[:2] for row in result] == list(
        totals.groupby("vertical").size().items()
    )
    for vertical, count, roi, low, high in result:
        revenue, commission = totals.loc[vertical].to_numpy().T
        assert roi == pytest.approx(revenue.sum() / commission.sum() - 1)
        assert (
            (revenue / commission).min() - 1 - 1e-9
            <= low
            <= high
            <= (revenue / commission).max() - 1 + 1e-9
        )
        if count >= 30:
            sample_indices = np.random.default_rng(0).integers(
                count, size=(50_000, count)
            )
            resampled_roi = (
                revenue[sample_indices].sum(axis=1)
                / commission[sample_indices].sum(axis=1)
                - 1
            )
            assert (
                0.01 < (resampled_roi < low).mean() < 0.05
                and 0.01 < (resampled_roi > high).mean() < 0.05
            )


def test_bootstrap_is_independent_of_partitioning(spark, sample_dir):
    tables = read_warehouse(spark, sample_dir)
    repartitioned = tables._replace(conversions=tables.conversions.repartition(5))
    assert_same_rows(
        bootstrap.roi_intervals(tables), bootstrap.roi_intervals(repartitioned)
    )


def test_device_channel_conversion_rates_maximise_likelihood(spark, data_dir):
    segment_keys = ["device_type", "channel"]
    campaign_day_keys = ["campaign_id", "date"]
    rates = modelling.device_channel_conversion_rates(spark, data_dir).toPandas()
    traffic = (
        read_pandas_table(data_dir, "traffic")
        .query("clicks > 0")
        .dropna(subset=campaign_day_keys)
        .merge(rates[[*segment_keys, "rate"]], how="left")
    )
    orders = (
        read_pandas_table(data_dir, "conversions")
        .groupby(campaign_day_keys)["orders"]
        .sum()
        .clip(lower=0)
        .reset_index()
    )
    traffic = (
        traffic.merge(orders, how="left")
        .fillna({"orders": 0})
        .assign(expected=lambda df: df["clicks"] * df["rate"])
    )
    traffic["weighted"] = traffic["clicks"] * (
        traffic["orders"]
        / traffic.groupby(campaign_day_keys)["expected"].transform("sum")
    ).fillna(0)
    totals = traffic.groupby(segment_keys, dropna=False)[["weighted", "clicks"]].sum()
    assert (
        sorted(rates["clicks"]) == sorted(totals["clicks"])
        and (rates["rate"] >= 0).all()
    )
    assert (totals["weighted"] / totals["clicks"]).max() <= 1.001
    assert rates["estimated_orders"].sum() == pytest.approx(
        traffic.groupby(campaign_day_keys)["orders"].first().sum()
    )


def test_propensity_model_outperforms_base_rate_and_price_rule(
    spark, sample_dir, tmp_path
):
    store = training.train_propensity(
        read_table(spark, sample_dir, "click_log"),
        str(tmp_path),
        modelling.CLICK_CUTOFF,
    )
    labelled = (
        current_clicks(sample_dir)
        .dropna(subset="is_converted")
        .astype({"is_converted": bool})
    )
    scored = labelled.merge(store.read("scores").toPandas())

    def log_loss(probability) -> float:
        return -np.log(
            np.where(scored["is_converted"], probability, 1 - probability)
        ).mean()

    base_rate = labelled[labelled["timestamp"] < CLICK_CUTOFF]["is_converted"].mean()
    metrics = store.read("evaluation").first()
    assert metrics["model_log_loss"] == pytest.approx(log_loss(scored["probability"]))
    assert metrics["base_rate_log_loss"] == pytest.approx(log_loss(base_rate))
    assert metrics["model_log_loss"] < 0.98 * min(
        metrics["base_rate_log_loss"], metrics["price_rule_log_loss"]
    )
    assert scored["probability"].mean() == pytest.approx(
        scored["is_converted"].mean(), rel=0.25
    )
    unseen = table(
        spark,
        "click_log",
        [{"click_id": 1, "utm_source": "never seen", "product_price": -10}],
    )
    assert (
        0
        < propensity.predict_propensity(
            training.load_propensity_model(store), unseen
        ).first()["probability"]
        < 1
    )


def test_scores_all_holdout_clicks_without_label_leakage(spark, awkward_dir, tmp_path):
    log = (
        read_table(spark, awkward_dir, "click_log")
        .dropDuplicates(["click_id"])
        .checkpoint()
    )
    is_holdout = F.to_date("timestamp") >= modelling.CLICK_CUTOFF
    flipped_log = log.withColumn("is_converted", F.col("is_converted") != is_holdout)
    stores = [
        training.train_propensity(df, str(tmp_path), modelling.CLICK_CUTOFF)
        for df in (log, flipped_log)
    ]
    original_scores, flipped_scores = (
        dict(collect_sorted_rows(store.read("scores"))) for store in stores
    )
    assert [(click_id,) for click_id in original_scores] == collect_sorted_rows(
        log.where(is_holdout), "click_id"
    )
    assert all(0 < probability < 1 for probability in original_scores.values())
    assert original_scores == pytest.approx(flipped_scores)


def test_estimates_impressions_for_holdout_rows_and_missing_values(spark, data_dir):
    traffic = read_pandas_table(data_dir, "traffic").query("clicks > 0")
    expected = traffic[
        (traffic["date"] >= TRAFFIC_CUTOFF) | traffic["impressions"].isna()
    ]
    estimates = collect_sorted_rows(modelling.impressions_model(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(expected["traffic_id"])
    assert all(estimate >= clicks for _, clicks, estimate in estimates)


def test_impressions_model_outperforms_pooled_ctr_baseline(spark, sample_dir, tmp_path):
    traffic = read_table(spark, sample_dir, "traffic")
    store = training.train_impressions(traffic, str(tmp_path), modelling.TRAFFIC_CUTOFF)
    valid = read_pandas_table(sample_dir, "traffic").query("impressions >= clicks > 0")
    train = valid[valid["date"] < TRAFFIC_CUTOFF]
    holdout = valid.merge(store.read("estimates").toPandas())
    baseline = holdout["clicks"] * train["impressions"].sum() / train["clicks"].sum()
    errors = [
        np.log(estimate / holdout["impressions"]).abs().mean()
        for estimate in (holdout["estimated_impressions"], baseline)
    ]
    assert tuple(store.read("evaluation").first()) == pytest.approx(
        (len(holdout), *errors)
    )
    assert errors[0] < 0.7 * errors[1]


def test_forecasts_cover_active_partners_and_match_mean_baseline_accuracy(
    spark, sample_dir
):
    daily_sales = (
        read_with_partner_columns(sample_dir, "conversions")
        .groupby(["partner_id", "date"])[["orders", "revenue"]]
        .sum()
        .reset_index()
    )
    history = daily_sales[
        daily_sales["date"].between("2025-05-20", "2025-06-16")
    ].groupby("partner_id")
    result = (
        modelling.partner_sales_forecast(spark, sample_dir)
        .toPandas()
        .astype({"date": daily_sales["date"].dtype})
    )
    assert result.groupby("partner_id").size().to_dict() == {
        key: 14 for key, n in history.size().items() if n >= 20
    }
    result = result.merge(daily_sales, how="left").fillna(0)
    for measure in ("orders", "revenue"):
        assert result[f"actual_{measure}"].tolist() == pytest.approx(
            result[measure].tolist()
        )
        baseline = result["partner_id"].map(history[measure].sum() / 28)
        assert (result[f"forecast_{measure}"] - result[measure]).abs().sum() <= 1.05 * (
            baseline - result[measure]
        ).abs().sum()


def test_forecasts_ignore_data_after_cutoff_and_are_non_negative(spark):
    cutoff = dt.date(2025, 6, 16)
    refunds = [
        (days_ago, 1, cutoff - dt.timedelta(days_ago), None, -5, 0)
        for days_ago in range(20)
    ]
    insufficient_history = [
        (100 + days_ago, 2, cutoff - dt.timedelta(days_ago), 1, 5, 0)
        for days_ago in range(19)
    ]
    conversions = table(
        spark,
        "conversions",
        [
            *refunds,
            *insufficient_history,
            (999, 1, cutoff + dt.timedelta(1), 50, 900, 0),
        ],
    )
    result = forecast.forecast_partner_sales(
        conversions, table(spark, "campaigns", [(1, 1), (2, 2)]), cutoff, 2
    )
    assert [row[:1] + row[2:] for row in collect_sorted_rows(result)] == [
        (1, 50, 900, 0, 0),
        (1, 0, 0, 0, 0),
    ]


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, data_dir):
    df = pd.concat(
        [
            read_with_partner_columns(data_dir, "traffic"),
            read_with_partner_columns(data_dir, "conversions"),
        ]
    )
    totals = df.groupby("partner_id")[
        ["impressions", "clicks", "orders", "revenue", "commission_paid"]
    ].sum()
    log_totals = np.log(totals[(totals > 1e-9).all(axis=1)])
    features = log_totals.diff(axis=1).assign(impressions=log_totals["clicks"])
    features = (features - features.mean()) / features.std(ddof=0)
    result = (
        modelling.partner_clusters(spark, data_dir)
        .toPandas()
        .set_index("partner_id")
        .sort_index()
    )
    assert result.index.tolist() == features.index.tolist()
    centroids = features.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert result["distance"].tolist() == pytest.approx(
        distances[range(len(result)), result["cluster"]].tolist()
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.97
    assert (result["distance"] ** 2).sum() <= 0.7 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, distinct):
    values = [-1.0] * 500 + [1e-3 * 100**exponent for exponent in range(1, distinct)]
    points = pa.table(
        {"partner_id": range(len(values)), **dict.fromkeys(clusters.FEATURES, values)}
    )
    assert (
        clusters.cluster_partners(spark.createDataFrame(points))
        .select("cluster")
        .distinct()
        .count()
        == distinct
    )


def test_recommendations_are_unseen_complete_and_report_correct_hit_counts(
    spark, data_dir, tmp_path
):
    log = read_pandas_table(data_dir, "click_log").dropna(
        subset=["utm_source", "product_asin", "timestamp"]
    )
    history = (
        log[log["timestamp"] < CLICK_CUTOFF]
        .groupby("utm_source")["product_asin"]
        .agg(set)
    )
    holdout = set(
        log[log["timestamp"] >= CLICK_CUTOFF][
            ["utm_source", "product_asin"]
        ].itertuples(index=False)
    )
    popularity = Counter(product for products in history for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    candidates = {
        source: [p for p in ranked_products if p not in seen]
        for source, seen in history.items()
        if len(seen) >= 5
    }

    click_log = read_table(spark, data_dir, "click_log")
    store = training.train_recommendations(
        click_log, str(tmp_path), modelling.CLICK_CUTOFF
    )
    result = collect_sorted_rows(store.read("recommendations"))
    expected_ranks = [
        (source, rank)
        for source, products in candidates.items()
        for rank, _ in enumerate(products[:10], 1)
    ]
    assert [row[:2] for row in result] == expected_ranks
    recommended = {(source, product) for source, _, product in result}
    assert len(recommended) == len(result) and all(
        product in candidates[source] for source, product in recommended
    )
    baseline_hits = len(
        {
            (source, product)
            for source, products in candidates.items()
            for product in products[:10]
        }
        & holdout
    )
    assert tuple(store.read("evaluation").first()) == (
        len(recommended & holdout),
        baseline_hits,
    )
    assert len(candidates) < 100 or len(recommended & holdout) >= 1.5 * baseline_hits


def test_click_farm_has_highest_fraud_score(spark, sample_dir):
    # Synthetic click farm: one user clicking every second at night, with no referrer or conversions.
    start = dt.datetime(2025, 7, 1, 3)
    fraud_clicks = [
        {
            "click_id": -n,
            "user_id": "bot",
            "timestamp": start + dt.timedelta(seconds=n),
            "received_at": start,
        }
        | {"utm_source": "farm", "is_converted": False}
        for n in range(1, 200)
    ]
    log = read_table(spark, sample_dir, "click_log").unionByName(
        table(spark, "click_log", fraud_clicks)
    )
    scores = (
        fraud.fraud_scores(log, read_table(spark, sample_dir, "partners"))
        .toPandas()
        .sort_values("rank")
    )
    assert scores["utm_source"].iat[0] == "farm" and pd.isna(
        scores["partner_id"].iat[0]
    )
    assert (
        scores["score"].is_monotonic_decreasing
        and scores["score"].iat[0] > 4 * scores["score"].median()
    )


def test_every_source_gets_a_finite_fraud_score(spark, awkward_dir):
    scores = modelling.partner_fraud_scores(spark, awkward_dir).toPandas()
    assert set(scores["utm_source"]) == set(
        current_clicks(awkward_dir)["utm_source"].dropna()
    )
    assert (
        sorted(scores["rank"]) == list(range(1, len(scores) + 1))
        and np.isfinite(scores["score"]).all()
    )


def test_screening_features_match_hand_computed_values(spark):
    visits = [
        ("a", 0, "https://My.example/x"),
        ("a", 12, "https://my.example"),
        ("b", 24, None),
        ("a", 25, "x://y"),
    ]
    clicks = [
        {
            "click_id": hour,
            "user_id": user,
            "timestamp": dt.datetime(2025, 7, 1) + dt.timedelta(hours=hour),
        }
        | {"utm_source": "s", "referrer_url": referrer}
        for user, hour, referrer in visits
    ]
    features = screening.source_signs(
        table(spark, "trial_clicks", [*clicks, {"click_id": -1, "utm_source": "bare"}])
    )
    assert collect_sorted_rows(features) == [
        ("bare", 1, 0, 0, 0, 1, 0, 0, 0),
        ("s", 4, 1 / 3, 0.5, 0.75, 0.25, 2 / 3, 0, 0),
    ]


def test_screening_ranks_fraudulent_above_legitimate_sources_on_holdout_audits(
    spark, sample_dir, tmp_path
):
    clicks, audits = (
        read_table(spark, sample_dir, name)
        for name in ("trial_clicks", "source_audits")
    )
    store = training.train_screening(
        clicks, audits, str(tmp_path), modelling.AUDIT_CUTOFF
    )
    scores = store.read("scores").toPandas()
    labels = (
        read_pandas_table(sample_dir, "source_audits")
        .dropna()
        .sort_values(["audit_date", "audit_id"])
    )
    holdout = scores[scores["known_verdict"].isna()].merge(
        labels.drop_duplicates("utm_source", keep="last")
    )
    fraud_scores, legitimate_scores = (
        holdout.loc[holdout["is_fraud"] == label, "fraud_probability"].to_numpy()
        for label in (1, 0)
    )
    assert (
        set(scores["utm_source"])
        <= set(read_pandas_table(sample_dir, "trial_clicks")["utm_source"])
        and len(fraud_scores) > 3
    )
    assert store.read("evaluation").first()["auc"] == pytest.approx(
        (fraud_scores[:, None] > legitimate_scores).mean()
    )
    assert (fraud_scores[:, None] > legitimate_scores).mean() > 0.85
