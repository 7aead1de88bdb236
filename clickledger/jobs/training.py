"""Model training jobs. Predictive models train on data before a cutoff date and write an ``evaluation`` on the rest."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.models import (
    clusters,
    impressions,
    propensity,
    recommendations,
    screening,
)
from clickledger.operators.clicks import current_clicks, with_click_date
from clickledger.schemas import Warehouse
from clickledger.sources.store import Replace, TableStore
from clickledger.workspace import materialize, stage

log = logging.getLogger(__name__)


def train_propensity(
    click_log: DataFrame, output_root: str, cutoff: dt.date
) -> TableStore:
    """Train and save a conversion propensity model, then reload it and write ``scores`` for the holdout clicks."""
    columns = ("timestamp", "is_converted", *propensity.INPUT_COLUMNS)
    clicks = stage(
        with_click_date(current_clicks(click_log, *columns)), "propensity-clicks"
    )
    train_df = clicks.filter((F.col("date") < cutoff) & all_not_null("is_converted"))
    store = TableStore(click_log.sparkSession, output_root)
    model_dir = f"models/{uuid.uuid4().hex}"
    propensity.fit_propensity(train_df).save(f"{store.root}/{model_dir}")

    model = propensity.PropensityModel.load(store.spark, f"{store.root}/{model_dir}")
    scored = propensity.predict_propensity(
        model, clicks.filter(F.col("date") >= cutoff)
    )
    store.commit(
        Replace("scores", scored.select("click_id", "probability")),
        Replace("evaluation", propensity.compare_log_loss(scored, train_df)),
        progress={"propensity model": model_dir},
    )
    return _report(store, "Propensity model")


def load_propensity_model(store: TableStore) -> propensity.PropensityModel:
    """Load the model that produced the current scores in a store written by :func:`train_propensity`."""
    return propensity.PropensityModel.load(
        store.spark, f"{store.root}/{store.progress['propensity model']}"
    )


def train_impressions(
    traffic: DataFrame, output_root: str, cutoff: dt.date
) -> TableStore:
    """Write impression ``estimates`` for rows with clicks that are in the holdout period or have null impressions."""
    model = impressions.fit_impressions(traffic.filter(F.col("date") < cutoff))
    to_predict = traffic.filter(
        (F.col("clicks") > 0) & ((F.col("date") >= cutoff) | F.isnull("impressions"))
    )
    predicted = impressions.predict_impressions(model, to_predict)
    estimates = materialize(
        predicted.select("traffic_id", "clicks", "impressions", "estimated_impressions")
    )
    store = TableStore(traffic.sparkSession, output_root)
    store.commit(
        Replace("estimates", estimates),
        Replace("evaluation", impressions.compare_errors(model, estimates)),
    )
    return _report(store, "Impressions model")


def train_recommendations(
    click_log: DataFrame, output_root: str, cutoff: dt.date, k: int = 10
) -> TableStore:
    """Write the top ``k`` product ``recommendations`` per source, excluding products it featured before the cutoff."""
    is_history = F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    scored = materialize(recommendations.candidates(click_log.filter(is_history), k))
    top_k = recommendations.recommend(scored, k)
    baseline = recommendations.most_featured(scored, k)
    store = TableStore(click_log.sparkSession, output_root)
    store.commit(
        Replace("recommendations", top_k),
        Replace(
            "evaluation",
            recommendations.compare_hits(
                top_k, baseline, click_log.filter(~is_history)
            ),
        ),
    )
    return _report(store, "Product recommendations")


def train_screening(
    trial_clicks: DataFrame, audits: DataFrame, output_root: str, cutoff: dt.date
) -> TableStore:
    """Write fraud ``scores`` for all trial sources, evaluating only on those first labelled on or after the cutoff."""
    features = stage(screening.source_signs(trial_clicks), "source-signs")
    labels = screening.get_latest_fraud_labels(
        audits.filter(F.col("audit_date") < cutoff)
    )
    scored = screening.predict_fraud(
        screening.fit_screening(features.join(labels, "utm_source")), features
    )
    holdout_labels = screening.get_latest_fraud_labels(audits).join(
        labels, "utm_source", "left_anti"
    )
    store = TableStore(features.sparkSession, output_root)
    store.commit(
        Replace(
            "scores",
            scored.join(
                labels.withColumnRenamed("is_fraud", "known_verdict"),
                "utm_source",
                "left",
            ),
        ),
        Replace(
            "evaluation",
            screening.compute_auc(scored.join(holdout_labels, "utm_source")),
        ),
    )
    return _report(store, "Source screening")


def train_partner_clusters(
    tables: Warehouse, output_root: str, k: int = 5
) -> TableStore:
    """Write partner cluster assignments to ``members``, and cluster sizes and feature means to ``profiles``."""
    members = clusters.cluster_partners(clusters.partner_features(tables), k)
    store = TableStore(members.sparkSession, output_root)
    store.commit(
        Replace("members", members),
        Replace("profiles", clusters.cluster_profiles(members)),
    )
    return store


def _report(store: TableStore, model_name: str) -> TableStore:
    log.info(
        "%s on held-out days: %s", model_name, store.read("evaluation").first().asDict()
    )
    return store
