"""Cluster partners into peer groups by traffic volume and funnel metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.draws import DEFAULT_SEED
from clickledger.functions.ratios import quotient
from clickledger.operators.fact import MEASURES
from clickledger.operators.rollups import aggregate_by_partner
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize

FEATURES = (
    "log_clicks",
    "log_ctr",
    "log_conversion_rate",
    "log_order_value",
    "log_commission_share",
)

# Differences below this are floating-point noise, which standardisation would amplify.
_EPSILON = 1e-12


def partner_features(tables: Warehouse) -> DataFrame:
    """Compute the standardised ``FEATURES`` for each partner whose five measures are all positive."""
    facts = tables.traffic.unionByName(tables.conversions, allowMissingColumns=True)
    partner_totals = aggregate_by_partner(facts, tables.campaigns, MEASURES).filter(
        F.least(*map(F.signum, MEASURES)) > 0
    )
    metrics = (
        F.col("clicks"),
        quotient("clicks", "impressions"),
        quotient("orders", "clicks"),
        quotient("revenue", "orders"),
        quotient("commission_paid", "revenue"),
    )
    log_features = partner_totals.select(
        "partner_id",
        *[F.log(metric).alias(name) for name, metric in zip(FEATURES, metrics)],
    )
    log_features = materialize(log_features.sortWithinPartitions("partner_id"))
    feature_stats = log_features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    return log_features.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev
                if stddev and stddev > _EPSILON
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        }
    )


def cluster_partners(
    features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each partner's k-means ``cluster`` and its ``distance`` to the cluster centroid."""
    if features.isEmpty():
        return _with_distance(features.withColumn("cluster", F.lit(0)))
    vectors = features.withColumn("features", array_to_vector(F.array(*FEATURES)))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=50, tol=0.01, solver="row", predictionCol="cluster"
    ).fit(vectors)
    assignments = materialize(model.transform(vectors).drop("features"))

    # K-means can leave clusters empty. Fill each empty cluster with the partners farthest from their centroid.
    cluster_sizes = model.summary.clusterSizes
    for empty_cluster in (
        cluster
        for cluster in range(k)
        if cluster >= len(cluster_sizes) or not cluster_sizes[cluster]
    ):
        farthest = (
            _with_distance(assignments)
            .orderBy(F.desc("distance"), "partner_id")
            .first()
        )
        if farthest["distance"] <= _EPSILON:
            break
        has_same_features = F.array(*FEATURES) == F.lit(
            [farthest[name] for name in FEATURES]
        )
        assignments = assignments.withColumn(
            "cluster",
            F.when(has_same_features, empty_cluster).otherwise(F.col("cluster")),
        )
    return _with_distance(assignments)


def cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's partner count and feature means."""
    means = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    return assignments.groupBy("cluster").agg(F.count("*").alias("partners"), *means)


def _with_distance(assignments: DataFrame) -> DataFrame:
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    )
    centroids = F.broadcast(cluster_profiles(assignments))
    return assignments.join(centroids, "cluster").select(
        *assignments.columns, distance.alias("distance")
    )
