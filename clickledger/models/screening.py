"""Click farm detection for trial sources, trained on audit labels and used to prioritise future audits.

No click farm shows every fraud signal and many legitimate sources show one, so a logistic regression combines them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, fill_nulls_with_zero
from clickledger.functions.ratios import ratio_or_null, ratio_or_zero
from clickledger.functions.wallclock import to_micros
from clickledger.operators.clicks import current_clicks, with_referrer_host
from clickledger.operators.ordering import first_per_group, running_totals, with_lead
from clickledger.workspace import stage

FRAUD_FEATURES = (
    "beat",
    "repeat_share",
    "return_share",
    "withheld_share",
    "home_share",
    "sales_lift",
    "sales_oddness",
)

# Approximate relative tolerance within which gaps between clicks count as equal.
PERIODICITY_TOLERANCE = 0.1

# Pseudo-count added to a source's observed and expected orders when comparing its sales with the programme's.
PRIOR_ORDERS = 0.5


def source_signs(click_log: DataFrame) -> DataFrame:
    """Compute ``clicks`` and the ``FRAUD_FEATURES`` per source. Features default to 0 when there is no data.

    ``beat`` is the probability that two gaps between the source's clicks are equally long. ``repeat_share`` and
    ``return_share`` are the shares of clicks from previously seen cookies and from cookies seen on multiple days.
    ``withheld_share`` is the share of clicks without a referrer, and ``home_share`` the top referrer's share of the
    rest. ``sales_lift`` is the log ratio of observed to expected sales.
    """
    latest_clicks = current_clicks(
        click_log, "user_id", "timestamp", "utm_source", "referrer_url", "is_converted"
    )
    clicks = stage(
        with_referrer_host(latest_clicks.filter(all_not_null("utm_source"))),
        "trial-clicks",
    )

    base_rate = clicks.agg(
        ratio_or_zero(F.count_if("is_converted"), F.count("is_converted"))
    ).first()[0]
    lift = F.log(
        (F.count_if("is_converted") + PRIOR_ORDERS)
        / (F.count("is_converted") * base_rate + PRIOR_ORDERS)
    )
    source_stats = clicks.groupBy("utm_source").agg(
        F.count("*").alias("clicks"),
        F.avg(F.isnull("host").cast("double")).alias("withheld_share"),
        lift.alias("sales_lift"),
        F.abs(lift).alias("sales_oddness"),
    )
    count = F.col("count").cast("double")
    total_count = F.sum("count").cast("double")
    host_counts = (
        clicks.filter(all_not_null("host")).groupBy("utm_source", "host").count()
    )
    cookies = clicks.filter(all_not_null("user_id")).groupBy("utm_source", "user_id")
    is_returning = F.max("timestamp").cast("date") > F.min("timestamp").cast("date")
    cookies = cookies.agg(F.count("*").alias("count"), is_returning.alias("returns"))
    periodicity = ratio_or_zero(
        F.sum(count * (count - 1)), total_count * (total_count - 1)
    )
    feature_dfs = [
        host_counts.groupBy("utm_source").agg(
            (F.max(count) / total_count).alias("home_share")
        ),
        _click_gap_histogram(clicks)
        .groupBy("utm_source")
        .agg(periodicity.alias("beat")),
        cookies.groupBy("utm_source").agg(
            (1 - F.count("*") / total_count).alias("repeat_share"),
            (F.sum(F.when(F.col("returns"), count)) / total_count).alias(
                "return_share"
            ),
        ),
    ]
    features = reduce(
        lambda acc, df: acc.join(df, "utm_source", "left"), feature_dfs, source_stats
    )
    return features.withColumns(fill_nulls_with_zero(*FRAUD_FEATURES)).select(
        "utm_source", "clicks", *FRAUD_FEATURES
    )


def get_latest_fraud_labels(audits: DataFrame) -> DataFrame:
    """Return each source's ``is_fraud`` label from its latest conclusive audit."""
    conclusive_audits = audits.filter(
        all_not_null("utm_source", "audit_date", "is_fraud")
    )
    latest_audits = first_per_group(
        conclusive_audits, ["utm_source"], [F.desc("audit_date"), F.desc("audit_id")]
    )
    return latest_audits.select("utm_source", "is_fraud")


def fit_screening(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the fraud model to labelled sources. One all-zero example per class ensures both classes are present."""
    dummy_examples = labelled.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("is_fraud")
    )
    examples = _with_features(
        labelled.unionByName(dummy_examples, allowMissingColumns=True)
    )
    label = F.col("is_fraud").cast("double").alias("label")
    return LogisticRegression(regParam=0.002, maxIter=25).fit(
        stage(examples.select("features", label), "verdicts")
    )


def predict_fraud(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add each source's ``fraud_probability``."""
    scored = model.transform(_with_features(features))
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("fraud_probability")
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC ``auc``: the probability that a fraudulent source outscores a legitimate one."""
    positives = F.count_if("is_fraud").alias("farms")
    negatives = F.count_if(~F.col("is_fraud")).alias("honest")
    score_counts = scored.groupBy("fraud_probability").agg(positives, negatives)
    score_counts = running_totals(score_counts, ["fraud_probability"], up_to="honest")
    u_statistic = F.sum(F.col("farms") * (F.col("up_to") - F.col("honest") / 2))
    auc = ratio_or_null(u_statistic, F.sum("farms").cast("double") * F.sum("honest"))
    return score_counts.agg(
        F.sum("farms").alias("farms"), F.sum("honest").alias("honest"), auc.alias("auc")
    )


def _click_gap_histogram(clicks: DataFrame) -> DataFrame:
    """Count the gaps between each source's consecutive clicks in log-scale buckets."""
    click_times = clicks.filter(all_not_null("timestamp")).select(
        "utm_source", to_micros("timestamp").alias("time"), "click_id"
    )
    pairs = with_lead(
        click_times,
        ["utm_source", "time", "click_id"],
        "next",
        F.struct("utm_source", "time"),
    )
    gap_bucket = F.round(
        F.log1p((F.col("next.time") - F.col("time")) / 1e6) / PERIODICITY_TOLERANCE
    )
    return (
        pairs.filter(F.col("next.utm_source") == F.col("utm_source"))
        .groupBy("utm_source", gap_bucket)
        .count()
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(F.array(*fill_nulls_with_zero(*FRAUD_FEATURES).values())),
    )
