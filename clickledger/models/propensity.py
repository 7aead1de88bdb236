"""Conversion propensity per click: calibration of the fixed price rule, and a trained model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.operators.clicks import current_clicks
from clickledger.operators.enrichment import PRICE_OFFSET, PRICE_SCALE, price_based_cvr
from clickledger.operators.lookups import lookup_join
from clickledger.workspace import materialize

PRICE_BAND_LIMITS = (10, 25, 50, 100, 250)

CATEGORICAL_COLUMNS = ("product_category", "device_type", "utm_medium")
INPUT_COLUMNS = ("product_price", "utm_source", *CATEGORICAL_COLUMNS)

# L2 penalty on each coefficient: a normal prior with a standard deviation of about 0.45 on the log-odds.
PRIOR_PRECISION = 5.0

# Pseudo-count added to a source's observed and expected orders to shrink its factor toward 1.
PRIOR_ORDERS = 4.0

# Prices are capped at this ceiling and bucketed with this step size on a log scale.
PRICE_CEILING = 2_000
PRICE_STEP = 0.125

MIN_PROBABILITY = 1e-6

_FEATURES = ("log_price", "has_price", *CATEGORICAL_COLUMNS)


class PropensityModel(NamedTuple):
    """A logistic regression on price and categorical features, with an odds multiplier per source.

    The number of sources grows with the programme, so their factors are joined as a DataFrame and never collected.
    """

    regression: PipelineModel
    source_factors: DataFrame

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.source_factors.write.parquet(f"{path}/source_factors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropensityModel:
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/source_factors"),
        )


def price_rule_calibration(
    click_log: DataFrame, band_limits: Sequence[int] = PRICE_BAND_LIMITS
) -> DataFrame:
    """Compare observed and expected orders per price band and device, and compute the price rule's Brier score."""
    clicks = current_clicks(click_log, "product_price", "device_type", "is_converted")
    price_band = sum(
        (F.col("product_price") >= limit).cast("int") for limit in band_limits
    )
    orders = F.count_if("is_converted")
    expected_orders = F.sum(price_based_cvr())
    return (
        clicks.filter(all_not_null("product_price", "is_converted"))
        .groupBy(price_band.alias("price_band"), "device_type")
        .agg(
            F.count("*").alias("clicks"),
            orders.alias("orders"),
            expected_orders.alias("expected_orders"),
            (orders / expected_orders).alias("ratio"),
            F.avg(
                (price_based_cvr() - F.col("is_converted").cast("double")) ** 2
            ).alias("brier"),
        )
    )


def fit_propensity(
    labelled: DataFrame, hash_bits: int = 12, max_iterations: int = 30
) -> PropensityModel:
    """Fit the model to labelled clicks. Feature hashing handles null and unseen categorical values."""
    # Always add one positive and one negative example so a model can be fitted even if the data has a single class.
    dummy_examples = labelled.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("is_converted")
    )
    clicks = _with_features(
        labelled.unionByName(dummy_examples, allowMissingColumns=True)
    )
    label = F.col("is_converted").cast("double").alias("label")
    # Clicks with the same features and label form one weighted example, so iteration cost does not grow with the log.
    by_source = materialize(
        clicks.groupBy("source", *_FEATURES, label).agg(F.count("*").alias("clicks"))
    )
    examples = materialize(
        by_source.groupBy(*_FEATURES, "label").agg(*sum_columns("clicks"))
    )

    hasher = FeatureHasher(
        inputCols=[*_FEATURES], outputCol="features", numFeatures=2**hash_bits
    )
    reg_param = PRIOR_PRECISION / examples.agg(F.sum("clicks")).first()[0]
    estimator = LogisticRegression(
        weightCol="clicks",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iterations,
    )
    regression = Pipeline(stages=[hasher, estimator]).fit(examples)

    orders = F.sum(F.col("clicks") * F.col("label"))
    expected_orders = F.sum(F.col("clicks") * vector_to_array("probability")[1])
    factor = ((orders + PRIOR_ORDERS) / (expected_orders + PRIOR_ORDERS)).alias(
        "source_factor"
    )
    return PropensityModel(
        regression, regression.transform(by_source).groupBy("source").agg(factor)
    )


def predict_propensity(model: PropensityModel, clicks: DataFrame) -> DataFrame:
    """Add ``probability``, strictly between 0 and 1. ``CATEGORICAL_COLUMNS`` are returned trimmed and lowercased."""
    scored = model.regression.transform(
        lookup_join(_with_features(clicks), model.source_factors, ["source"], "left")
    )
    odds = F.exp(vector_to_array("rawPrediction")[1]) * F.coalesce(
        "source_factor", F.lit(1.0)
    )
    return scored.select(
        *clicks.columns, _clamp_probability(1 - 1 / (1 + odds)).alias("probability")
    )


def compare_log_loss(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model, the price rule and the training base rate on labelled clicks."""
    base_rate = F.lit(
        training.agg(F.avg(F.col("is_converted").cast("double"))).first()[0]
    ).cast("double")

    def log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(
                _clamp_probability(
                    F.when(F.col("is_converted"), probability).otherwise(
                        1 - probability
                    )
                )
            )
        )

    return scored.filter(all_not_null("is_converted")).agg(
        F.count("*").alias("clicks"),
        log_loss(F.col("probability")).alias("model_log_loss"),
        log_loss(F.coalesce(price_based_cvr(), base_rate)).alias("price_rule_log_loss"),
        log_loss(base_rate).alias("base_rate_log_loss"),
    )


def _with_features(clicks: DataFrame) -> DataFrame:
    price = F.col("product_price").cast("double")
    log_price = F.log(
        (F.least(price, F.lit(PRICE_CEILING)) + PRICE_OFFSET) / PRICE_SCALE
    )
    return clicks.withColumns(
        {
            "log_price": F.when(
                price > 0, F.rint(log_price / PRICE_STEP) * PRICE_STEP
            ).otherwise(0.0),
            "has_price": F.coalesce(price > 0, F.lit(False)),
            "source": F.lower(F.trim("utm_source")),
            **{name: F.lower(F.trim(name)) for name in CATEGORICAL_COLUMNS},
        }
    )


def _clamp_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
