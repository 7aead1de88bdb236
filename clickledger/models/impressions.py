"""Estimate impressions from clicks instead of using a randomly sampled click-through rate.

Log impressions per click is modelled as the sum of an intercept, a segment (device and channel) effect and a campaign
effect. Campaigns without history fall back to a click volume effect. There is one effect per campaign, so the model is
stored as DataFrames that are joined and never collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import fill_nulls_with_zero
from clickledger.functions.ratios import ratio_or_null
from clickledger.operators.lookups import lookup_join
from clickledger.workspace import materialize

SEGMENT_COLUMNS = ("device_type", "channel")

# Shrinkage strength: each effect is fitted as if it had this many extra rows with a zero residual.
PRIOR_ROWS = 1.0


class ImpressionsModel(NamedTuple):
    level: float
    pooled_ctr: float
    cell_effects: DataFrame
    campaign_effects: DataFrame
    volume_effects: DataFrame


def is_valid_traffic() -> Column:
    """Return a predicate for traffic rows that are valid for training and evaluation."""
    return (F.col("clicks") > 0) & (F.col("impressions") >= F.col("clicks"))


def fit_impressions(traffic: DataFrame) -> ImpressionsModel:
    """Fit each effect to the residuals of the others, using valid rows only. Scans ``traffic`` once."""
    group_stats = materialize(
        traffic.filter(is_valid_traffic())
        .groupBy("campaign_id", *SEGMENT_COLUMNS, _volume_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.avg(F.log(F.col("impressions") / F.col("clicks"))).alias("target"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        )
    )
    intercept, pooled_ctr = group_stats.agg(
        ratio_or_null(F.sum(F.col("target") * F.col("rows")), F.sum("rows")).otherwise(
            0.0
        ),
        ratio_or_null(F.sum("clicks"), F.sum("impressions")).otherwise(1.0),
    ).first()

    def fit_effects(
        name: str, keys: tuple[str, ...], adjust_for: DataFrame | None = None
    ) -> DataFrame:
        df = group_stats
        residual = F.col("target") - intercept
        if adjust_for is not None:
            df = _with_effect(group_stats, adjust_for)
            residual = residual - F.col(adjust_for.columns[-1])
        return df.groupBy(*keys).agg(
            (F.sum(residual * F.col("rows")) / (F.sum("rows") + PRIOR_ROWS)).alias(name)
        )

    segment_effects = materialize(
        fit_effects(
            "cell_effect",
            SEGMENT_COLUMNS,
            adjust_for=fit_effects("campaign_effect", ("campaign_id",)),
        )
    )
    campaign_effects = fit_effects(
        "campaign_effect", ("campaign_id",), adjust_for=segment_effects
    ).filter(F.col("campaign_id").isNotNull())
    return ImpressionsModel(
        intercept,
        pooled_ctr,
        segment_effects,
        campaign_effects,
        fit_effects("volume_effect", ("volume",), adjust_for=segment_effects),
    )


def predict_impressions(model: ImpressionsModel, traffic: DataFrame) -> DataFrame:
    """Add ``estimated_impressions``, an integer estimate that is never less than ``clicks``."""
    df = traffic.select("*", _volume_bucket())
    for effects in (model.cell_effects, model.campaign_effects, model.volume_effects):
        df = _with_effect(df, effects)
    df = df.withColumns(fill_nulls_with_zero("cell_effect", "volume_effect"))
    impressions_per_click = F.exp(
        model.level
        + F.col("cell_effect")
        + F.coalesce("campaign_effect", "volume_effect")
    )
    estimate = F.greatest(
        "clicks", F.rint(F.col("clicks") * impressions_per_click).try_cast("long")
    )
    return df.select(*traffic.columns, estimate.alias("estimated_impressions"))


def compare_errors(model: ImpressionsModel, predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and the pooled CTR baseline on valid rows."""

    def mean_abs_log_error(estimate: Column) -> Column:
        return F.avg(F.abs(F.log(estimate / F.col("impressions"))))

    return predictions.filter(is_valid_traffic()).agg(
        F.count("*").alias("rows"),
        mean_abs_log_error(F.col("estimated_impressions")).alias("model_error"),
        mean_abs_log_error(F.col("clicks") / model.pooled_ctr).alias("baseline_error"),
    )


def _volume_bucket() -> Column:
    return F.floor(F.log2("clicks")).alias("volume")


def _with_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Left-join ``effects``, whose last column is the effect and whose other columns are null-safe join keys."""
    return lookup_join(df, effects, effects.columns[:-1], "left", match_nulls=True)
