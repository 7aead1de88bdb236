"""Rank traffic sources by anomaly score, for review before commission is paid.

A high score warrants investigation but is not proof of fraud.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total
from clickledger.functions.ratios import ratio_or_null
from clickledger.models.rates import rate_prior
from clickledger.operators.clicks import current_clicks, with_referrer_host
from clickledger.operators.enrichment import with_sales
from clickledger.operators.lookups import lookup_partner_id
from clickledger.operators.ordering import assign_ids
from clickledger.operators.visitors import flag_bursts
from clickledger.workspace import materialize, stage

NIGHT_ENDS_AT_HOUR = 6


class Signal(NamedTuple):
    """A ratio, ``part / base``, that is suspicious when high or, if ``two_sided``, when either high or low.

    ``trials`` is the column that counts independent observations: a visitor's clicks are correlated in hour and referrer.
    """

    name: str
    part: str
    base: str
    trials: str
    two_sided: bool = False


SIGNALS = (
    Signal("burst_share", "burst_clicks", "clicks", trials="clicks"),
    Signal("night_share", "night_clicks", "clicks", trials="visitors"),
    Signal(
        "repeat_share", "repeat_clicks", "identified_clicks", trials="identified_clicks"
    ),
    Signal("foreign_referrer_share", "foreign_clicks", "clicks", trials="visitors"),
    Signal(
        "conversion_rate",
        "orders",
        "labelled_clicks",
        trials="labelled_clicks",
        two_sided=True,
    ),
)


def fraud_scores(click_log: DataFrame, partners: DataFrame) -> DataFrame:
    """Rank all sources by the L2 norm of their signal z-scores, reporting the top signal as ``main_reason``.

    Each z-score accounts for both sampling variance and normal between-source variance, so neither very small nor very
    large sources score high on volume alone. ``partner_id`` is null for unregistered sources.
    """
    source_stats = materialize(aggregate_source_signals(click_log))
    priors = source_stats.agg(
        *[rate_prior(signal.part, signal.base) for signal in SIGNALS]
    ).first()
    z_scores = {
        signal.name: _signal_z_score(signal, *prior)
        for signal, prior in zip(SIGNALS, priors)
    }
    top_signal = F.greatest(
        *[
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    scored = lookup_partner_id(source_stats, partners).select(
        "utm_source",
        "partner_id",
        "clicks",
        "commission_due",
        *[
            ratio_or_null(signal.part, signal.base).alias(signal.name)
            for signal in SIGNALS
        ],
        F.round(F.sqrt(sum(z**2 for z in z_scores.values())), 6).alias("score"),
        F.when(top_signal["z"] > 0, top_signal["name"]).alias("main_reason"),
    )
    return assign_ids(scored, "rank", [F.desc("score"), "utm_source"])


def aggregate_source_signals(click_log: DataFrame) -> DataFrame:
    """Aggregate the signal input counts and the commission due for each source."""
    columns = (
        "user_id",
        "timestamp",
        "utm_source",
        "referrer_url",
        "product_price",
        "is_converted",
        "commission_rate",
    )
    enriched = with_sales(
        current_clicks(click_log, *columns).filter(all_not_null("utm_source"))
    )
    clicks = stage(with_referrer_host(enriched), "fraud-clicks")

    source_totals = clicks.groupBy("utm_source").agg(
        F.count("*").alias("clicks"),
        F.count_if(F.hour("timestamp") < NIGHT_ENDS_AT_HOUR).alias("night_clicks"),
        F.count("user_id").alias("identified_clicks"),
        (F.count("user_id") - F.count_distinct("user_id")).alias("repeat_clicks"),
        F.count("is_converted").alias("labelled_clicks"),
        F.count_if("is_converted").alias("orders"),
        total("commission_amt").alias("commission_due"),
    )
    burst_counts = (
        flag_bursts(clicks)
        .filter("is_suspect")
        .groupBy("utm_source")
        .agg(F.sum("clicks").alias("burst_clicks"))
    )
    host_counts = (
        clicks.filter(all_not_null("host")).groupBy("utm_source", "host").count()
    )
    top_host_counts = host_counts.groupBy("utm_source").agg(
        F.max("count").alias("home_clicks")
    )
    source_stats = source_totals.join(burst_counts, "utm_source", "left").join(
        top_host_counts, "utm_source", "left"
    )
    return (
        source_stats.fillna(0, ["burst_clicks", "home_clicks"])
        .withColumn("foreign_clicks", F.col("clicks") - F.col("home_clicks"))
        .withColumn("visitors", F.col("clicks") - F.col("repeat_clicks"))
    )


def _signal_z_score(
    signal: Signal, mean: float | None, variance: float | None
) -> Column:
    """Return the z-score of a source's rate against the pooled rate, in the suspicious direction and floored at zero."""
    if not mean or mean == 1:
        return F.lit(0.0)
    # The arcsine transform stabilises sampling variance across rates, so a single rare event doesn't inflate the score.
    arcsine_diff = F.asin(F.sqrt(ratio_or_null(signal.part, signal.base))) - F.asin(
        F.sqrt(F.lit(mean))
    )
    between_source_variance = max(variance, 0.0) / (4 * mean * (1 - mean))
    z_score = arcsine_diff / F.sqrt(
        ratio_or_null(F.lit(0.25), signal.trials) + between_source_variance
    )
    return F.greatest(F.abs(z_score) if signal.two_sided else z_score, F.lit(0.0))
