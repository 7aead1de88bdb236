"""Conversion rate estimates where raw counts are insufficient: for small campaigns, and per device and channel."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total, sum_columns
from clickledger.functions.ratios import quotient, ratio_or_null, ratio_or_zero
from clickledger.operators.fact import CAMPAIGN_DAY, aggregate_daily_sales
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import assign_ids
from clickledger.operators.rollups import compute_campaign_funnels, join_verticals
from clickledger.schemas import Warehouse
from clickledger.workspace import materialize, stage

SEGMENT_COLUMNS = ("device_type", "channel")


class EMStepResult(NamedTuple):
    """Each cell's input ``rate`` and updated rate (``improved``), with the log-likelihood of the input rates."""

    cells: DataFrame
    likelihood: float
    largest_growth: float | None


def rate_prior(successes: str, trials: str) -> Column:
    """Aggregate to the pooled ``mean`` rate and the ``variance`` between true rates, excluding sampling variance."""
    mean = ratio_or_null(F.sum(successes), F.sum(trials))
    mean_square = ratio_or_null(
        F.sum(F.col(successes) * ratio_or_null(successes, trials)), F.sum(trials)
    )
    sampling_variance = (
        mean * (1 - mean) * ratio_or_null(F.count_if(F.col(trials) > 0), F.sum(trials))
    )
    return F.struct(
        mean.alias("mean"),
        (mean_square - mean * mean - sampling_variance).alias("variance"),
    )


def campaign_rate_estimates(tables: Warehouse) -> DataFrame:
    """Shrink each campaign's conversion rate toward its vertical's, using a method-of-moments beta prior."""
    clicks, orders = F.col("clicks"), F.col("orders")
    valid_funnels = compute_campaign_funnels(tables).filter(
        (clicks > 0) & orders.between(0, clicks)
    )
    campaigns = materialize(
        join_verticals(valid_funnels, tables).select(
            "campaign_id", "vertical", "clicks", "orders"
        )
    )
    priors = campaigns.groupBy("vertical").agg(
        rate_prior("orders", "clicks").alias("prior")
    )
    mean = F.col("prior.mean")
    variance = F.col("prior.variance")
    prior_strength = F.greatest(mean * (1 - mean) / variance - 1, F.lit(0.0))
    estimate = F.when(
        variance > 0, (orders + prior_strength * mean) / (clicks + prior_strength)
    ).otherwise(mean)
    return lookup_join(campaigns, priors, ["vertical"]).select(
        *campaigns.columns,
        quotient(orders, clicks).alias("raw_rate"),
        mean.alias("prior_rate"),
        estimate.alias("estimated_rate"),
    )


def device_channel_rates(
    traffic: DataFrame, conversions: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate conversion rates per cell (device and channel) from orders recorded only per campaign-day.

    Daily orders are modelled as Poisson, with a mean of clicks times rate summed over cells. Expectation-maximisation
    (EM) finds the maximum-likelihood rates: each iteration allocates every day's orders to its cells using the current
    rates. The fit stops when no rate's relative increase exceeds ``tolerance``. Convergence is guaranteed because the
    likelihood never decreases. The rates stay in a DataFrame throughout, so any number of cells is supported.
    """
    valid_traffic = traffic.filter((F.col("clicks") > 0) & all_not_null(*CAMPAIGN_DAY))
    cells = assign_ids(
        valid_traffic.groupBy(*SEGMENT_COLUMNS).agg(*sum_columns("clicks")),
        "cell",
        SEGMENT_COLUMNS,
    )
    # A day without orders affects the likelihood only through the cells' total clicks.
    days = valid_traffic.groupBy(*CAMPAIGN_DAY, *SEGMENT_COLUMNS).agg(
        F.sum("clicks").alias("day_clicks")
    )
    days = lookup_join(
        days,
        aggregate_daily_sales(conversions).filter(F.col("orders") > 0),
        CAMPAIGN_DAY,
    )
    days = lookup_join(days, cells, SEGMENT_COLUMNS, match_nulls=True).select(
        *CAMPAIGN_DAY, "cell", "clicks", "day_clicks", "orders"
    )
    rates = _run_squarem(
        partial(_run_em_step, stage(days, "selling-days")),
        cells.select("cell", F.lit(1.0)),
        tolerance,
    )
    fitted = cells.join(rates, "cell", "left").fillna({"rate": 0.0})
    return fitted.select(
        *SEGMENT_COLUMNS,
        "clicks",
        "rate",
        (F.col("clicks") * F.col("rate")).alias("estimated_orders"),
    )


def _run_em_step(days: DataFrame, rates: DataFrame) -> EMStepResult:
    """Run one EM iteration on ``rates``, a two-column DataFrame of cell ID and rate."""
    weighted = lookup_join(days, rates.toDF("cell", "rate"), ["cell"]).withColumn(
        "weight", F.expr("day_clicks * rate")
    )
    with_expected = weighted.withColumn(
        "expected", F.sum("weight").over(Window.partitionBy(*CAMPAIGN_DAY))
    )
    allocated_orders = F.col("orders") * F.col("weight") / F.col("expected")
    cells = with_expected.groupBy("cell", "clicks", "rate").agg(
        (F.sum(allocated_orders) / F.col("clicks")).alias("improved"),
        (
            F.sum(allocated_orders * F.log("expected"))
            - F.col("clicks") * F.col("rate")
        ).alias("fit"),
    )
    cells = stage(cells, "cell-rates")
    return EMStepResult(
        cells, *cells.agg(total("fit"), F.max(F.try_divide("improved", "rate"))).first()
    )


def _run_squarem(
    em_step: Callable[[DataFrame], EMStepResult],
    initial_rates: DataFrame,
    tolerance: float,
) -> DataFrame:
    """Iterate ``em_step`` to its fixed point with two-step SQUAREM extrapolation (Varadhan and Roland, 2008)."""
    current = em_step(initial_rates)
    while True:
        first_step = em_step(current.cells.select("cell", "improved"))
        if (first_step.largest_growth or 0.0) <= 1 + tolerance:
            return first_step.cells.select("cell", "rate")
        second_step = em_step(first_step.cells.select("cell", "improved"))
        iterates = first_step.cells.join(
            second_step.cells.select("cell", F.col("improved").alias("twice")), "cell"
        )
        rate_0 = F.col("rate")
        rate_1 = F.col("improved")
        rate_2 = F.col("twice")
        first_diff = rate_1 - rate_0
        second_diff = rate_2 - 2 * rate_1 + rate_0
        step_size = max(
            1.0,
            iterates.agg(
                F.sqrt(ratio_or_zero(F.sum(first_diff**2), F.sum(second_diff**2)))
            ).first()[0],
        )
        # Put a lower bound on the extrapolated rate, because EM cannot recover from a rate of zero.
        extrapolated = em_step(
            iterates.select(
                "cell",
                F.greatest(
                    rate_0 + 2 * step_size * first_diff + step_size**2 * second_diff,
                    rate_2 / 10,
                ),
            )
        )
        current = (
            extrapolated
            if extrapolated.likelihood >= second_step.likelihood
            else second_step
        )
