"""Short-term forecasts of each active partner's daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ratios import ratio_or_null
from clickledger.functions.wallclock import is_weekend
from clickledger.operators.fact import filter_dates
from clickledger.operators.rollups import aggregate_by_partner
from clickledger.workspace import materialize

FORECAST_MEASURES = ("orders", "revenue")
HISTORY_DAYS = 28
MIN_ACTIVE_DAYS = 20


def forecast_partner_sales(
    conversions: DataFrame,
    campaigns: DataFrame,
    history_end: dt.date,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily orders and revenue after ``history_end``, alongside actuals where available.

    A partner's baseline level is the average of the mean and median over its last four weeks: the mean alone is
    sensitive to a single large sale, and the median alone is biased low. Weekend seasonality is pooled across the whole
    programme, because one partner's eight weekend days are too small a sample to estimate it.
    """
    history_start = history_end - dt.timedelta(HISTORY_DAYS - 1)
    recent_conversions = filter_dates(
        conversions, history_start, history_end + dt.timedelta(horizon_days)
    )
    daily_sales = materialize(
        aggregate_by_partner(recent_conversions, campaigns, FORECAST_MEASURES, ["date"])
    )
    history = filter_dates(daily_sales, end=history_end)
    seasonal_factor = _weekend_seasonality_factor(history)

    levels = (
        history.groupBy("partner_id")
        .agg(
            *[
                F.collect_list(F.col(name).cast("double") / seasonal_factor).alias(name)
                for name in FORECAST_MEASURES
            ]
        )
        .filter(F.array_size("orders") >= MIN_ACTIVE_DAYS)
        .select(
            "partner_id",
            *[_level(F.col(name)).alias(f"{name}_level") for name in FORECAST_MEASURES],
        )
    )
    horizon = levels.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    forecast_dates = horizon.withColumn(
        "date", F.date_add(F.lit(history_end), "days_ahead")
    )
    return forecast_dates.join(daily_sales, ["partner_id", "date"], "left").select(
        "partner_id",
        "date",
        *[
            F.coalesce(name, F.lit(0)).alias(f"actual_{name}")
            for name in FORECAST_MEASURES
        ],
        *[
            (F.col(f"{name}_level") * seasonal_factor).alias(f"forecast_{name}")
            for name in FORECAST_MEASURES
        ],
    )


def _weekend_seasonality_factor(history: DataFrame) -> Column:
    """Estimate a date's multiplier relative to the average day from the weekend order share, clamped to [0.5, 2]."""
    orders = F.greatest("orders", F.lit(0))
    weekend_orders = F.sum(F.when(is_weekend("date"), orders).otherwise(0))
    weekend_share = history.agg(
        ratio_or_null(weekend_orders, F.sum(orders)).otherwise(2 / 7)
    ).first()[0]
    weekend_factor, weekday_factor = (
        min(max(factor, 0.5), 2.0)
        for factor in (weekend_share * 7 / 2, (1 - weekend_share) * 7 / 5)
    )
    return F.when(is_weekend("date"), weekend_factor).otherwise(weekday_factor)


def _level(values: Column) -> Column:
    """Return the average of the historical mean and median, floored at zero. Missing days count as zeros."""
    sorted_values = F.sort_array(
        F.concat(
            values, F.array_repeat(F.lit(0.0), HISTORY_DAYS - F.array_size(values))
        )
    )
    mean = F.aggregate(sorted_values, F.lit(0.0), lambda acc, x: acc + x) / HISTORY_DAYS
    median = (
        sorted_values[(HISTORY_DAYS - 1) // 2] + sorted_values[HISTORY_DAYS // 2]
    ) / 2
    return F.greatest((mean + median) / 2, F.lit(0.0))
