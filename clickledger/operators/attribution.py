"""Multi-touch attribution of sales to the clicks that led up to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, sum_columns
from clickledger.functions.wallclock import HOUR, to_micros
from clickledger.operators.clicks import current_clicks
from clickledger.operators.ordering import running_totals
from clickledger.workspace import materialize

LOOKBACK = 168 * HOUR

_CLICK_COLUMNS = ("user_id", "timestamp", "utm_source", "product_price", "is_converted")
_CREDITS = ("first_revenue", "linear_revenue")


def multi_touch_attribution(
    click_log: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute each source's revenue under first-click, last-click and linear attribution.

    A sale's touchpoints are its own click and the user's clicks in the preceding ``lookback`` microseconds. Joining
    sales to touchpoints would be quadratic for a highly active user. Instead, clicks are numbered in user and time
    order, so each sale's touchpoints form a contiguous range. Its credit is added at the start of the range and
    subtracted after the end, and a running total gives every click its credit from all sales at once. Clicks outside
    every sale's range are dropped as soon as they are numbered.
    """
    clicks = current_clicks(click_log, *_CLICK_COLUMNS, reread_conflicts=True)
    timeline = _build_timeline(
        clicks.filter(all_not_null("user_id", "timestamp", "utm_source")), lookback
    )
    in_lookback = materialize(timeline.filter(F.col("touches") > 0))
    touchpoints = in_lookback.filter("is_click = 1").withColumnRenamed(
        "value", "last_revenue"
    )
    events = touchpoints.unionByName(
        _compute_credit_deltas(in_lookback), allowMissingColumns=True
    )
    attributed = running_totals(
        events, ["number", "is_click", "click_id"], **{name: name for name in _CREDITS}
    )
    return (
        attributed.filter("is_click = 1")
        .groupBy("utm_source")
        .agg(*sum_columns("touches", "first_revenue", "last_revenue", "linear_revenue"))
    )


def _build_timeline(clicks: DataFrame, lookback: int) -> DataFrame:
    """Return the clicks plus a marker row at the start of each sale's lookback window.

    ``number`` is the running click count, and ``touches`` is the number of lookback windows containing the row.
    """
    is_sale = F.col("is_converted")
    is_marker = F.col("is_click") == 0
    events = clicks.withColumn(
        "is_click", F.explode(F.when(is_sale, F.lit([0, 1])).otherwise(F.lit([1])))
    ).select(
        "user_id",
        (to_micros("timestamp") - F.when(is_marker, lookback).otherwise(0)).alias(
            "time"
        ),
        "is_click",
        "click_id",
        "utm_source",
        F.when(is_sale, F.coalesce("product_price", F.lit(0))).alias("value"),
        F.when(is_marker, 1).when(is_sale, -1).otherwise(0).alias("opens"),
    )
    with_totals = running_totals(
        events,
        ["user_id", "time", "is_click", "click_id"],
        number="is_click",
        open="opens",
    )
    # The converting click closes its lookback window but still counts as a touchpoint.
    touch_count = F.col("open") + F.when(F.col("opens") < 0, 1).otherwise(0)
    return with_totals.select(
        "number",
        "is_click",
        "click_id",
        "utm_source",
        "value",
        touch_count.alias("touches"),
    )


def _compute_credit_deltas(timeline: DataFrame) -> DataFrame:
    """Return the credit deltas that take effect just before the click with each ``number``."""
    first = F.col("first")
    last = F.col("last")
    value = F.col("value")
    sales = (
        timeline.filter(all_not_null("value"))
        .groupBy("click_id", "value")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    # Decimals cancel exactly, whereas doubles would leave a rounding error on every later click.
    linear_credit = (value / (last - first + 1)).cast("decimal(28,16)")
    zero = F.lit(0)

    def build_delta(number: Column, *amounts: Column) -> Column:
        return F.struct(
            number.alias("number"),
            *[amount.alias(name) for name, amount in zip(_CREDITS, amounts)],
        )

    deltas = F.array(
        build_delta(first, value, linear_credit),
        build_delta(first + 1, -value, zero),
        build_delta(last + 1, zero, -linear_credit),
    )
    return sales.select(F.lit(0).alias("is_click"), "click_id", F.inline(deltas))
