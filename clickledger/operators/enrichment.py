"""Model the values missing from a click log: labels, impressions, sales and commission.

These are deterministic samples, not measurements. :func:`with_sales` prefers observed columns wherever they exist.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import as_column
from clickledger.functions.draws import DEFAULT_SEED, choice, uniform
from clickledger.schemas import RATE

Range = tuple[float, float]

# Labels assigned to partners and campaigns.
VERTICALS = ("Tech", "Fashion", "Home", "Beauty", "Finance")
VARIANTS = ("A", "B")

# Sampling ranges for unknown click-through and commission rates.
CTR_RANGE = (0.005, 0.035)
COMMISSION_RANGE = (0.20, 0.30)

# Price-based conversion probability: BASE_CVR * PRICE_SCALE / (price + PRICE_OFFSET), clamped to CVR_RANGE.
BASE_CVR = 0.05
PRICE_SCALE = 50.0
PRICE_OFFSET = 10
CVR_RANGE = (0.01, 0.15)

TRAFFIC_GRAIN = ("date", "utm_source", "utm_campaign", "device_type", "channel")


def assign_label(
    df: DataFrame,
    output_col: str,
    labels: Sequence[str],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each key a uniformly sampled label. The label is deterministic and independent of other rows."""
    return df.withColumn(output_col, choice(labels, uniform(output_col, keys, seed)))


def assign_vertical(partners: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each partner a ``vertical``, keyed on partner name."""
    return assign_label(partners, "vertical", VERTICALS, ["partner_name"], seed)


def assign_variant(campaigns: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign campaigns uniformly to the two landing page variants, keyed on partner and campaign name."""
    sample = uniform("variant", ["partner_name", "campaign_name"], seed)
    return campaigns.withColumn("landing_page_variant", choice(VARIANTS, sample))


def estimate_impressions(
    traffic: DataFrame,
    ctr: Range | Column | str = CTR_RANGE,
    keys: Sequence[str] = TRAFFIC_GRAIN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``impressions`` to clicks divided by the click-through rate, rounded down and never less than clicks.

    ``ctr`` is a column, or a range from which to sample one rate per ``keys``. A null rate gives null.
    """
    rate = (
        ctr[0] + (ctr[1] - ctr[0]) * uniform("ctr", keys, seed)
        if isinstance(ctr, tuple)
        else as_column(ctr)
    )
    impressions = F.floor(F.try_divide(F.col("clicks"), rate)).cast("long")
    return traffic.withColumn(
        "impressions", F.when(rate.isNotNull(), F.greatest("clicks", impressions))
    )


def price_based_cvr(price: Column | str = "product_price") -> Column:
    """Return the conversion probability, which is higher for cheaper products, or null if the price is missing."""
    min_cvr, max_cvr = CVR_RANGE
    shifted_price = as_column(price).cast("double") + PRICE_OFFSET
    clamped_cvr = F.least(
        F.greatest(BASE_CVR * (PRICE_SCALE / shifted_price), F.lit(min_cvr)),
        F.lit(max_cvr),
    )
    return F.when(shifted_price == 0, max_cvr).when(
        shifted_price.isNotNull() & ~F.isnan(shifted_price), clamped_cvr
    )


def score_propensity(clicks: DataFrame) -> DataFrame:
    """Add ``cvr_prob``, each click's price-based conversion probability."""
    return clicks.withColumn("cvr_prob", price_based_cvr())


def sample_conversions(
    clicks: DataFrame, keys: Sequence[str] = ("click_id",), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``is_converted`` with probability ``cvr_prob``. A click with a null probability never converts."""
    return clicks.withColumn(
        "is_converted", _sample_conversion(F.col("cvr_prob"), keys, seed)
    )


def attribute_revenue(clicks: DataFrame) -> DataFrame:
    """Add ``revenue_amt``: the product price for a converted click, otherwise 0."""
    return clicks.withColumn(
        "revenue_amt",
        F.when(F.col("is_converted"), F.col("product_price")).otherwise(0),
    )


def apply_commission(
    clicks: DataFrame,
    rate: Range | Column | str = COMMISSION_RANGE,
    keys: Sequence[str] = ("click_id",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``commission_amt``, the partner's share of ``revenue_amt``, not rounded to cents.

    ``rate`` is a column, or a range from which to sample one rate per ``keys``, in whole basis points.
    """
    if isinstance(rate, tuple):
        rate = _sample_commission_rate(rate, keys, seed)
    revenue = F.col("revenue_amt")
    return clicks.withColumn(
        "commission_amt", F.when(revenue == 0, 0).otherwise(revenue * as_column(rate))
    )


def with_sales(
    clicks: DataFrame, keys: Sequence[str] = ("click_id",), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each click's revenue and commission, modelling the outcome and rate only if their columns are missing."""
    if "is_converted" not in clicks.columns:
        clicks = sample_conversions(score_propensity(clicks), keys, seed)
    rate = (
        "commission_rate" if "commission_rate" in clicks.columns else COMMISSION_RANGE
    )
    return apply_commission(attribute_revenue(clicks), rate, keys, seed)


def impute_outcomes(
    clicks: DataFrame,
    has_outcome_col: str,
    has_rate_col: str,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute ``is_converted``, and ``commission_rate`` for conversions, in clicks from mixed sources.

    A value is sampled unless its flag column marks it as observed. Observed values are preserved, even if null.
    """
    outcome = F.when(F.col(has_outcome_col), F.col("is_converted")).otherwise(
        _sample_conversion(price_based_cvr(), keys, seed)
    )
    sampled_rate = _sample_commission_rate(COMMISSION_RANGE, keys, seed)
    rate = F.when(F.col(has_rate_col), F.col("commission_rate")).when(
        F.col("is_converted"), sampled_rate
    )
    return clicks.withColumn("is_converted", outcome).withColumn(
        "commission_rate", rate
    )


def _sample_conversion(probability: Column, keys: Sequence[str], seed: int) -> Column:
    return F.coalesce(uniform("convert", keys, seed) < probability, F.lit(False))


def _sample_commission_rate(bounds: Range, keys: Sequence[str], seed: int) -> Column:
    min_bps, max_bps = (round(bound * 10_000) for bound in bounds)
    basis_points = min_bps + F.floor(
        (max_bps - min_bps) * uniform("commission", keys, seed)
    )
    return (basis_points * F.lit(Decimal("0.0001"))).cast(RATE)
