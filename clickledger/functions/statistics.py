"""Aggregates and threshold checks for outlier detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance: depending on row order, a score equal to its threshold may evaluate slightly above it.
ROUNDING_MARGIN = 1 + 1e-12


def abs_exceeds(score: Column, threshold: float) -> Column:
    """Return whether the absolute score is strictly above the threshold, allowing for rounding error."""
    return F.abs(score) > threshold * ROUNDING_MARGIN


def weighted_mean_stddev(value: Column, weight: Column) -> Column:
    """Aggregate to a struct of the frequency-weighted ``mean`` and sample standard ``deviation``.

    The deviation is null if all values are equal. It is derived from two covariances, which Spark computes in one
    numerically stable pass; a naive sum of squares would lose precision for a small variance around a large mean.
    """
    x = value.cast("double")
    total_weight = F.sum(weight)
    mean = F.try_divide(F.sum(x * weight), total_weight)
    sum_squared_deviations = F.count(x) * (
        F.covar_pop(x * weight, x) - mean * F.covar_pop(weight, x)
    )
    stddev = F.when(
        F.min(value) < F.max(value),
        F.sqrt(F.try_divide(sum_squared_deviations, total_weight - 1)),
    )
    return F.struct(mean.alias("mean"), stddev.alias("deviation"))
