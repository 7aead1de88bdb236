"""Safe division for reports, with four policies for zero or negative denominators.

None of them raises in ANSI mode or returns NaN, which Spark would sort above every number.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.columns import as_column

Division = Callable[[Column | str, Column | str], Column]


def quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles. The denominator must be non-zero."""
    # Zero divided by a negative number gives -0.0; adding 0.0 normalizes it to 0.0.
    return (
        as_column(numerator).cast("double") / as_column(denominator).cast("double")
        + 0.0
    )


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, quotient(numerator, denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0. Used for headline KPIs."""
    return ratio_or_null(numerator, denominator).otherwise(0.0)


def raw_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for 0/0 and signed infinity for any other x/0. Negative denominators are allowed."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    zero_division_result = F.when(numerator > 0, math.inf).when(
        numerator < 0, -math.inf
    )
    return F.when(denominator == 0, zero_division_result).otherwise(
        quotient(numerator, denominator)
    )


def ratio_or_infinity(numerator: Column | str, denominator: Column | str) -> Column:
    """Like :func:`raw_ratio`, but return 0 instead of null. Used in rankings so that zero-cost revenue ranks first."""
    return F.coalesce(raw_ratio(numerator, denominator), F.lit(0.0))
