"""Number formatting for display.

Rounding uses a double's exact binary value, so 25.99 / 2 is formatted as 12.99. Spark's ``round`` and
``format_string`` use its shortest decimal representation instead and would give 13.00.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.columns import as_column, decimal_literal


def format_fixed(
    value: Column | str, places: int = 2, thousands: bool = False
) -> Column:
    """Format a number as fixed-point, e.g. ``1234.50`` or ``1,234.50``. Infinities become ``inf`` and ``-inf``."""

    def render(number: Column) -> Column:
        formatted_large = F.when(
            F.abs(number).between(2.0**40, 2.0**90),
            F.format_number(_to_exact_decimal(number), places),
        )
        with_separators = formatted_large.otherwise(F.format_number(number, places))
        formatted = (
            with_separators if thousands else F.replace(with_separators, F.lit(","))
        )
        return (
            F.when(number == math.inf, "inf")
            .when(number == -math.inf, "-inf")
            .otherwise(formatted)
        )

    # Wrap the value in a one-element array so that it is evaluated once, rather than once per reference above.
    return F.transform(F.array(as_column(value).cast("double")), render)[0]


def format_money(value: Column | str, thousands: bool = False) -> Column:
    """Format an amount as currency, e.g. ``$1234.50``. A minus sign follows the currency symbol."""
    return F.concat(F.lit("$"), format_fixed(value, 2, thousands))


def percent(value: Column | str, places: int = 2) -> Column:
    """Format a ratio as a percentage, e.g. 0.125 as ``12.50%``."""
    return F.concat(
        format_fixed(as_column(value).cast("double") * 100, places), F.lit("%")
    )


def text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns into one string column."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def _to_exact_decimal(number: Column) -> Column:
    """Convert a large double to a decimal in two parts. A direct cast would keep only 17 significant digits."""
    low = number % float(2**32)
    high = ((number - low) / float(2**32)).cast("long")
    return (high * decimal_literal(2**32)).cast("decimal(28,0)") + low.cast(
        "decimal(19,9)"
    )
