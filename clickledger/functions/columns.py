"""Column helpers for null handling, aggregation and type casting."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from the number's string form, so that monetary multiplication stays exact."""
    return F.lit(Decimal(str(number)))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array from one constant-folded JSON literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def clip_lower(value: Column | str, bound: Column | str) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves null values."""
    return F.when(F.isnotnull(value), F.greatest(value, bound))


def clip_upper(value: Column | str, bound: Column | str) -> Column:
    """Clip values to an upper bound. Unlike ``least``, this preserves null values."""
    return F.when(F.isnotnull(value), F.least(value, bound))


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down into Parquet scans."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def count_row_nulls(*columns: str) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum((F.isnull(name).cast("long") for name in columns), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column with :func:`total`, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def fill_nulls_with_zero(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls with 0."""
    return {name: F.coalesce(name, F.lit(0)) for name in columns}


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this last, because sums of doubles depend on row order."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
