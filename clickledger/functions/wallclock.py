"""Wall-clock date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.columns import as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00:00."""
    # Subtracting TIMESTAMP_NTZ values ignores daylight saving time, whereas casting to TIMESTAMP would not.
    return F.call_function("div", as_column(timestamp) - _epoch(), _microsecond())


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of :func:`to_micros`."""
    return _epoch() + _microsecond() * as_column(micros)


def slot(micros: Column | str, window_size: int) -> Column:
    """Round ``micros`` down to the start of its tumbling window of length ``window_size``."""
    micros = as_column(micros)
    return micros - F.pmod(micros, F.lit(window_size))


def truncate_to_month(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def truncate_to_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5
