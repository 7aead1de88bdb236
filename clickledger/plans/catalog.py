"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import (
    audience,
    campaigns,
    ingest,
    loading,
    modelling,
    partners,
    quality,
    reporting,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        ingest,
        reporting,
        quality,
        campaigns,
        partners,
        audience,
        modelling,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
