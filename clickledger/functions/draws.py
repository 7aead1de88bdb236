"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on partitioning, and therefore on cluster size. These values depend only on a row's keys.
They use MD5, which every SQL engine supports, so that assignments can be audited outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
NULL_KEY = "<null>"


def uniform(salt: str, keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts give independent values for the same keys."""
    encoded_keys = [
        F.coalesce(_escape_key(F.col(key).cast("string")), F.lit(NULL_KEY))
        for key in keys
    ]
    digest = F.md5(F.concat_ws("|", F.lit(f"{salt}|{seed}"), *encoded_keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def choice(labels: Sequence[str], uniform_value: Column) -> Column:
    """Map a uniform value in [0, 1) to one of the labels, each with equal probability."""
    return F.get(F.lit(list(labels)), F.floor(uniform_value * len(labels)).cast("int"))


def _escape_key(key: Column) -> Column:
    """Escape backslashes, the delimiter and the null sentinel to prevent key collisions."""
    for token in ("\\", "|", NULL_KEY):
        key = F.replace(key, F.lit(token), F.lit(f"\\{token}"))
    return key
