"""Partition specs for stored tables, so that jobs read and rewrite only the partitions they need."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The partition for rows with a null partition value, and the only partition of an unpartitioned table.
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Periods:
    """Partition by the day or month of a date column. The partition value is the first day of the period."""

    period: Literal["day", "month"]
    column: str = "date"

    def part_of(self, day: dt.date) -> str:
        return (day if self.period == "day" else day.replace(day=1)).isoformat()

    def part(self) -> Column:
        return (
            F.col(self.column)
            if self.period == "day"
            else F.trunc(self.column, "month")
        )


@dataclass(frozen=True)
class BucketPartitioning:
    """Assign ranges of ``span`` ids round-robin to ``count`` buckets, so ids that increase over time touch only a few."""

    column: str
    span: int
    count: int = 1024

    def part(self) -> Column:
        return F.pmod(
            F.call_function("div", F.col(self.column), F.lit(self.span)),
            F.lit(self.count),
        )


@dataclass(frozen=True)
class ValuePartitioning:
    """Partition by a low-cardinality column of path-safe strings."""

    column: str

    def part(self) -> Column:
        return F.col(self.column)


PartitionSpec = Periods | BucketPartitioning | ValuePartitioning

BY_DAY = Periods("day")
BY_MONTH = Periods("month")


def parse_partition_spec(fields: Mapping[str, Any] | None) -> PartitionSpec | None:
    """Deserialize a partition spec from its fields, or return None if there are none."""
    if not fields:
        return None
    return (
        Periods
        if "period" in fields
        else BucketPartitioning if "span" in fields else ValuePartitioning
    )(**fields)


def get_partition_column(spec: PartitionSpec) -> str:
    """Return the partition column name. Daily specs use the date column itself, so filters on it prune partitions."""
    return spec.column if isinstance(spec, Periods) and spec.period == "day" else "part"
