"""Deterministic aggregates for cases where Spark's results depend on configuration or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(col: Column) -> Column:
    """Sum 64-bit integers, returning null only if there are no values or the final sum overflows."""
    return F.sum(col.cast("decimal(38,0)")).try_cast("bigint")


def coalesce_zero(col: Column | str) -> Column:
    """Replace null with zero, for counts from an outer join and sums over empty input."""
    return F.coalesce(col, F.lit(0))


def coalesce_false(condition: Column) -> Column:
    """Replace null with false so that a check on missing data can't pass silently."""
    return F.coalesce(condition, F.lit(False))


def length_stats(length: Column) -> list[Column]:
    """Compute a packet's ``cnt``, ``sum_len``, ``min_len`` and ``max_len`` for manifests and audits."""
    length = length.cast("bigint")
    return [
        F.count("*").alias("cnt"),
        F.sum(length).alias("sum_len"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
    ]
