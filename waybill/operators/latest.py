"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _version_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a sortable struct from a row. Non-key columns outside ``order_by`` break ties."""
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return F.struct(*order_by, *tiebreakers)


def _unpack_version_columns(
    version_col: str, df: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [name if name in keys else f"{version_col}.{name}" for name in df.columns]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``; nulls rank lowest.

    Partial aggregation means each task shuffles one row per key, however many versions it reads.
    ``count_as`` names an extra column with each key's row count before deduplication.
    """
    count_cols = [count_as] if count_as else []
    grouped = df.groupBy(*keys).agg(
        F.max(_version_struct(df, keys, order_by)).alias("_latest"),
        *[F.count("*").alias(name) for name in count_cols],
    )
    return grouped.select(*_unpack_version_columns("_latest", df, keys), *count_cols)


def get_latest_as_of(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key among those matching ``condition``, such as a load time cutoff.

    ``changed_since`` is true if the key's overall latest row differs in any of ``compare_cols``.
    """
    version = _version_struct(df, keys, order_by)
    grouped = df.groupBy(*keys).agg(
        F.max(F.when(condition, version)).alias("_then"), F.max(version).alias("_now")
    )
    as_of, latest = (
        F.struct(*[f"{side}.{c}" for c in compare_cols]) for side in ("_then", "_now")
    )
    return grouped.filter(F.col("_then").isNotNull()).select(
        *_unpack_version_columns("_then", df, keys),
        (as_of != latest).alias("changed_since"),
    )
