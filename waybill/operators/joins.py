"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.session import fits_broadcast
from waybill.sources.folders import pin

MAX_HOT_KEYS = 1_000
MIN_ROWS_PER_SALT = 5_000

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    store: Callable[[DataFrame], DataFrame] | None = pin,
) -> DataFrame:
    """Join ``df`` to a lookup table with roughly one row per join key.

    ``lookup`` is broadcast if it is within the session's threshold, which avoids shuffling ``df``.
    Otherwise, the most frequent keys are salted and their lookup rows are replicated for each salt.
    Any other key accounts for at most ``1 / MAX_HOT_KEYS`` of the rows.

    ``store`` materializes ``lookup`` if its estimated size is too large to broadcast. Pass a
    scratch directory's ``pin`` to have the files cleaned up with it, or None if ``lookup`` is read
    directly from files.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise DefinitionError(
            f"unknown join {how!r}; use {', '.join(_SUPPORTED_JOIN_TYPES)}"
        )
    on = list(on)
    if store and not fits_broadcast(lookup):
        # Spark's estimate ignores filters and aggregations. Materializing gives the actual size.
        lookup = store(lookup)
    if fits_broadcast(lookup):
        joined = df.join(F.broadcast(lookup), on, how)
    else:
        joined = _salted_join(df, lookup, on, how)
    return joined.select(
        *df.columns, *[c for c in joined.columns if c not in df.columns]
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_needed = F.least(
        F.ceil(F.col("_rows") / MIN_ROWS_PER_SALT), F.lit(max_salts)
    ).cast("int")
    hot_keys = F.broadcast(
        df.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*on).alias("_hot"), salts_needed.alias("_salts"))
    )
    # Struct comparison treats null fields as equal, so null keys are salted like any other.
    is_hot = F.struct(*on) == F.col("_hot")
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by partition id: it distributes exact duplicates and is stable across task retries.
    salted = (
        df.withColumn("_salt", F.spark_partition_id())
        .join(hot_keys, is_hot, "left")
        .select(*df.columns, (F.col("_salt") % num_salts).alias("_salt"))
    )
    replicated_lookup = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
