"""Deterministic sampling that is independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError

# Knuth's multiplicative hash, mapped to 1,000 buckets.
HASH_MULTIPLIER = 2654435761
SAMPLE_BUCKETS = 1000


def sample_by_key(df: DataFrame, key: str, per_mille: int) -> DataFrame:
    """Return all rows for about ``per_mille`` of every 1,000 integer keys, excluding null keys.

    The same keys are sampled in every table and on every cluster, so samples can be joined.
    """
    if not 0 <= per_mille <= SAMPLE_BUCKETS:
        raise DefinitionError(f"per_mille must lie between 0 and {SAMPLE_BUCKETS}")
    # Applying the modulus to both factors first gives the same remainder without overflow.
    bucket = (
        F.pmod(F.col(key), F.lit(SAMPLE_BUCKETS))
        * (HASH_MULTIPLIER % SAMPLE_BUCKETS)
        % SAMPLE_BUCKETS
    )
    return df.filter(bucket < per_mille)
