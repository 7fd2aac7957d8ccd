"""Table partitioning strategies, so that an update rewrites only the affected partitions.

A partition column is derived from a source column and never replaces it: Spark would read an empty
partition value back as null, and file systems restrict the length and characters of names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import format_date, is_full_match

FEW_PARTITIONS_THRESHOLD = 16

_SAFE_NAME_PATTERN = r"[A-Za-z0-9_.-]{0,99}[A-Za-z0-9]"
_NULL_PARTITION_NAME = "~null"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column and the expression that computes its string value for each row.

    ``few`` means that a write touches few enough partitions for every task to write a file to each.
    """

    column: str
    folder: Column
    few: bool


def partition_by_value(column: str, few: bool = False) -> PartitionSpec:
    """Partition by column value, using the SHA-256 digest for values that aren't path-safe."""
    string_value = F.col(column).cast("string")
    digest = F.concat(F.lit("~"), F.sha2(string_value, 256))
    partition_value = F.when(
        is_full_match(string_value, _SAFE_NAME_PATTERN), string_value
    ).otherwise(digest)
    return PartitionSpec(
        f"by_{column}", F.coalesce(partition_value, F.lit(_NULL_PARTITION_NAME)), few
    )


def folder_of(value: str | None) -> str:
    """Return the partition value that ``partition_by_value`` produces for ``value``."""
    if value is None:
        return _NULL_PARTITION_NAME
    if re.fullmatch(_SAFE_NAME_PATTERN, value):
        return value
    return "~" + hashlib.sha256(value.encode()).hexdigest()


def partition_by_hash(columns: Sequence[str], buckets: int) -> PartitionSpec:
    """Hash-partition into a fixed number of buckets, for high-cardinality keys."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("string")
    return PartitionSpec(
        f"{'_'.join(columns)}_hash_{buckets}",
        bucket,
        buckets <= FEW_PARTITIONS_THRESHOLD,
    )


def partition_by_range(column: str, buckets: int, span: int) -> PartitionSpec:
    """Assign ranges of ``span`` consecutive integers round-robin to a fixed number of buckets.

    A batch of nearby values touches few partitions, however sparse the values are overall.
    """
    bucket = F.expr(f"pmod(`{column}` div {span}, {buckets})").cast("string")
    return PartitionSpec(
        f"{column}_range_{span}x{buckets}", bucket, buckets <= FEW_PARTITIONS_THRESHOLD
    )


def partition_by_day(column: str, few: bool = False) -> PartitionSpec:
    """Partition by the calendar date of a timestamp column."""
    return PartitionSpec(
        f"{column}_day",
        F.coalesce(format_date(F.col(column)), F.lit(_NULL_PARTITION_NAME)),
        few,
    )


def partition_and_sort(
    df: DataFrame, partition_specs: Sequence[PartitionSpec], order: Sequence[str] = ()
) -> DataFrame:
    """Add the partition columns, and sort the rows of each file by ``order``.

    Writes to many partitions are rebalanced to produce a few large files per partition. This takes
    a single shuffle and splits any partition that is too large for one task.
    """
    partition_columns = {spec.column: spec.folder for spec in partition_specs}
    partitioned_df = df.withColumns(partition_columns)
    if not all(spec.few for spec in partition_specs):
        partitioned_df = partitioned_df.hint("rebalance", *partition_columns)
    return (
        partitioned_df.sortWithinPartitions(*partition_columns, *order)
        if order
        else partitioned_df
    )
