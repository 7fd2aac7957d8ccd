"""Global row numbering and ranking without moving all rows to a single partition.

Rows are range-partitioned and each partition is processed independently, with only one aggregate
per partition exchanged to combine the results. The partitioned data is materialized in shared
storage because Spark samples the range boundaries, so they could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.sources.folders import pin

POSITIONS_PER_BLOCK = 8_192


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return pin(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _aggregate_per_range(partitioned: DataFrame, agg_expr: Column) -> dict[int, int]:
    """Collect an aggregate for each non-empty range, in order: at most one per shuffle partition."""
    return dict(
        sorted(map(tuple, partitioned.groupBy("_range").agg(agg_expr).collect()))
    )


def _lookup_range_value(values: Mapping[int, int]) -> Column:
    literals = [
        str(values.get(index, "NULL")) for index in range(max(values, default=0) + 1)
    ]
    return F.expr(f"get(CAST(array({', '.join(literals)}) AS array<bigint>), _range)")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``weight``. ``order_by`` must have no ties."""
    partitioned = _partition_by_range(df, order_by)
    totals = _aggregate_per_range(partitioned, F.sum(weight))
    offsets = dict(zip(totals, accumulate(totals.values(), initial=0)))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (_lookup_range_value(offsets) + F.sum(weight).over(window) - weight).alias(
            name
        ),
    )


def with_group_totals(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the exclusive prefix sum (``before``) and ``total`` of ``weight`` within each group.

    Scales to groups of any size.
    """
    cumulative = with_prefix_sum(df, [*group, *order_by], weight, "before")
    group_totals = cumulative.groupBy(*group).agg(
        F.min("before").alias("_start"), F.sum(weight).alias("total")
    )
    return join_lookup(cumulative, group_totals, group, "inner").select(
        *df.columns, (F.col("before") - F.col("_start")).alias("before"), "total"
    )


def with_next_value(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the next greater value (a global ``lead``) of a unique integer column; null for the last."""
    partitioned = _partition_by_range(df, [column])
    range_mins = _aggregate_per_range(partitioned, F.min(column))
    next_range_min = _lookup_range_value(
        dict(zip(range_mins, list(range_mins.values())[1:]))
    )
    next_value = F.lead(column).over(Window.partitionBy("_range").orderBy(column))
    return partitioned.select(
        *df.columns, F.coalesce(next_value, next_range_min).alias(name)
    )


def with_row_number(
    df: DataFrame, group: str, position_col: str, name: str, restart: bool = False
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by ``group`` and then ``position_col``.

    Positions must be unique within a group. With ``restart``, each group starts at 0. Rows are
    shuffled once, in blocks of adjacent positions, so large groups are distributed across tasks.
    """
    block_keys = [group, "_block"]
    with_blocks = df.withColumn(
        "_block", F.expr(f"`{position_col}` div {POSITIONS_PER_BLOCK}")
    )
    block_sizes = with_blocks.groupBy(*block_keys).agg(F.count("*").alias("_rows"))
    if restart:
        offsets = with_group_totals(block_sizes, [group], ["_block"], F.col("_rows"))
    else:
        offsets = with_prefix_sum(block_sizes, block_keys, F.col("_rows"), "before")
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return (
        with_blocks.withColumn("_in_block", block_row_number)
        .join(offsets.select(*block_keys, F.col("before").alias("_start")), block_keys)
        .select((F.col("_start") + F.col("_in_block") - 1).alias(name), *df.columns)
    )


def sort_with_rank(
    df: DataFrame, ascending: Mapping[str, bool], name: str
) -> DataFrame:
    """Sort by the given columns and add a one-based rank with gaps after ties, like SQL ``RANK``.

    Nulls compare lowest. Ranks are computed on the distinct sort keys, and the rows of a hot key
    are sorted across several tasks.
    """
    order_by = [
        F.asc(column) if is_asc else F.desc(column)
        for column, is_asc in ascending.items()
    ]
    sort_key = F.struct(*ascending).alias("_key")
    counts = df.groupBy(*ascending).agg(F.count("*").alias("_rows"))
    ranks = with_prefix_sum(counts, order_by, F.col("_rows"), "_before").select(
        sort_key, (F.col("_before") + 1).alias(name)
    )
    keyed = df.select("*", sort_key, F.spark_partition_id().alias("_origin"))
    ranked = join_lookup(keyed, ranks, ["_key"], "inner")
    return ranked.orderBy(name, "_origin").select(name, *df.columns)


def exact_percentiles(
    df: DataFrame, group: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``row_cnt`` and exact percentiles of ``column``.

    Uses the nearest-rank method, rounding fractional ranks up. A group never has to fit in one task.
    """
    counts = df.groupBy(*group, column).agg(F.count("*").alias("_rows"))
    cumulative = with_group_totals(counts, group, [column], F.col("_rows"))
    scaled_rank = (F.col("before") + F.col("_rows")) * 100
    percentile_cols = [
        F.min(F.when(scaled_rank >= F.col("total") * percent, F.col(column))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*group).agg(
        F.max("total").alias("row_cnt"), *percentile_cols
    )
