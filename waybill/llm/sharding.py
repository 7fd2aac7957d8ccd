"""Assign rows to shards with jump consistent hashing, using only built-in Spark functions.

A row's shard depends only on its key and the shard count, so no range table is needed. Adding
shards moves the minimum number of rows, and only to the new shards (Lamping and Veach, "A Fast,
Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import column, columns_except
from waybill.operators.ordering import with_group_totals
from waybill.sources.folders import pin

# The multiplier of the paper's linear congruential generator (LCG).
MULTIPLIER = 2862933555777941757
BLOCKS_PER_TASK = 16
UNCROWDED_ROWS = 1_000

_LOW_32_MASK = 2**32 - 1
# A signed low half keeps the partial products from overflowing, which would fail in ANSI mode.
_MULTIPLIER_LOW = (MULTIPLIER + 2**31) % 2**32 - 2**31
_MULTIPLIER_HIGH = (MULTIPLIER - _MULTIPLIER_LOW) >> 32


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit ``seed``, in about ln(num_shards) jumps."""
    if not 1 <= num_shards < 2**31:
        raise DefinitionError("the number of shards must be at least 1 and fit 31 bits")

    def advance_unless_done(state: Column, next_state: Column) -> Column:
        return F.when(state["next"] < num_shards, next_state).otherwise(state)

    def run_jumps(state: Column, num_jumps: Column) -> Column:
        steps = F.array_repeat(F.lit(0), num_jumps)
        return advance_unless_done(
            state,
            F.aggregate(
                steps,
                state,
                lambda acc, _: advance_unless_done(acc, _advance_jump_state(acc)),
            ),
        )

    zero = F.lit(0).cast("long")
    initial_state = _make_jump_state(
        F.shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    # Spark SQL cannot exit a loop early. Batches of doubling size cover the worst case of one jump
    # per shard, and unneeded batches are skipped entirely.
    batch_sizes = F.array(
        *(F.lit(2**power) for power in range(num_shards.bit_length()))
    )
    return F.aggregate(
        batch_sizes, initial_state, run_jumps, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so widening an integer type is safe."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def with_shard(
    rows: DataFrame, num_shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Slots are ordered by a hash of the key and the ``tie_break`` columns, giving each shard a
    pseudorandom order that is independent of the cluster. Hash blocks are numbered in parallel. If
    a block is skewed, e.g. by a hot key, the rows are range partitioned instead. This produces the
    same slots but materializes the rows again; pass distinguishing ``tie_break`` columns to avoid it.

    Null is treated as a regular key. Rows that tie on all these columns get consecutive slots.
    """
    order_cols = [column(name) for name in (key, *tie_break)]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_df = rows.select(
        F.struct(*columns_except(rows, ["shard", "slot"])).alias("row"),
        shard_for_key(column(key), num_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), *(col.cast("string") for col in order_cols)).alias(
            "hash"
        ),
        F.struct(*order_cols).alias("order"),
    )
    block_bits = max(1, (BLOCKS_PER_TASK * num_partitions // num_shards).bit_length())
    sharded_df = sharded_df.withColumn("block", F.shiftright("hash", 64 - block_bits))
    block_counts_df = pin(sharded_df.groupBy("shard", "block").count())
    max_block_rows, total_rows = block_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if total_rows and max_block_rows > max(UNCROWDED_ROWS, total_rows / num_partitions):
        numbered_df = _assign_slots_by_range(sharded_df)
    else:
        numbered_df = _assign_slots_by_block(sharded_df, block_counts_df)
    return numbered_df.select("row.*", "shard", "slot")


def find_rows_to_reshard(
    rows: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(column(key), num_shards),
        "new_shard": shard_for_key(column(key), new_num_shards),
    }
    return rows.withColumns(shard_cols).filter("shard <> new_shard")


def _assign_slots_by_block(
    sharded_df: DataFrame, block_counts_df: DataFrame
) -> DataFrame:
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    offsets_df = block_counts_df.withColumn("start", running_total - F.col("count"))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("hash", "order")
    )
    numbered_df = sharded_df.withColumn("number", row_number).join(
        offsets_df, ["shard", "block"], "left"
    )
    return numbered_df.withColumn("slot", F.col("start") + F.col("number") - 1)


def _assign_slots_by_range(sharded_df: DataFrame) -> DataFrame:
    # The partition ID breaks ties between equal rows and is stable across task retries.
    tagged_df = sharded_df.withColumn("origin", F.spark_partition_id())
    numbered_df = with_group_totals(
        tagged_df, ["shard"], ["hash", "order", "origin"], F.lit(1)
    )
    return numbered_df.withColumnRenamed("before", "slot")


def _make_jump_state(
    high: Column, low: Column, shard: Column, next_shard: Column
) -> Column:
    """Build a struct of the LCG's high and low 32 bits, the current shard and the next candidate."""
    return F.struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        next_shard.alias("next"),
    )


def _advance_jump_state(state: Column) -> Column:
    low = state["low"] * _MULTIPLIER_LOW + 1
    high = (
        (state["high"] * _MULTIPLIER_LOW).bitwiseAND(_LOW_32_MASK)
        + (state["low"] * _MULTIPLIER_HIGH).bitwiseAND(_LOW_32_MASK)
        + F.shiftright(low, 32)
    ).bitwiseAND(_LOW_32_MASK)
    jump_factor = float(2**31) / (F.shiftright(high, 1) + 1)
    next_shard = ((state["next"] + 1) * jump_factor).cast("long")
    return _make_jump_state(
        high, low.bitwiseAND(_LOW_32_MASK), state["next"], next_shard
    )
