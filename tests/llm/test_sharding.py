import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from waybill.errors import DefinitionError
from waybill.llm import sharding
from waybill.llm.sharding import jump_hash, find_rows_to_reshard, with_shard
from waybill.session import scoped_settings


def reference_jump_hash(key, num_shards):
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 3, 4, 7, 8, 40, 1_000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(1_000)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    result_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), n).alias(f"of{n}") for n in shard_counts)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    )


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    moved_counts = Counter(
        collect_sorted_rows(
            find_rows_to_reshard(spark.range(50_000), 40, 50, key="id"), "new_shard"
        )
    )
    assert sorted(moved_counts) == [(shard,) for shard in range(40, 50)]
    assert all(880 < count < 1_120 for count in moved_counts.values())


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    sharded_df = with_shard(spark.range(0, 5_000, 1, 2), 7, key="id")
    assert_contiguous_slots(sharded_df)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    expected = collect_sorted_rows(sharded_df)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 61}):
        int_ids_df = spark.range(0, 5_000, 1, 5).selectExpr("int(id)")
        assert collect_sorted_rows(with_shard(int_ids_df, 7, key="id")) == expected


def test_hot_key_maps_to_single_shard(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 50 END AS site"
    )
    sharded_df = with_shard(skewed_df, 8, key="site", tie_break=["id"])
    assert_contiguous_slots(sharded_df)
    assert sharded_df.select("site", "shard").distinct().count() == 51


def test_hot_key_slots_are_assigned_by_multiple_tasks(spark, monkeypatch):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sharded_rows = (
            with_shard(skewed_df, 4)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len({row.task for row in sharded_rows if row.doc_id is None}) > 1
    monkeypatch.setattr(sharding, "UNCROWDED_ROWS", 30_000)
    assert {row[:3] for row in sharded_rows} == set(
        collect_sorted_rows(with_shard(skewed_df, 4))
    )


def test_with_shard_handles_edge_cases(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS * 2, [None, 1, 2] * 6)
    sharded_df = with_shard(
        with_conflicting_columns(docs_df, "shard", "slot", "hash", "block"), 2
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "hash",
        "block",
        "row",
        "a.b`c",
        "shard",
        "slot",
    ]
    assert sharded_df.count() == 18
    assert_contiguous_slots(sharded_df)
    assert with_shard(create_documents_df(spark, []), 40).count() == 0
    with pytest.raises(DefinitionError):
        with_shard(docs_df, 0)
