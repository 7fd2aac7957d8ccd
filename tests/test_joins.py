from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SENT_AT,
    make_control_row,
    create_envelopes_df,
    get_executed_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from waybill import DefinitionError
from waybill.model import CONTROL_STREAM
from waybill.operators.joins import join_lookup
from waybill.operators.packets import packet_outcomes
from waybill.reports.deliveries import late_packets
from waybill.session import scoped_settings

NUM_ROWS = 120_000


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows are duplicates with key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr("'row' AS text", key_expr)


def create_facts_df(spark):
    return spark.range(1, 600, 2).selectExpr("id AS key", "id * 10 AS fact")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    result_df = join_lookup(
        create_skewed_df(spark), create_facts_df(spark), ["key"], how
    )
    expected_df = create_skewed_df(spark).join(create_facts_df(spark), "key", how)
    assert collect_sorted_rows(
        result_df.groupBy(*result_df.columns).count()
    ) == collect_sorted_rows(expected_df.groupBy(*result_df.columns).count())


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_hot_keys_are_spread_across_partitions(spark):
    joined_df = join_lookup(
        create_skewed_df(spark), create_facts_df(spark), ["key"], "left"
    )
    counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] <= NUM_ROWS / 3 / 2


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "report", [late_packets, partial(packet_outcomes, loaders=["s"])]
)
def test_packets_of_large_delivery_are_spread_across_partitions(spark, report):
    packets_df = spark.range(NUM_ROWS // 3).selectExpr(
        "1L AS wf_id", "'s' AS wf_name", "string(DATE '1900-01-01' + int(id)) AS wf_key"
    )
    self_row_df = create_envelopes_df(
        spark, [make_control_row(1, CONTROL_STREAM, SENT_AT, 2)]
    )
    result_df = report(packets_df.withColumn("wf_data", F.lit("{}")).union(self_row_df))
    partition_sizes = collect_sorted_values(
        result_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == NUM_ROWS // 3
    assert max(partition_sizes) <= 0.6 * sum(partition_sizes)


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(
        join_lookup(create_skewed_df(spark), create_facts_df(spark), ["key"], "left")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_rejects_join_type_incompatible_with_salting(spark):
    with pytest.raises(DefinitionError):
        join_lookup(create_skewed_df(spark), create_facts_df(spark), ["key"], "full")
