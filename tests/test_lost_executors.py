"""Tests that partition-dependent operators return the same results after task recomputation."""

import pytest

from tests.support import collect_sorted_rows
from waybill.operators.joins import join_lookup
from waybill.operators.ordering import sort_with_rank, with_next_value, with_row_number
from waybill.session import scoped_settings

OPERATORS = {
    "row number": lambda df: with_row_number(df, "part", "id", "number", restart=True),
    "next value": lambda df: with_next_value(df, "id", "following"),
    "rank": lambda df: sort_with_rank(df, {"part": False}, "rank"),
    "salted join": lambda df: join_lookup(
        df, df.groupBy("part").count(), ["part"], "left"
    ),
}


def simulate_shuffle_file_loss(spark):
    """Unregister shuffle outputs, as Spark does on executor loss. Local mode has only one executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_recomputation(spark, name):
    df = spark.range(0, 60_000, 3, 8).selectExpr("id", "least(id % 7, 2) AS part")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = OPERATORS[name](df)
        rows_before = collect_sorted_rows(result_df)
        simulate_shuffle_file_loss(spark)
        assert collect_sorted_rows(result_df) == rows_before
    assert len(rows_before) == 20_000
    assert not spark._jsc.getPersistentRDDs(), "nothing may be kept on executors only"
