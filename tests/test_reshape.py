import pyarrow.compute as pc
import pytest

from tests.support import collect_sorted_rows, collect_sorted_values
from waybill import DefinitionError
from waybill.operators.reshape import aggregate, pivot_all_counts
from waybill.operators.row_functions import RowFunction, apply_functions
from waybill.operators.sampling import sample_by_key
from waybill.session import scoped_settings
from waybill.sources.literals import create_local_dataframe


def test_aggregate_preserves_column_names(spark):
    schema = "`a.b` string, x int, y int, z int"
    df = create_local_dataframe(
        spark, [("k", None, 1, 1), ("k", None, 1, 4), (None, 1, 1, 1)], schema
    )
    result_df = aggregate(df, ["a.b"], {"x": "sum", "y": "distinct", "z": "mean"})
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        df.columns,
        [("k", 0, 1, 2.5)],
    )


@pytest.mark.parametrize("aggregates", [{}, {"x": "median"}, {"id": "sum"}])
def test_rejects_invalid_aggregate_spec(spark, aggregates):
    with pytest.raises(DefinitionError):
        aggregate(spark.range(1), ["id"], aggregates)


def test_pivot_adds_suffix_to_colliding_column_names(spark):
    df = create_local_dataframe(
        spark, [(1, "A"), (1, "a"), (1, "a"), (2, "row")], "row int, name string"
    )
    pivoted_df = pivot_all_counts(df, "row", "name")
    assert pivoted_df.columns == ["row", "A", "a_2", "row_2"]
    assert collect_sorted_rows(pivoted_df) == [(1, 1, 2, 0), (2, 0, 0, 1)]


def test_pivot_is_not_limited_by_pivot_max_values(spark):
    df = spark.range(300).selectExpr("id % 3 AS row", "nullif(id, 299) AS number")
    with scoped_settings(spark, {"spark.sql.pivotMaxValues": 2}):
        actual = collect_sorted_rows(pivot_all_counts(df, "row", "number"))
    assert actual == [
        (row, *(int(n % 3 == row) for n in range(299))) for row in range(3)
    ]


def test_row_function_results_match_across_execution_modes(spark):
    adders = {
        "columns": lambda a, b: a + b,
        "arrays": lambda a, b: pc.add(a, b),
        "values": lambda a, b: None if None in (a, b) else a + b,
    }
    functions = {
        mode: RowFunction(add, ["a", "b"], "bigint", mode)
        for mode, add in adders.items()
    }
    df = create_local_dataframe(spark, [(2**60, 1), (None, 1)], "a bigint, b bigint")
    assert collect_sorted_rows(apply_functions(df, functions), *adders) == [
        (None,) * 3,
        (2**60 + 1,) * 3,
    ]


def test_sample_by_key_hashes_without_overflow(spark):
    keys = [-(2**63), *range(-300, 300), 2**63 - 1]
    df = create_local_dataframe(spark, [(key,) for key in [None, *keys]], "id bigint")
    expected = [key for key in keys if key * 2654435761 % 1000 < 200]
    assert (
        collect_sorted_values(sample_by_key(df, "id", per_mille=200), "id") == expected
    )
