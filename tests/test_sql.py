from datetime import date

import pytest

from waybill import DefinitionError
from waybill.sources.literals import create_local_dataframe
from waybill.sources.sql import run_sql

CREATE_TABLE_SQL = "CREATE TABLE IF NOT EXISTS steps (n int) USING parquet"


def test_script_stops_at_first_failed_statement(spark, warehouse):
    script = [
        CREATE_TABLE_SQL,
        "INSERT INTO steps VALUES (1)",
        "SELECT assert_true(n > 1) FROM steps",
    ]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_sql(
            spark,
            [*script, "INSERT INTO steps VALUES (2)"],
            database=warehouse.database,
        )
    assert run_sql(
        spark, "SELECT * FROM steps", database=warehouse.database
    ).rows() == [(1,)]


def test_result_returns_rows_or_columns_and_never_truncates(spark):
    result = run_sql(spark, "SELECT * FROM VALUES (1, 'a'), (2, 'b') AS t(n, text)")
    assert result.column_types == [("n", "int"), ("text", "string")]
    assert result.rows() == [(1, "a"), (2, "b")]
    assert result.columns() == [(1, 2), ("a", "b")]
    with pytest.raises(DefinitionError):
        result.rows(max_rows=1)


def test_parameters_are_bound_as_literals(spark):
    parameters = {
        "text": "x'; DROP TABLE t; -- {y} :z",
        "day": date(2024, 2, 29),
        "list": [1, 2],
    }
    result = run_sql(spark, "SELECT :text, :day, :list", parameters)
    assert result.rows() == [tuple(parameters.values())]


def test_session_state_is_restored_after_call(spark, warehouse):
    def get_session_state():
        return spark.catalog.currentDatabase(), spark.conf.getAll, spark.getTags()

    initial_state = get_session_state()
    result = run_sql(
        spark,
        "SELECT current_database(), CAST(text AS int) FROM given",
        tables={"given": spark.range(1).selectExpr("concat('x', id) AS text")},
        database=warehouse.database,
        settings={"spark.sql.ansi.enabled": False},
        query_id="lenient",
    )
    assert get_session_state() == initial_state
    assert not spark.catalog.tableExists("given")
    assert result.rows() == [(warehouse.database, None)]


def test_table_argument_shadows_temp_view_only_during_call(spark):
    spark.range(1).createTempView("shared_name")
    count_sql = "SELECT count(*) FROM shared_name"
    assert run_sql(spark, count_sql, tables={"shared_name": spark.range(5)}).rows() == [
        (5,)
    ]
    assert run_sql(spark, count_sql).rows() == [(1,)]


def test_sql_file_supports_parameterized_table_name(spark, tmp_path):
    sql_file = tmp_path / "count.sql"
    sql_file.write_text("SELECT count(*) FROM IDENTIFIER(:name) WHERE id >= :least")
    result = run_sql(
        spark, sql_file, {"name": "ids", "least": 2}, {"ids": spark.range(5)}
    )
    assert result.rows() == [(3,)]


@pytest.mark.parametrize(
    "row", [("x", "a"), (2**31, "a"), (1.5, "a"), (1,), {"other": 1}], ids=str
)
def test_literal_rows_must_match_schema(spark, row):
    with pytest.raises(DefinitionError):
        create_local_dataframe(spark, [row], "n int, text string")
