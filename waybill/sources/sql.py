"""Run user-supplied SQL on Spark, with support for scripts, bound parameters and temp views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.errors import DefinitionError
from waybill.session import scoped_settings
from waybill.sources.folders import get_shared_root

MAX_FETCHED_ROWS = 100_000


@dataclass(frozen=True)
class SqlResult:
    """A statement's result. ``frame`` stays distributed; the methods collect small results."""

    frame: DataFrame

    @property
    def column_types(self) -> list[tuple[str, str]]:
        return self.frame.dtypes

    def rows(self, max_rows: int = MAX_FETCHED_ROWS) -> list[tuple]:
        """Collect the result as tuples. Raises instead of truncating if it exceeds ``max_rows``."""
        fetched = self.frame.take(max_rows + 1)
        if len(fetched) > max_rows:
            raise DefinitionError(
                f"the result has over {max_rows} rows; work with its frame"
            )
        return [tuple(row) for row in fetched]

    def columns(self, max_rows: int = MAX_FETCHED_ROWS) -> list[tuple]:
        """Collect the result as one tuple per column."""
        return list(zip(*self.rows(max_rows))) or [() for _ in self.frame.columns]


def run_sql(
    spark: SparkSession,
    statements: str | Path | Sequence[str | Path],
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    database: str | None = None,
    settings: Mapping[str, object] | None = None,
    query_id: str | None = None,
) -> SqlResult:
    """Run statements in order and return the result of the last. Stops at the first failure.

    Session state set by these arguments is restored on exit. Until then it is visible to other
    threads that share the session, so give each concurrent caller its own ``spark.newSession()``.

    Args:
        statements: SQL strings, or paths to files that contain one statement each.
        parameters: Values for ``:name`` markers. They are bound after parsing, which prevents SQL
            injection. Use ``IDENTIFIER(:name)`` for a table or column name.
        tables: DataFrames to register as temp views, keyed by view name.
        database: The default database for unqualified table names.
        settings: Spark SQL settings.
        query_id: A tag for the call's jobs, so that ``spark.interruptTag`` can cancel them.
    """
    script = [statements] if isinstance(statements, (str, Path)) else list(statements)
    if not script:
        raise DefinitionError("there is no statement to run")
    *leading_statements, last_statement = [
        s.read_text(encoding="utf-8") if isinstance(s, Path) else s for s in script
    ]
    sql_args = dict(parameters or {})
    with ExitStack() as stack:
        stack.enter_context(scoped_settings(spark, settings or {}))
        for name, df in (tables or {}).items():
            stack.enter_context(_scoped_temp_view(spark, name, df))
        if database:
            stack.callback(
                spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
            )
            spark.catalog.setCurrentDatabase(database)
        if query_id:
            stack.callback(spark.removeTag, query_id)
            spark.addTag(query_id)

        for statement in leading_statements:
            # Commands are eager but queries are lazy. Force execution, as one may be an assertion.
            spark.sql(statement, sql_args).write.format("noop").mode("overwrite").save()
        result = spark.sql(last_statement, sql_args)
        if settings or query_id:
            # Settings and tags apply at execution time, so materialize while they are in effect.
            get_shared_root(spark)
            result = result.checkpoint()
    return SqlResult(result)


@contextmanager
def _scoped_temp_view(spark: SparkSession, name: str, df: DataFrame) -> Iterator[None]:
    catalog = spark.catalog
    shadows_view = catalog.tableExists(name) and catalog.getTable(name).isTemporary
    shadowed_df = spark.table(name) if shadows_view else None
    df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        catalog.dropTempView(name)
        if shadowed_df is not None:
            shadowed_df.createTempView(name)
