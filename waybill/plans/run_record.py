"""Per-run import metadata: progress, check results and the stream profile."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waybill.functions.text import timestamp_ntz_literal
from waybill.model import PACKET_COLUMNS, format_run_name
from waybill.operators.packets import input_check, is_control
from waybill.operators.reshape import union_by_name
from waybill.sources.folders import JsonStateStore, save
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Warehouse

_OVERVIEW_SCHEMA = (
    "step string, wf_name string, wf_id bigint, wf_key string, found_cnt bigint, "
    "expected_cnt bigint, result string"
)
_RESULT_EXPR = "IF(is_ok, 'ok', 'failed') AS result"


class RunRecord:
    """Persisted state of a single run, identified by its run time. Later runs never modify it."""

    def __init__(self, warehouse: Warehouse, run_time: datetime) -> None:
        self.run_time = run_time
        self.folder = warehouse.path("runs", format_run_name(run_time))
        self.notes = JsonStateStore(warehouse.spark, self.folder)
        self._spark = warehouse.spark

    def store(self, step: str, df: DataFrame) -> dict:
        """Write a step's output and return its schema.

        The output is only committed once that schema is recorded as the step's result.
        """
        return save(df, f"{self.folder}/{step}").schema.jsonValue()

    def rows(self, step: str) -> DataFrame | None:
        """Return a step's stored output, or None if the run hasn't completed the step.

        Steps with output are ``row_counts``, ``manifest_check``, ``profile``, ``ledger`` (the input
        check, plus declared packets with no rows), ``loaded_<target>`` and ``output_check``.
        """
        if not (step_state := self.notes.get(step)):
            return None
        schema = StructType.fromJson(step_state["result"])
        return self._spark.read.schema(schema).parquet(f"{self.folder}/{step}")

    def overview(self) -> DataFrame:
        """Summarize the completed steps with their actual and expected counts and ``result``.

        ``result`` is ``ok`` or ``failed`` for a check, and the route for a profiled stream. The
        output check contributes only the latest rows, which determine its outcome.
        """
        summarizers = {
            "manifest_check": lambda df: df.selectExpr(
                "'manifest' AS step",
                "wf_id",
                "wf_key",
                *_comparison_exprs("chk_cnt", "wf_cnt"),
            ),
            "profile": lambda df: df.filter(~is_control()).selectExpr(
                "'profile' AS step",
                "wf_name",
                "row_cnt AS found_cnt",
                "route AS result",
            ),
            "ledger": lambda df: input_check(df).selectExpr(
                "'input' AS step",
                *PACKET_COLUMNS,
                *_comparison_exprs("wf_cnt", "chk_cnt"),
            ),
            "output_check": lambda df: df.filter("is_newest").selectExpr(
                "'output' AS step",
                "wf_name",
                "wf_id",
                *_comparison_exprs("row_cnt", "chk_cnt"),
            ),
        }
        summaries = [
            summarize(df)
            for step, summarize in summarizers.items()
            if (df := self.rows(step))
        ]
        overview_df = union_by_name(
            [create_local_dataframe(self._spark, [], _OVERVIEW_SCHEMA), *summaries]
        )
        return overview_df.select(
            timestamp_ntz_literal(self.run_time).alias("run_time"), "*"
        )


def _comparison_exprs(actual_col: str, expected_col: str) -> list[str]:
    return [
        f"{actual_col} AS found_cnt",
        f"{expected_col} AS expected_cnt",
        _RESULT_EXPR,
    ]
