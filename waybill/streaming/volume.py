"""Incrementally aggregate daily totals from the control log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.aggregates import exact_sum
from waybill.operators.latest import keep_latest
from waybill.sources.tables import Warehouse
from waybill.streaming.outputs import CarryoverStore
from waybill.streaming.runner import MicroBatch, StreamConfig

_GROUP_COLUMNS = ["run_day", "type", "wf_name"]
_METRIC_COLUMNS = ["entry_cnt", "row_cnt", "byte_cnt"]
_SCHEMA = "run_day date, type string, wf_name string, entry_cnt bigint, row_cnt bigint, byte_cnt bigint"


class LogVolume:
    """Sums entries, rows and bytes by day, type and stream. Duplicates count once, however late."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._totals = CarryoverStore(warehouse, "log_volume", _SCHEMA)

    def start(self, log_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        # Hash the payload: state holds every distinct row and only needs it for deduplication.
        hashed_df = log_df.withColumn("wf_data", F.unhex(F.sha2("wf_data", 256)))
        entries_df = _deduplicate_stream(hashed_df).select(
            F.col("insert_time").cast("date").alias("run_day"),
            "type",
            "wf_name",
            F.lit(1).alias("entry_cnt"),
            F.col("cnt").alias("row_cnt"),
            F.col("sum_len").alias("byte_cnt"),
        )
        return config.start(entries_df, self._handle)

    def totals(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return keep_latest(
            self._totals.table.read(), _GROUP_COLUMNS, ["batch_no"]
        ).drop("batch_no")

    def _handle(self, batch: MicroBatch) -> None:
        combined_df = self._totals.left_by(batch.number - 1).unionByName(batch.rows)
        sum_exprs = [exact_sum(F.col(name)).alias(name) for name in _METRIC_COLUMNS]
        self._totals.save(combined_df.groupBy(*_GROUP_COLUMNS).agg(*sum_exprs), batch)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side first. In a streaming query, ``current_timestamp`` is the batch timestamp, so a
    row is new when its first-seen and last-seen timestamps are equal.
    """
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
