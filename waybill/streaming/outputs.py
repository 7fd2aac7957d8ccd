"""Streaming output tables with idempotent per-batch writes, so replays are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.latest import keep_latest
from waybill.sources.layouts import partition_by_range, partition_by_value
from waybill.sources.tables import Table, Warehouse
from waybill.streaming.runner import MicroBatch


def _with_batch_number(df: DataFrame, batch: MicroBatch) -> DataFrame:
    return df.withColumn("batch_no", F.lit(batch.number))


class ChangeFeed:
    """Stores changed rows for downstream consumers, partitioned by batch number."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        layout = partition_by_value("batch_no", few=True)
        self.table = Table(warehouse, name, f"{schema}, batch_no bigint", [layout])

    def publish(self, changes_df: DataFrame, batch: MicroBatch) -> None:
        self.table.overwrite(_with_batch_number(changes_df, batch))

    def current(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest published row for each key."""
        return keep_latest(self.table.read(), key_columns, ["batch_no"]).drop(
            "batch_no"
        )


class CarryoverStore:
    """Persists rows from one micro-batch for use in the next.

    Writes alternate between two partitions, so a replayed batch can still read its input state.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self._layout = partition_by_range("batch_no", buckets=2, span=1)
        self.table = Table(
            warehouse, name, f"{schema}, batch_no bigint", [self._layout]
        )

    def left_by(self, batch_number: int) -> DataFrame:
        """Return the rows saved by the given batch, which must be one of the two most recent."""
        df = self.table.read_folders({self._layout.column: [str(batch_number % 2)]})
        return df.filter(F.col("batch_no") == batch_number).drop("batch_no")

    def save(self, df: DataFrame, batch: MicroBatch) -> None:
        self.table.overwrite(_with_batch_number(df, batch))
