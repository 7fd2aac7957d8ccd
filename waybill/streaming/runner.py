"""Configure and start streaming jobs that write to tables with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.session import scoped_settings
from waybill.sources.folders import JsonStateStore, temporary_pins

# Keep state in RocksDB on local disk, off the heap, with changelog checkpointing to shared storage.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``name`` is unique across jobs; replays reuse both ``name`` and ``time``."""

    rows: DataFrame
    number: int
    name: str
    time: datetime
    is_replay: bool


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a streaming job.

    Attributes:
        progress: Checkpoint location in shared storage for offsets and state. Must survive restarts.
        every: Trigger interval, such as ``"1 minute"``. If unset, the job processes all available
            input and stops.
        settings: Spark SQL settings scoped to this job, such as ``LARGE_STATE_CONFIG``.
        run_time: A fixed ``insert_time``. Defaults to each batch's start time in UTC.
    """

    progress: str
    every: str | None = None
    settings: Mapping[str, object] = field(default_factory=dict)
    run_time: datetime | None = None

    def start(
        self, df: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``handler``.

        The last batch is replayed after a failure, so ``handler`` must be idempotent. Any data it
        materializes with ``pin`` is cleaned up after the batch.
        """
        spark = df.sparkSession
        metadata_store = JsonStateStore(spark, f"{self.progress}/notes")

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_name = f"{query_id}-{batch_number}"
            # Only the last batch can be replayed, so a single metadata entry is enough.
            if not (is_replay := batch_name in (metadata_store.get("started") or {})):
                metadata_store.put(
                    "started", {batch_name: f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"}
                )
            batch_time = self.run_time or datetime.fromisoformat(
                metadata_store.get("started")[batch_name]
            )
            with temporary_pins(spark):
                handler(
                    MicroBatch(
                        batch_df, batch_number, batch_name, batch_time, is_replay
                    )
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        with scoped_settings(spark, self.settings):
            return writer.option("checkpointLocation", self.progress).start()
