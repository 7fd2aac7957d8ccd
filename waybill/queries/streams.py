"""Streaming jobs that read the envelope tables in place."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.model import ENVELOPE_SCHEMA
from waybill.queries.dataset import (
    LATEST_STREAM,
    create_stream_run,
    create_warehouse,
    create_seeded_exchange,
    table_path,
)
from waybill.streaming.ingest import ALL_FILES_OPTIONS
from waybill.streaming.loads import upsert_latest
from waybill.streaming.packets import PacketTracker
from waybill.streaming.runner import StreamConfig


def _run_with_restart(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
) -> None:
    """Run a streaming query on the pending batch, then restart it with the older, held rows added.

    Only the checkpoint prevents the restarted query from reprocessing the pending batch.
    """
    config = create_stream_run(spark, data_dir, "envelopes")
    for table_glob in ("{envelopes}", "{envelopes,envelopes_held}"):
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**ALL_FILES_OPTIONS)
        start_query(
            reader.parquet(table_path(data_dir, table_glob)), config
        ).awaitTermination()


def streaming_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows from deliveries that arrive out of order and return the target."""
    spec = replace(LATEST_STREAM, max_unmerged=100)
    exchange = create_seeded_exchange(spark, data_dir, [spec])
    _run_with_restart(
        spark, data_dir, lambda df, config: upsert_latest(df, exchange, spec, config)
    )
    return exchange.target(spec).read()


def streaming_packet_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track packets as their data and control rows arrive and return each packet's latest state.

    State changes are published with each micro-batch, so a downstream job can start as soon as its
    packet is complete.
    """
    tracker = PacketTracker(create_warehouse(spark))
    _run_with_restart(spark, data_dir, tracker.start)
    return tracker.packets()
