"""Streaming jobs that incrementally load envelopes into target tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.errors import DefinitionError
from waybill.functions.text import timestamp_ntz_literal
from waybill.model import CONTROL_STREAM, LoadMode, StreamSpec, validate_unique_streams
from waybill.operators.joins import join_lookup
from waybill.operators.packets import filter_by_stream, packet_outcomes
from waybill.operators.payloads import parse_envelopes
from waybill.operators.reshape import union_by_name
from waybill.plans.exchange import Exchange
from waybill.plans.quarantine import load_packets
from waybill.session import scoped_settings
from waybill.sources.folders import (
    MAX_CHECKPOINT_PARTITIONS,
    pin,
    checkpoint_partitioned,
)
from waybill.sources.tables import LatestTable, Table
from waybill.streaming.runner import MicroBatch, StreamConfig

BATCHES_BETWEEN_MERGES = 50

_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


def _typed(envelopes: DataFrame, spec: StreamSpec) -> DataFrame:
    return parse_envelopes(filter_by_stream(envelopes, spec.name), spec.fields)


def _with_insert_time(batch: MicroBatch) -> DataFrame:
    return batch.rows.withColumn("insert_time", timestamp_ntz_literal(batch.time))


def import_deliveries(
    envelopes: DataFrame,
    exchange: Exchange,
    streams: Sequence[StreamSpec],
    config: StreamConfig,
) -> StreamingQuery:
    """Validate each delivery, load and audit its valid packets, and quarantine the invalid ones.

    A delivery must arrive within one micro-batch, which always holds for a single file. Streams
    replace rows by ``wf_id``, so the result is independent of batch order and boundaries.
    """
    for spec in validate_unique_streams(streams):
        spec.require_mode(LoadMode.REPLACE_KEYS)
        if spec.key != ("wf_id",):
            raise DefinitionError(f"{spec.name} must have the key wf_id for this job")
    stream_names = [spec.name for spec in streams]
    # Partition 0 holds streams with no loader and 1 holds control rows. Overflow goes to the last.
    stream_index = F.array_position(
        F.lit([CONTROL_STREAM, *stream_names]), F.col("wf_name")
    )
    partition_id = F.least(stream_index, F.lit(MAX_CHECKPOINT_PARTITIONS - 1))

    def process_batch(batch: MicroBatch) -> None:
        # Checkpoint the micro-batch so that each use doesn't rescan all its files and columns.
        batch_df = checkpoint_partitioned(
            batch.rows.withColumn("_part", partition_id), "_part"
        )
        outcomes_df = pin(
            filter_by_stream(packet_outcomes(batch_df, stream_names), *stream_names)
        )
        data_df = batch_df.filter(F.col("_part") > 1)
        # Per-stream files are small, so Spark would otherwise give each task more rows to deduplicate.
        with scoped_settings(data_df.sparkSession, _ONE_FILE_PER_TASK):
            load_packets(
                exchange,
                data_df,
                outcomes_df,
                streams,
                batch.time,
                batch.name,
                batch.is_replay,
            )

    # The manifest check counts rows from other streams but doesn't need their payloads.
    payload = F.when(
        F.col("wf_name").isin(CONTROL_STREAM, *stream_names), F.col("wf_data")
    )
    return config.start(envelopes.withColumn("wf_data", payload), process_batch)


def upsert_latest(
    envelopes: DataFrame, exchange: Exchange, spec: StreamSpec, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest record for each key. Rows may arrive out of order.

    Set the stream's ``max_unmerged`` above 0 so per-batch cost doesn't grow with the target table.
    """
    spec.require_mode(LoadMode.UPSERT_LATEST)
    target = exchange.target(spec)
    return config.start(
        _typed(envelopes, spec), lambda batch: target.load(_with_insert_time(batch))
    )


def replace_partitions(
    envelopes: DataFrame, exchange: Exchange, spec: StreamSpec, config: StreamConfig
) -> StreamingQuery:
    """Overwrite each partition with its latest delivery. Packets may span batches, in any order.

    A delivery's first batch overwrites the partition and later batches add to it. To distinguish
    the two cases, the ``<target>_begun`` table tracks deliveries that have started loading.
    """
    spec.require_mode(LoadMode.REPLACE_PARTITIONS)
    (partition_key,) = spec.key
    if partition_key == "wf_id":
        raise DefinitionError(
            f"{spec.name} needs a partition key other than the delivery"
        )
    target = exchange.target(spec).table
    join_keys = [partition_key, "wf_id"]
    target.settle()
    schema = target.read().select(*join_keys).schema
    started_table = Table(exchange.warehouse, f"{spec.target}_begun", schema)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = pin(_with_insert_time(batch))
        stored_df = target.read_near(batch_df)
        latest_df = pin(_get_latest_deliveries(batch_df, stored_df, partition_key))
        in_progress_df = latest_df.join(started_table.read(), join_keys, "left_semi")
        combined_df = join_lookup(
            stored_df, in_progress_df, join_keys, "left_semi"
        ).unionByName(
            join_lookup(batch_df, latest_df, join_keys, "left_semi", store=None)
        )
        grouped = combined_df.groupBy(*spec.fields, "wf_key", "wf_id")
        target.rewrite(grouped.agg(F.min("insert_time").alias("insert_time")))
        LatestTable(started_table, [partition_key], ["wf_id"]).upsert(
            latest_df, BATCHES_BETWEEN_MERGES
        )

    return config.start(_typed(envelopes, spec), process_batch)


def _get_latest_deliveries(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery per key in ``rows``, unless ``stored`` has a newer one."""
    dfs = [
        rows.selectExpr(key, "wf_id", "wf_id AS arrived"),
        stored.select(key, "wf_id"),
    ]
    latest_df = (
        union_by_name(dfs)
        .groupBy(key)
        .agg(*[F.max(c).alias(c) for c in ("wf_id", "arrived")])
    )
    return latest_df.filter(F.col("arrived") == F.col("wf_id")).drop("arrived")
