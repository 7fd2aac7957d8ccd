"""Imports that quarantine invalid data and continue, where a strict import would reject it all."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_zero
from waybill.functions.text import timestamp_ntz_literal
from waybill.model import (
    ENVELOPE_COLUMNS,
    PACKET_COLUMNS,
    StreamSpec,
    validate_unique_streams,
    format_run_name,
)
from waybill.operators.audit import build_audit_rows, measure_loaded
from waybill.operators.joins import join_lookup
from waybill.operators.packets import (
    LOADED,
    is_control,
    filter_by_stream,
    packet_outcomes,
    count_envelope_rows,
)
from waybill.operators.payloads import parse_envelopes, parse_envelopes_strict
from waybill.operators.reshape import union_by_name
from waybill.plans.exchange import Exchange
from waybill.session import fits_broadcast, run_concurrently
from waybill.sources.folders import ScratchDir, pin, save, temporary_pins
from waybill.sources.tables import Table


def load_packets(
    exchange: Exchange,
    envelopes: DataFrame,
    outcomes: DataFrame,
    streams: Sequence[StreamSpec],
    run_time: datetime,
    batch_id: str,
    is_retry: bool,
) -> DataFrame:
    """Load and audit the packets whose stored outcome is ``loaded``, and quarantine the rest.

    ``outcomes`` must have one row for each packet in ``envelopes`` that belongs to ``streams``.
    Rerunning the same ``batch_id`` with ``is_retry`` creates no duplicates. Returns ``outcomes``
    with a ``target_rows`` column holding each packet's current row count in its target.
    """
    streams, start_time = validate_unique_streams(streams), time.monotonic()
    is_valid = F.col("outcome") == LOADED
    valid_df = outcomes.filter(is_valid).select(*PACKET_COLUMNS)
    rejected_df = outcomes.filter(~is_valid).selectExpr(
        *PACKET_COLUMNS, "outcome AS reason"
    )
    if not fits_broadcast(rejected_df):
        rejected_df = pin(rejected_df)
    # Null join keys never match a rejected packet, so those rows also reach the target.
    loadable_df = outcomes.filter(
        is_valid | F.col("wf_id").isNull() | F.col("wf_key").isNull()
    )
    streams_to_load = {
        row.wf_name for row in valid_df.select("wf_name").distinct().take(len(streams))
    }

    def load_stream(spec: StreamSpec) -> DataFrame:
        target = exchange.target(spec)
        if spec.name not in streams_to_load:
            return measure_loaded(target.read().limit(0), spec.name)
        stream_rejected_df = filter_by_stream(rejected_df, spec.name)
        accepted_df = join_lookup(
            filter_by_stream(envelopes, spec.name),
            stream_rejected_df,
            PACKET_COLUMNS,
            "left_anti",
        )
        packets = filter_by_stream(loadable_df, spec.name).withColumn(
            "insert_time", timestamp_ntz_literal(run_time)
        )
        partitions = target.load(
            parse_envelopes(accepted_df, spec.fields, run_time), is_retry, packets
        )
        return measure_loaded(target.loaded_at(run_time, partitions), spec.name)

    def quarantine_rejected() -> None:
        data_df = envelopes.filter(~is_control())
        exchange.set_aside(
            join_lookup(data_df, rejected_df, PACKET_COLUMNS, "inner", store=None),
            batch_id,
        )

    jobs = [partial(load_stream, spec) for spec in streams]
    *stream_metrics, _ = run_concurrently(exchange.spark, [*jobs, quarantine_rejected])
    # Use an inner join because Spark would repeat a semi join for every stream.
    load_metrics = pin(union_by_name(stream_metrics).join(valid_df, PACKET_COLUMNS))
    exchange.log.record(
        build_audit_rows(load_metrics, time.monotonic() - start_time), is_retry
    )
    report_df = outcomes.join(load_metrics, PACKET_COLUMNS, "left")
    return report_df.select(
        *outcomes.columns, coalesce_zero("cnt").alias("target_rows")
    )


def import_valid_packets(
    exchange: Exchange,
    envelopes: DataFrame,
    streams: Sequence[StreamSpec],
    run_time: datetime,
) -> DataFrame:
    """Load every packet that matches its manifest, and return the outcome of each packet."""
    run_time, batch_id = run_time.replace(microsecond=0), format_run_name(run_time)
    stream_names = [spec.name for spec in validate_unique_streams(streams)]
    state_store = exchange.warehouse.notes("batches", batch_id)
    is_retry = bool(state_store.get("begun"))
    state_store.put("begun", True)
    with temporary_pins(exchange.spark):
        # Materialize both so that the manifest and input checks don't each rescan the batch.
        control_df = pin(envelopes.filter(is_control()))
        counts_df = pin(count_envelope_rows(envelopes))
        outcomes = packet_outcomes(control_df, stream_names, counts_df)
        outcomes = save(
            outcomes, exchange.warehouse.path("batches", batch_id, "packet_outcomes")
        )
    return load_packets(
        exchange, envelopes, outcomes, streams, run_time, batch_id, is_retry
    )


def parse_or_quarantine(
    exchange: Exchange,
    envelopes: DataFrame,
    streams: Sequence[StreamSpec],
    batch_id: str,
) -> DataFrame:
    """Parse envelopes without defaults, then quarantine and return rows with unparseable fields.

    Each stream's valid rows overwrite the table ``<target>_readable``.
    """

    def process_stream(spec: StreamSpec, scratch: ScratchDir) -> DataFrame:
        is_rejected = F.col("reason").isNotNull()
        parsed_df = parse_envelopes_strict(
            filter_by_stream(envelopes, spec.name), spec.fields
        )
        staged_df = scratch.pin(
            parsed_df.withColumn("wf_data", F.when(is_rejected, F.col("wf_data")))
        )
        valid_df = staged_df.filter(~is_rejected).select("typed.*", "wf_key", "wf_id")
        Table.replace(exchange.warehouse, f"{spec.target}_readable", valid_df)
        return staged_df.filter(is_rejected).select(*ENVELOPE_COLUMNS, "reason")

    with ScratchDir(exchange.spark) as scratch:
        rejected_dfs = run_concurrently(
            exchange.spark, [partial(process_stream, spec, scratch) for spec in streams]
        )
        return exchange.set_aside(union_by_name(rejected_dfs), batch_id)
