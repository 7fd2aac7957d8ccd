"""Export jobs that serialize rows into deliveries an import can validate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_zero
from waybill.model import ENVELOPE_COLUMNS, StreamSpec, format_run_name
from waybill.operators.joins import join_lookup
from waybill.operators.manifests import (
    build_control_rows,
    measure_packets,
    serialize_rows,
    with_self_entries,
)
from waybill.operators.ordering import with_prefix_sum
from waybill.operators.reshape import union_by_name
from waybill.sources.envelope_store import EnvelopeStore
from waybill.sources.folders import ScratchDir


def get_last_delivery_id(log_df: DataFrame) -> int:
    """Return the highest delivery ID in a control log, or 0 if there is none."""
    return log_df.agg(coalesce_zero(F.max("wf_id"))).first()[0]


def write_manifest(
    store: EnvelopeStore, data_df: DataFrame, send_time: datetime
) -> None:
    """Build a manifest for rows that already have delivery IDs, and write its control rows."""
    manifest = with_self_entries(measure_packets(data_df), send_time)
    store.land(
        build_control_rows(manifest, send_time),
        f"manifest-{format_run_name(send_time)}",
    )


def export_tables(
    store: EnvelopeStore,
    tables: Sequence[tuple[StreamSpec, DataFrame]],
    last_delivery_id: int,
    send_time: datetime,
) -> DataFrame:
    """Serialize typed tables into one delivery per ``wf_key`` and write them with control rows.

    Delivery IDs are assigned in key order, starting after ``last_delivery_id``. IDs and manifests
    are computed from packet-level metrics, never from individual rows. Returns each ``wf_key``
    with its ``wf_id``.
    """
    serialized_df = union_by_name(serialize_rows(df, spec) for spec, df in tables)
    with ScratchDir(serialized_df.sparkSession) as scratch:
        packet_metrics = scratch.pin(
            measure_packets(serialized_df, ["wf_name", "wf_key"])
        )
        keys_df = packet_metrics.select("wf_key").distinct()
        indexed_df = with_prefix_sum(keys_df, ["wf_key"], F.lit(1), "before")
        delivery_ids = indexed_df.select(
            "wf_key", (F.col("before") + last_delivery_id + 1).alias("wf_id")
        )
        manifest = with_self_entries(
            packet_metrics.join(delivery_ids, "wf_key"), send_time
        )
        data_df = join_lookup(serialized_df, delivery_ids, ["wf_key"], "inner").select(
            *ENVELOPE_COLUMNS
        )
        envelopes = data_df.unionByName(build_control_rows(manifest, send_time))
        store.land(envelopes, f"export-{format_run_name(send_time)}")
    return delivery_ids
