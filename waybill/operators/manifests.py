"""Sender-side operators that serialize typed rows to JSON payloads and build the manifest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import length_stats
from waybill.functions.json_text import serialize_payload
from waybill.functions.text import timestamp_ntz_literal, format_timestamp
from waybill.model import (
    CONTROL_STREAM,
    MANIFEST_FIELDS,
    MANIFEST_TYPE,
    PACKET_COLUMNS,
    StreamSpec,
)


def serialize_rows(df: DataFrame, spec: StreamSpec) -> DataFrame:
    """Serialize typed rows to ``wf_name``, ``wf_key`` and ``wf_data``, without a delivery id."""
    payload = serialize_payload(spec.fields)
    return df.select(
        F.lit(spec.name).alias("wf_name"), "wf_key", payload.alias("wf_data")
    )


def measure_packets(
    data_rows: DataFrame, by: Sequence[str] = tuple(PACKET_COLUMNS)
) -> DataFrame:
    """Compute each packet's row count and payload length statistics, in UTF-8 bytes."""
    return data_rows.groupBy(*by).agg(*length_stats(F.octet_length("wf_data")))


def with_self_entries(packet_stats: DataFrame, send_time: datetime) -> DataFrame:
    """Build the manifest by adding a self-row per delivery that counts its packets and itself."""
    self_entries = packet_stats.groupBy("wf_id").agg(
        F.lit(CONTROL_STREAM).alias("wf_name"),
        format_timestamp(timestamp_ntz_literal(send_time)).alias("wf_key"),
        (F.count("*") + 1).alias("cnt"),
        F.sum("sum_len").alias("sum_len"),
        F.min("min_len").alias("min_len"),
        F.max("max_len").alias("max_len"),
    )
    return packet_stats.unionByName(self_entries)


def build_control_rows(manifest: DataFrame, send_time: datetime) -> DataFrame:
    """Serialize manifest entries as envelopes in the control stream."""
    entries = manifest.withColumns({"type": F.lit(MANIFEST_TYPE), "time": F.lit("0")})
    return entries.withColumn("wf_data", serialize_payload(MANIFEST_FIELDS)).select(
        "wf_id",
        F.lit(CONTROL_STREAM).alias("wf_name"),
        format_timestamp(timestamp_ntz_literal(send_time)).alias("wf_key"),
        "wf_data",
    )
