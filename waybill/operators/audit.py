"""Post-load metrics for a target table: the output check, audit rows and summary statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import (
    exact_sum,
    coalesce_false,
    length_stats,
    coalesce_zero,
)
from waybill.functions.json_text import to_json_string_map
from waybill.functions.text import EPOCH, timestamp_ntz_literal
from waybill.model import AUDIT_FIELDS, LOG_LOADED
from waybill.operators.payloads import values_or_defaults, with_parsed_fields
from waybill.operators.reshape import union_by_name

_TIME_BYTES = len("YYYY-MM-DD HH:MM:SS")


def measure_loaded(df: DataFrame, stream_name: str) -> DataFrame:
    """Compute the count and length statistics of loaded rows per packet and ``insert_time``.

    A row's length is the total size of its columns as strings, in UTF-8 bytes.
    """
    row_length = sum(
        (
            _TIME_BYTES
            if dtype == "timestamp_ntz"
            else F.octet_length(F.col(name).cast("string"))
        )
        for name, dtype in df.dtypes
    )
    packet_stats = df.groupBy("insert_time", "wf_id", "wf_key").agg(
        *length_stats(row_length)
    )
    return packet_stats.withColumn("wf_name", F.lit(stream_name))


def output_check(stats: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Compare the row counts from ``measure_loaded`` with announced counts per stream and delivery.

    ``is_newest`` flags the latest delivery, which determines whether a stream's load passes. It may
    legitimately have overwritten rows from older deliveries.
    """
    keys = ["wf_name", "wf_id"]
    combined = union_by_name(
        [stats.select(*keys, "cnt"), reconciliation.select(*keys, "chk_cnt")]
    )
    counts = combined.groupBy(*keys).agg(
        F.count("cnt").alias("key_cnt"),
        F.sum("cnt").alias("row_cnt"),
        exact_sum(coalesce_zero("chk_cnt")).alias("chk_cnt"),
    )
    # Safe to broadcast: one row per declared stream.
    latest_ids = F.broadcast(
        stats.groupBy("wf_name").agg(F.max("wf_id").alias("newest_id"))
    )
    return (
        counts.filter(F.col("key_cnt") > 0)
        .join(latest_ids, "wf_name")
        .select(
            *counts.columns,
            coalesce_false(F.col("row_cnt") == F.col("chk_cnt")).alias("is_ok"),
            (F.col("wf_id") == F.col("newest_id")).alias("is_newest"),
        )
    )


def build_audit_rows(stats: DataFrame, seconds: float) -> DataFrame:
    """Convert the packet statistics from ``measure_loaded`` to control log rows."""
    details = {
        "min_len": stats.min_len,
        "max_len": stats.max_len,
        "time": F.lit(int(seconds)),
    }
    return stats.select(
        "insert_time",
        F.lit(LOG_LOADED).alias("type"),
        "wf_name",
        "cnt",
        "sum_len",
        to_json_string_map(details).alias("wf_data"),
        "wf_key",
        "wf_id",
    )


def read_audits(log: DataFrame) -> DataFrame:
    """Return the control log's audit rows, with the payload's length fields parsed into columns."""
    length_fields = ["min_len", "max_len"]
    audits = with_parsed_fields(
        log.filter(F.col("type") == LOG_LOADED), AUDIT_FIELDS, length_fields
    )
    columns = ["insert_time", "type", "wf_name", "wf_id", "wf_key", "cnt", "sum_len"]
    return audits.select(*columns, *values_or_defaults(AUDIT_FIELDS, length_fields))


def summarise_target(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Summarise a target in one pass as two rows: scope ``all``, and ``now`` for a single run.

    Uses the latest run unless ``run_time`` is given. An empty scope defaults to 0 and the epoch.
    """
    runs = df.groupBy("insert_time").agg(
        F.count("*").alias("row_cnt"),
        F.min("wf_id").alias("min_id"),
        F.max("wf_id").alias("max_id"),
    )
    ts = F.col("insert_time")
    run_stats = F.struct(
        "row_cnt", "min_id", "max_id", ts.alias("min_time"), ts.alias("max_time")
    )
    overall_stats = F.struct(
        F.sum("row_cnt").alias("row_cnt"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.min(ts).alias("min_time"),
        F.max(ts).alias("max_time"),
    )
    run_ts = (
        ts if run_time is None else F.when(ts == timestamp_ntz_literal(run_time), ts)
    )
    scopes = F.create_map(
        F.lit("all"), overall_stats, F.lit("now"), F.max_by(run_stats, run_ts)
    )
    epoch = timestamp_ntz_literal(EPOCH)
    return (
        runs.agg(scopes.alias("scopes"))
        .select(F.explode("scopes").alias("scope", "found"))
        .select(
            "scope",
            *[
                coalesce_zero(f"found.{name}").alias(name)
                for name in ("row_cnt", "min_id", "max_id")
            ],
            *[
                F.coalesce(f"found.{name}", epoch).alias(name)
                for name in ("min_time", "max_time")
            ],
        )
    )
