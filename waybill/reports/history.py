"""Control log reports: row count reconciliation, delivery gaps, load latency and daily volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import exact_sum, coalesce_zero
from waybill.functions.text import parse_time
from waybill.model import PACKET_COLUMNS
from waybill.operators.latest import keep_latest
from waybill.operators.log_entries import (
    is_loaded,
    is_sent,
    get_logged_packets,
    get_packet_entries,
)
from waybill.operators.ordering import exact_percentiles, with_next_value
from waybill.operators.packets import filter_by_stream
from waybill.operators.reshape import union_by_name, union_with_source_label


def reconcile_sent_with_loaded(log_df: DataFrame) -> DataFrame:
    """Compare the sent and loaded row counts of each logged packet.

    The ``status`` is unannounced, not_loaded, short, surplus or ok.
    """
    sent_count = F.col("sent_cnt")
    loaded_count = F.col("loaded_cnt")
    status = (
        F.when(sent_count.isNull(), "unannounced")
        .when(loaded_count.isNull(), "not_loaded")
        .when(loaded_count < sent_count, "short")
        .when(loaded_count > sent_count, "surplus")
        .otherwise("ok")
    )
    packets_df = get_logged_packets(log_df).withColumnRenamed("wf_key", "packet_key")
    return packets_df.withColumn("status", status)


def reconcile_audits_with_targets(
    log_df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each packet's latest audit record with its row count in the target.

    ``targets`` is keyed by stream name. The ``status`` is unaudited, ok, gone, short or surplus.
    """
    audits_df = filter_by_stream(log_df.filter(is_loaded()), *targets).select(
        *PACKET_COLUMNS, "insert_time", "cnt"
    )
    keys_by_stream = {
        name: df.select("wf_id", "wf_key") for name, df in targets.items()
    }
    packet_counts_df = (
        union_with_source_label(keys_by_stream, "wf_name")
        .groupBy(*PACKET_COLUMNS)
        .count()
    )
    audited_count = F.col("cnt")
    stored_count = coalesce_zero("count")
    status = (
        F.when(audited_count.isNull(), "unaudited")
        .when(stored_count == audited_count, "ok")
        .when(stored_count == 0, "gone")
        .when(stored_count < audited_count, "short")
        .otherwise("surplus")
    )
    joined_df = keep_latest(audits_df, PACKET_COLUMNS, ["insert_time", "cnt"]).join(
        packet_counts_df, PACKET_COLUMNS, "full"
    )
    count_cols = [audited_count.alias("audited_cnt"), stored_count.alias("stored_cnt")]
    return joined_df.select(
        "wf_name", "wf_id", "wf_key", *count_cols, status.alias("status")
    )


def find_delivery_gaps(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per range of consecutive delivery ids missing from all the DataFrames."""
    delivery_ids_df = union_by_name(df.select("wf_id") for df in dfs).distinct()
    current_id = F.col("wf_id")
    next_id = F.col("following")
    gap_start = F.try_add(current_id, F.lit(1))
    gap_end = next_id - 1
    return (
        with_next_value(delivery_ids_df, "wf_id", "following")
        .filter(gap_end > current_id)
        .select(
            gap_start.alias("first_id"),
            gap_end.alias("last_id"),
            F.try_subtract(gap_end, current_id).alias("missing_cnt"),
        )
    )


def compute_load_latency(log_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from send to first load, per stream and month."""
    packet_times_df = (
        get_packet_entries(log_df)
        .groupBy(*PACKET_COLUMNS)
        .agg(
            F.min(parse_time(F.col("sent_key"))).alias("sent"),
            F.min(F.when(is_loaded(), F.col("insert_time"))).alias("loaded"),
        )
        .dropna()
    )
    latency_seconds = (F.col("loaded") - F.col("sent")).cast("decimal(24,6)")
    latencies_df = packet_times_df.select(
        "wf_name",
        F.trunc(F.col("loaded").cast("date"), "month").alias("load_month"),
        F.floor(latency_seconds).cast("bigint").alias("wait"),
    )
    percentiles = {"median_wait": 50, "p95_wait": 95, "max_wait": 100}
    percentiles_df = exact_percentiles(
        latencies_df, ["wf_name", "load_month"], "wait", percentiles
    )
    return percentiles_df.withColumnRenamed("row_cnt", "packet_cnt")


def count_announced_rows_per_day(
    log_df: DataFrame, streams: Sequence[str]
) -> DataFrame:
    """Sum the announced row counts per stream and ``run_day``, after deduplicating the log."""
    return (
        filter_by_stream(log_df.filter(is_sent()), *streams)
        .distinct()
        .groupBy("wf_name", F.col("insert_time").cast("date").alias("run_day"))
        .agg(exact_sum(F.col("cnt")).alias("row_cnt"))
    )
