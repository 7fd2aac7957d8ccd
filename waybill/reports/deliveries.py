"""Profiling, completeness and reconciliation reports for pending envelopes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_false, coalesce_zero
from waybill.functions.text import parse_date
from waybill.model import PACKET_COLUMNS
from waybill.operators.joins import join_lookup
from waybill.operators.log_entries import get_logged_packets
from waybill.operators.manifests import measure_packets
from waybill.operators.packets import (
    is_control,
    parse_manifest_entries,
    filter_by_stream,
    aggregate_packet_progress,
    to_packet_events,
    get_packet_sizes,
    count_envelope_rows,
    get_send_times,
)

# 2**14 hashes give a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def profile_streams(envelopes: DataFrame, loaders: Sequence[str]) -> DataFrame:
    """Profile each stream's rows, deliveries, keys and ``route`` (control, load or no_loader)."""
    # Exact distinct counts expand their input, so pre-aggregate the rows by packet.
    return profile_streams_from_counts(count_envelope_rows(envelopes), loaders)


def profile_streams_from_counts(
    counts_df: DataFrame, loaders: Sequence[str]
) -> DataFrame:
    """Build the ``profile_streams`` report from the output of ``count_envelope_rows``."""
    route = (
        F.when(is_control(), "control")
        .when(F.col("wf_name").isin(*loaders), "load")
        .otherwise("no_loader")
    )
    aggregates = [
        agg_func(f"wf_{suffix}").alias(f"{prefix}_{suffix}")
        for suffix in ("id", "key")
        for prefix, agg_func in (
            ("min", F.min),
            ("max", F.max),
            ("cnt", F.count_distinct),
        )
    ]
    profile_df = counts_df.groupBy("wf_name").agg(
        F.sum("row_cnt").alias("row_cnt"), *aggregates
    )
    return profile_df.withColumn("route", route)


def get_loadable_streams(profile_df: DataFrame) -> list[str]:
    """Collect the profiled streams that have a loader; the declared loaders bound the result."""
    return sorted(
        row.wf_name for row in profile_df.filter(F.col("route") == "load").collect()
    )


def estimate_stream_profile(envelopes: DataFrame) -> DataFrame:
    """Estimate each stream's distinct deliveries, keys and payloads using fixed-size sketches.

    A theta sketch keeps the smallest hashes, so row order and duplicates don't affect estimates.
    """
    columns = {"delivery_est": "wf_id", "key_est": "wf_key", "payload_est": "wf_data"}
    # The sketch ignores empty strings, so hash the values first.
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(column), SKETCH_BITS)
        ).alias(name)
        for name, column in columns.items()
    ]
    return envelopes.groupBy("wf_name").agg(F.count("*").alias("row_cnt"), *estimates)


def estimate_length_quantiles(
    envelopes: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the min, max and approximate quantiles of payload length in bytes per stream."""
    length = F.octet_length("wf_data").cast("bigint")
    estimates = F.percentile_approx(length, list(quantiles.values()), QUANTILE_ACCURACY)
    return envelopes.groupBy("wf_name").agg(
        F.count("*").alias("row_cnt"),
        F.min(length).alias("min_len"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(length).alias("max_len"),
    )


def check_delivery_completeness(envelopes: DataFrame) -> DataFrame:
    """Check that each delivery contains exactly the packets that it declares.

    Unlike the manifest check, this counts packets rather than streams, covers deliveries without
    a manifest, and is unaffected by duplicate rows.
    """
    received_df = envelopes.select(*PACKET_COLUMNS, (~is_control()).alias("arrived"))
    manifest_df = parse_manifest_entries(envelopes).select(
        *PACKET_COLUMNS,
        (~is_control()).alias("announced"),
        F.when(is_control(), F.col("cnt")).alias("cnt"),
    )
    arrived = F.col("arrived")
    announced = F.col("announced")
    deliveries_df = (
        received_df.unionByName(manifest_df, allowMissingColumns=True)
        .groupBy(*PACKET_COLUMNS)
        .agg(
            coalesce_false(F.bool_or(arrived)).alias("arrived"),
            coalesce_false(F.bool_or(announced)).alias("announced"),
            F.max("cnt").alias("cnt"),
        )
        .groupBy("wf_id")
        .agg(
            F.try_subtract(F.max("cnt"), F.lit(1)).alias("declared_cnt"),
            F.count_if(announced).alias("announced_cnt"),
            F.count_if(arrived).alias("arrived_cnt"),
            F.count_if(announced & ~arrived).alias("missing_cnt"),
            F.count_if(arrived & ~announced).alias("unannounced_cnt"),
        )
    )
    is_complete = F.expr(
        "declared_cnt = arrived_cnt AND missing_cnt = 0 AND unannounced_cnt = 0"
    )
    return deliveries_df.withColumn("is_ok", coalesce_false(is_complete))


def reconcile_packets(envelopes: DataFrame) -> DataFrame:
    """Compare actual and expected row and byte counts for every received or announced packet.

    The ``status`` is the first match among unannounced, conflict (manifest entries disagree),
    missing, short, surplus, altered (same row count but different payload lengths) and ok.
    """
    metric_cols = ["cnt", "sum_len", "min_len", "max_len"]
    metrics = F.struct(*metric_cols)
    received_df = measure_packets(envelopes.filter(~is_control())).select(
        *PACKET_COLUMNS, metrics.alias("got")
    )
    manifest_df = (
        parse_manifest_entries(envelopes, metric_cols)
        .filter(~is_control())
        .groupBy(*PACKET_COLUMNS)
        .agg(
            F.max(metrics).alias("sent"),
            (F.min(metrics) == F.max(metrics)).alias("agreed"),
        )
    )
    actual = F.col("got")
    expected = F.col("sent")
    is_consistent = F.col("agreed")
    status = (
        F.when(expected.isNull(), "unannounced")
        .when(~is_consistent, "conflict")
        .when(actual.isNull(), "missing")
        .when(actual["cnt"] < expected["cnt"], "short")
        .when(actual["cnt"] > expected["cnt"], "surplus")
        .when(actual != expected, "altered")
        .otherwise("ok")
    )
    return received_df.join(manifest_df, PACKET_COLUMNS, "full").select(
        *PACKET_COLUMNS,
        coalesce_zero(actual["cnt"]).alias("row_cnt"),
        coalesce_zero(actual["sum_len"]).alias("byte_cnt"),
        F.when(is_consistent, expected["cnt"]).alias("sent_cnt"),
        F.when(is_consistent, expected["sum_len"]).alias("sent_len"),
        status.alias("status"),
    )


def reconcile_packets_with_log(envelopes: DataFrame, log_df: DataFrame) -> DataFrame:
    """Reconcile each pending packet with the control log.

    The ``status`` is loaded_before, new, waiting (announced earlier and complete) or mismatch.
    """
    status = (
        F.when(F.col("loaded_cnt").isNotNull(), "loaded_before")
        .when(F.col("sent_cnt").isNull(), "new")
        .when(F.col("sent_cnt") == F.col("row_cnt"), "waiting")
        .otherwise("mismatch")
    )
    joined_df = get_packet_sizes(envelopes).join(
        get_logged_packets(log_df), PACKET_COLUMNS, "left"
    )
    return joined_df.withColumn("status", status)


def late_packets(envelopes: DataFrame) -> DataFrame:
    """Return the packets whose key is a date earlier than their send date."""
    days_late = F.datediff(F.col("sent_time").cast("date"), parse_date(F.col("wf_key")))
    return (
        join_lookup(
            get_packet_sizes(envelopes), get_send_times(envelopes), ["wf_id"], "inner"
        )
        .select(*PACKET_COLUMNS, "sent_time", days_late.alias("days_late"), "row_cnt")
        .filter(F.col("days_late") > 0)
    )


def check_readiness(envelopes: DataFrame, streams: Sequence[str]) -> DataFrame:
    """Mark each stream and key as failed (any packet overfull), ready (all complete) or waiting."""
    packets_df = aggregate_packet_progress(
        filter_by_stream(to_packet_events(envelopes), *streams)
    )
    key_counts_df = packets_df.groupBy("wf_name", "wf_key").agg(
        F.count("*").alias("packet_cnt"),
        F.count_if(F.col("state") == "complete").alias("complete_cnt"),
        F.count_if(F.col("state") == "overfull").alias("overfull_cnt"),
    )
    state = (
        F.when(F.col("overfull_cnt") > 0, "failed")
        .when(F.col("complete_cnt") == F.col("packet_cnt"), "ready")
        .otherwise("waiting")
    )
    return key_counts_df.withColumn("state", state)
