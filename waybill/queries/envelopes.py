"""Validation checks and reports for envelopes pending import."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.log_entries import resolve_announcements
from waybill.operators.packets import (
    input_check,
    manifest_check,
    build_packet_reconciliation,
)
from waybill.operators.reshape import union_with_source_label
from waybill.plans.gates import judge_batch
from waybill.quality.gate import as_json
from waybill.queries.dataset import (
    DAILY_STREAM,
    ID_TEXT_FIELDS,
    STREAM_NAMES,
    STREAMS,
    read_all_envelopes,
    read_table,
)
from waybill.reports import deliveries, payloads
from waybill.session import run_concurrently
from waybill.sources.folders import new_scratch_path, pin

logger = logging.getLogger(__name__)


def delivery_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stream count in each delivery's manifest header matches the streams received.

    This is the import's first quality gate. It detects an entire stream lost in transit.
    """
    return manifest_check(read_all_envelopes(spark, data_dir))


def delivery_manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's manifest check as JSON, newest first, for logs and notifications."""
    return as_json(
        delivery_manifest_check(spark, data_dir).orderBy("wf_id", ascending=False)
    )


def packet_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each packet's row count matches the count declared in its control rows.

    This gate runs before each load and detects missing or duplicated rows. Undeclared packets
    fail.
    """
    return input_check(build_packet_reconciliation(read_all_envelopes(spark, data_dir)))


def packet_input_check_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the input check, falling back to the control log for control rows received earlier."""
    envelopes_df = read_all_envelopes(spark, data_dir)
    expected_counts_df = resolve_announcements(
        envelopes_df, read_table(spark, data_dir, "control_log")
    )
    return input_check(build_packet_reconciliation(envelopes_df, expected_counts_df))


def import_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each import quality gate separately for the pending and held batches.

    This is a dry run of the initial import checks. Check results are written to a scratch
    directory whose path is logged.
    """
    sources = ("envelopes", "envelopes_held")
    output_dir = new_scratch_path(spark)
    jobs = [
        partial(
            judge_batch,
            read_table(spark, data_dir, name),
            STREAM_NAMES,
            f"{output_dir}/{name}",
        )
        for name in sources
    ]
    logger.info("the check rows go to %s", output_dir)
    return union_with_source_label(
        dict(zip(sources, run_concurrently(spark, jobs))), "source"
    )


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stream's rows, deliveries and keys, and report whether it has a loader.

    Gives an initial overview of a batch and reveals streams that build up a backlog because they
    have no loader. Logs the loaders to run.
    """
    profile_df = pin(
        deliveries.profile_streams(read_all_envelopes(spark, data_dir), STREAM_NAMES)
    )
    logger.info(
        "loaders to run: %s",
        ", ".join(deliveries.get_loadable_streams(profile_df)) or "none",
    )
    return profile_df


def stream_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct deliveries, keys and payloads in each stream.

    Exact counts would shuffle every distinct payload; this shuffles a few small sketches.
    """
    return deliveries.estimate_stream_profile(read_all_envelopes(spark, data_dir))


def payload_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload length quantiles for each stream.

    Manifests report only the minimum and maximum, which a single outlier can skew.
    """
    quantiles = {"p50_len": 0.5, "p90_len": 0.9, "p99_len": 0.99}
    return deliveries.estimate_length_quantiles(
        read_all_envelopes(spark, data_dir), quantiles
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery contains exactly the packets it declares.

    Stricter than the manifest check, which only counts streams and skips deliveries without a
    manifest header.
    """
    return deliveries.check_delivery_completeness(read_all_envelopes(spark, data_dir))


def packet_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and byte counts between packets and manifests, in both directions.

    Reports each packet's discrepancy, to share with the sender when a check fails.
    """
    return deliveries.reconcile_packets(read_all_envelopes(spark, data_dir))


def packet_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending packets as new, redelivered or left over from an earlier run.

    Review this before an append load, which would duplicate any redelivered packet.
    """
    log_df = read_table(spark, data_dir, "control_log")
    return deliveries.reconcile_packets_with_log(
        read_all_envelopes(spark, data_dir), log_df
    )


def late_packet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving packets, whose business date is earlier than their send date.

    Loading them restates data that downstream consumers may already have used.
    """
    return deliveries.late_packets(read_all_envelopes(spark, data_dir))


def readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stream and business date is ready, waiting or failed.

    Intended for jobs that wait on a date. An incomplete packet can still complete as more rows
    arrive, but one with excess rows cannot recover.
    """
    return deliveries.check_readiness(read_all_envelopes(spark, data_dir), STREAM_NAMES)


def packet_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report packets that will lose rows to deduplication on load, and why.

    Helps diagnose failed output checks: identical rows are counted once, and an upsert keeps one
    row per ID.
    """
    return payloads.find_packets_with_duplicate_ids(
        read_table(spark, data_dir, "envelopes"), STREAMS, "id"
    )


def payload_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often parsing would fall back to a default value, per stream and field.

    Loads silently default unparseable fields, so use this report to detect them.
    """
    envelopes_df = read_all_envelopes(spark, data_dir)
    return payloads.profile_field_quality(
        envelopes_df, ID_TEXT_FIELDS, {DAILY_STREAM.name: DAILY_STREAM.fields}
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's fields and JSON types, and the deliveries they appear in.

    Use this to define a stream's schema and to detect upstream schema drift.
    """
    return payloads.profile_schema_drift(read_all_envelopes(spark, data_dir))
