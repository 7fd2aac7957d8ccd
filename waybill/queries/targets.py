"""Reports on the loaded targets and on the control log, and dry runs of loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import timestamp_ntz_literal, format_timestamp
from waybill.operators.audit import summarise_target
from waybill.operators.latest import keep_latest, get_latest_as_of
from waybill.operators.log_entries import get_latest_entries
from waybill.operators.packets import filter_by_stream
from waybill.operators.payloads import parse_envelopes
from waybill.operators.reshape import union_with_source_label
from waybill.quality.trends import check_volume_against_baseline
from waybill.queries.dataset import (
    DAILY_STREAM,
    KEYED_STREAM,
    LATEST_STREAM,
    STREAM_NAMES,
    STREAMS,
    read_all_envelopes,
    create_seeded_exchange,
    read_table,
)
from waybill.reports import history, impact
from waybill.session import run_concurrently


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each target, both overall and for its latest run.

    Row counts and the ranges of delivery ids and load times give a quick freshness check.
    """
    tables = {spec.target: read_table(spark, data_dir, spec.target) for spec in STREAMS}
    version_cols = ["wf_id", "insert_time"]
    versions_df = tables[LATEST_STREAM.target].select(*LATEST_STREAM.key, *version_cols)
    tables[LATEST_STREAM.target] = keep_latest(
        versions_df, LATEST_STREAM.key, version_cols
    )
    return union_with_source_label(
        {name: summarise_target(df) for name, df in tables.items()}, "target"
    )


def latest_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the keep-latest target and return each row with its count of dropped versions.

    Until the target is compacted, every read has to deduplicate to the latest version of each id.
    """
    return (
        create_seeded_exchange(spark, data_dir, [LATEST_STREAM])
        .target(LATEST_STREAM)
        .versions.compact()
    )


def target_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three targets sorted by id, then run four point and range lookups against them.

    Lookups skip files whose id range cannot match. Ids and values are returned as strings.
    """
    exchange = create_seeded_exchange(
        spark,
        data_dir,
        specs := [LATEST_STREAM, replace(KEYED_STREAM, key="id"), DAILY_STREAM],
    )
    latest, keyed, daily = map(exchange.target, specs)
    run_concurrently(spark, [target.index_ids for target in (latest, keyed, daily)])
    lookups = {
        "latest_range": latest.look_up(1_000, 1_999),
        "keyed_point": keyed.look_up(7),
        "keyed_range": keyed.look_up(0, 1_099),
        "daily_range": daily.look_up(datetime(2024, 3, 25), datetime(2024, 3, 31, 12)),
    }
    string_casts = {name: F.col(name).cast("string") for name in ("id", "value")}
    daily_string_casts = string_casts | {"id": format_timestamp(F.col("id"))}
    results = {
        name: df.withColumns(
            daily_string_casts if name == "daily_range" else string_casts
        )
        for name, df in lookups.items()
    }
    return union_with_source_label(results, "lookup")


def latest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keep-latest target as of the end of March, flagging values changed since.

    Useful for reproducing an earlier report. Versions dropped by compaction are not available.
    """
    cutoff_filter = F.col("insert_time") <= timestamp_ntz_literal(
        datetime(2024, 3, 31, 23, 59, 59)
    )
    target_df = read_table(spark, data_dir, LATEST_STREAM.target)
    return get_latest_as_of(
        target_df,
        LATEST_STREAM.key,
        LATEST_STREAM.version_order,
        cutoff_filter,
        ["value"],
    )


def replace_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the two replace-mode loads would add and remove per key.

    This dry run flags rows that would be deleted without being reloaded, and older deliveries
    that would overwrite newer ones.
    """
    envelopes = read_table(spark, data_dir, "envelopes")
    reports = {
        spec.name: impact.compute_replace_impact(
            parse_envelopes(filter_by_stream(envelopes, spec.name), spec.fields),
            read_table(spark, data_dir, spec.target),
        )
        for spec in (DAILY_STREAM, KEYED_STREAM)
    }
    return union_with_source_label(reports, "wf_name")


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change that the upsert would make for each id in the batch.

    This dry run distinguishes inserts and updates from unchanged and stale records.
    """
    batch_df = parse_envelopes(
        filter_by_stream(read_table(spark, data_dir, "envelopes"), LATEST_STREAM.name),
        LATEST_STREAM.fields,
    )
    return impact.classify_upsert_changes(
        batch_df, read_table(spark, data_dir, LATEST_STREAM.target), LATEST_STREAM
    )


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest versions of the control log entries, overall and for the latest run."""
    return summarise_target(
        get_latest_entries(read_table(spark, data_dir, "control_log"))
    )


def log_sent_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sent and loaded row counts of each logged packet.

    Detects unloaded and partially loaded packets without reading any target.
    """
    return history.reconcile_sent_with_loaded(
        read_table(spark, data_dir, "control_log")
    )


def log_vs_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of the replace-mode targets with their audit records.

    Detects rows that were replaced, deleted or duplicated after loading.
    """
    targets = {
        spec.name: read_table(spark, data_dir, spec.target)
        for spec in (DAILY_STREAM, KEYED_STREAM)
    }
    return history.reconcile_audits_with_targets(
        read_table(spark, data_dir, "control_log"), targets
    )


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivery ids that are neither logged nor pending.

    A delivery lost together with its manifest fails no check; it only leaves a sequence gap.
    """
    log_df = read_table(spark, data_dir, "control_log")
    return history.find_delivery_gaps([log_df, read_all_envelopes(spark, data_dir)])


def log_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the send-to-load latency of packets by stream and month.

    The median, 95th percentile and maximum are exact and in seconds.
    """
    return history.compute_load_latency(read_table(spark, data_dir, "control_log"))


def volume_bounds_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stream's daily volume in April against a baseline fitted on the first quarter.

    Fixed thresholds would either miss a weekday outage or alert every weekend, so these bounds
    account for weekly seasonality and trend.
    """
    daily_counts_df = history.count_announced_rows_per_day(
        read_table(spark, data_dir, "control_log"), STREAM_NAMES
    )
    return check_volume_against_baseline(
        daily_counts_df,
        STREAM_NAMES,
        first_day=date(2024, 1, 2),
        last_training_day=date(2024, 3, 31),
        last_day=date(2024, 4, 30),
    )
