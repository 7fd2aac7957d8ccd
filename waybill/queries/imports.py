"""End-to-end imports and exports, and single-stream loads for each load mode."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import format_date, timestamp_ntz_literal
from waybill.model import LoadMode, StreamSpec, format_run_name
from waybill.operators.audit import read_audits
from waybill.operators.joins import join_lookup
from waybill.operators.log_entries import (
    ENTRY_KEY_COLUMNS,
    VERSION_ORDER,
    with_packet_key,
)
from waybill.operators.packets import filter_by_stream
from waybill.operators.payloads import parse_envelopes
from waybill.operators.reshape import union_by_name, union_with_source_label
from waybill.plans.exchange import Exchange
from waybill.plans.export import export_tables, get_last_delivery_id
from waybill.plans.import_run import ImportRun, run_import
from waybill.plans.publish import validate_and_publish
from waybill.plans.quarantine import import_valid_packets, parse_or_quarantine
from waybill.plans.replay import replay_backlog
from waybill.plans.run_record import RunRecord
from waybill.plans.stock import count_stored_rows
from waybill.queries.dataset import (
    DAILY_STREAM,
    ID_TEXT_FIELDS,
    KEYED_STREAM,
    LATEST_STREAM,
    RUN_TIME,
    STREAMS,
    read_all_envelopes,
    generate_database_name,
    create_exchange,
    create_seeded_exchange,
    read_table,
    table_path,
)
from waybill.reports.impact import compare_tables_by_key
from waybill.sources.folders import pin

NIGHTLY_RUN_TIMES = datetime(2024, 6, 6, 2), datetime(2024, 6, 7, 2)


def exchange_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full import and return each stream's status and target stats, overall and for this run.

    This is the daily job. It validates the manifests and logs the control rows. Each stream with a
    loader is then validated, loaded, audited and removed from the source. See ``ImportRun``.
    """
    exchange = create_seeded_exchange(spark, data_dir, STREAMS, log=True)
    return run_import(exchange, STREAMS, RUN_TIME)


def exchange_import_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an import between a target write and its audit, resume it, and return row counts.

    The second attempt opens the same location under a new database name, so recovery relies only on
    the persisted files.
    """

    def fail_after_target_write(step: str) -> None:
        if step.startswith("write_"):
            raise InterruptedError(step)

    initial_exchange = create_seeded_exchange(spark, data_dir, STREAMS, log=True)
    with suppress(InterruptedError):
        ImportRun(
            initial_exchange, STREAMS, RUN_TIME, after_step=fail_after_target_write
        ).run()
    exchange = Exchange(
        spark, generate_database_name(), initial_exchange.warehouse.location
    )
    resumed_run = ImportRun(exchange, STREAMS, RUN_TIME)
    statuses = resumed_run.run()
    return count_stored_rows(resumed_run, statuses).drop(
        "run_time", "status", "carried_rows"
    )


def exchange_import_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive nightly imports as data arrives and return row counts after each run.

    This is the normal production path. The first run rejects a stream with incomplete packets. The
    second starts from the persisted files alone, validates those packets against the control log
    and loads them.
    """
    arrivals_df = read_table(spark, data_dir, "envelope_arrivals")
    arrived_before_first_run = F.col("arrival_time") < timestamp_ntz_literal(
        NIGHTLY_RUN_TIMES[0]
    )
    location = create_seeded_exchange(
        spark, data_dir, STREAMS, log=True, waiting=False
    ).warehouse.location
    row_count_dfs = []
    for run_time, arrival_filter in zip(
        NIGHTLY_RUN_TIMES, (arrived_before_first_run, ~arrived_before_first_run)
    ):
        exchange = Exchange(spark, generate_database_name(), location)
        exchange.source.land(
            arrivals_df.filter(arrival_filter), drop=format_run_name(run_time)
        )
        run = ImportRun(exchange, STREAMS, run_time)
        row_count_dfs.append(pin(count_stored_rows(run, run.run())))
    return union_by_name(row_count_dfs)


def exchange_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending batch, then the held batch a day later, and return both run records.

    Each run persists its check results and source profile so that failures can be investigated
    later. Streams without a loader are reported as ``no_loader``.
    """
    exchange = create_seeded_exchange(spark, data_dir, STREAMS, log=True)
    run_times = RUN_TIME, RUN_TIME + timedelta(days=1)
    ImportRun(exchange, STREAMS, run_times[0]).run()
    exchange.source.attach(table_path(data_dir, "envelopes_held"), "held")
    ImportRun(exchange, STREAMS, run_times[1]).run()
    return union_by_name(
        RunRecord(exchange.warehouse, run_time).overview() for run_time in run_times
    )


def exchange_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both replace-mode targets, import them into an empty exchange, and compare by key.

    Verifies that serialization, manifests and parsing preserve the data, apart from deduplication.
    """
    exchange = create_exchange(spark)
    tables = [
        (spec, read_table(spark, data_dir, spec.target))
        for spec in (DAILY_STREAM, KEYED_STREAM)
    ]
    log_df = read_table(spark, data_dir, "control_log")
    deliveries_df = export_tables(
        exchange.source, tables, get_last_delivery_id(log_df), RUN_TIME
    )
    statuses = ImportRun(exchange, STREAMS, RUN_TIME).run()
    results_by_stream = {}
    for spec, original_df in tables:
        comparison_df = compare_tables_by_key(
            original_df, exchange.target_rows(spec), list(spec.fields)
        )
        status = F.lit(statuses[spec.name].value).alias("status")
        joined_df = comparison_df.join(deliveries_df, "wf_key", "left")
        results_by_stream[spec.name] = joined_df.select(
            "wf_key", "wf_id", status, *comparison_df.columns[1:]
        )
    return union_with_source_label(results_by_stream, "wf_name")


def exchange_import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a batch's valid packets, quarantine the rest, and return each packet's outcome.

    The strict import rejects the whole batch if any manifest is invalid. Use this variant when the
    valid data can't wait for a fix from the sender.
    """
    exchange = create_seeded_exchange(spark, data_dir, STREAMS)
    return import_valid_packets(
        exchange, read_all_envelopes(spark, data_dir), STREAMS, RUN_TIME
    )


def exchange_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both replace-mode targets as deliveries with control rows and return all envelopes.

    Each business date becomes one delivery, with IDs continuing from the control log, so that a
    downstream system can import and validate the tables in the same way.
    """
    store = create_exchange(spark).source
    tables = [
        (spec, read_table(spark, data_dir, spec.target))
        for spec in (DAILY_STREAM, KEYED_STREAM)
    ]
    log_df = read_table(spark, data_dir, "control_log")
    export_tables(store, tables, get_last_delivery_id(log_df), RUN_TIME)
    return store.read()


def control_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's control rows and return the log as it was before their audit was appended.

    The control log is the durable record of what senders declared. A resent entry replaces its
    earlier version.
    """
    exchange = create_seeded_exchange(spark, data_dir, log=True)
    run = ImportRun(exchange, (), RUN_TIME)
    run.merge_control_rows()
    # The audit only appends files, so the files listed here remain a valid pre-audit snapshot.
    merged_df = spark.read.schema(exchange.log.table.schema).parquet(
        exchange.log.table.location
    )
    run.log_control_rows()
    return with_packet_key(merged_df).select(*ENTRY_KEY_COLUMNS, *VERSION_ORDER)


def _load_target(exchange: Exchange, spec: StreamSpec) -> DataFrame:
    run = ImportRun(exchange, [spec], RUN_TIME)
    run.load_streams()
    return run.targets[spec.name].read()


def _load_stream(spark: SparkSession, data_dir: str, spec: StreamSpec) -> DataFrame:
    return _load_target(create_seeded_exchange(spark, data_dir, [spec]), spec)


def load_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream, keeping the latest delivery for each id, and return the target.

    Use for current-state streams, where a late-arriving delivery must not overwrite a newer one. As
    with every load, nothing is written unless all the stream's packets have their expected row count.
    """
    return _load_stream(spark, data_dir, LATEST_STREAM)


def load_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the partitions present in a stream and return the target.

    Use when the sender restates whole business dates. Files for other dates are left untouched.
    """
    return _load_stream(spark, data_dir, DAILY_STREAM)


def load_replace_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows for the keys present in a stream and return the target.

    Equivalent to a partition overwrite, for keys whose cardinality is too high to partition by.
    """
    return _load_stream(spark, data_dir, KEYED_STREAM)


def load_replace_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rows by delivery ID and return the target.

    A resent delivery replaces only its own rows. Unlike replacing by business date, this keeps rows
    from other deliveries for the same date.
    """
    return _load_stream(spark, data_dir, replace(KEYED_STREAM, key="wf_id"))


def load_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the entire target with a stream and return the target.

    Use for streams that contain a full snapshot. An empty stream doesn't truncate the target.
    """
    return _load_stream(
        spark, data_dir, replace(DAILY_STREAM, mode=LoadMode.FULL_REPLACE)
    )


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream to its target and return the target.

    Use for event streams, where existing rows are immutable.
    """
    return _load_stream(spark, data_dir, replace(KEYED_STREAM, mode=LoadMode.APPEND))


def load_new_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a loader for a new stream, run its initial load, and return the new target.

    Only a ``StreamSpec`` is required: the table's schema and partitioning are derived from it.
    """
    spec = StreamSpec("tb_tmp4", "target_new", ID_TEXT_FIELDS, LoadMode.APPEND)
    return _load_target(create_seeded_exchange(spark, data_dir), spec)


def load_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all streams and reconcile each delivery's target row count with its expected count.

    Shows where rows were dropped between source and target, either as duplicates or because a newer
    version superseded them.
    """
    run = ImportRun(create_seeded_exchange(spark, data_dir, STREAMS), STREAMS, RUN_TIME)
    run.write_targets()
    return run.output_check()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit all streams regardless of the output check, and return the logged audits.

    An audit records a packet's row and byte counts in the target, for reconciliation with the
    sender's totals.
    """
    exchange = create_seeded_exchange(spark, data_dir, STREAMS)
    run = ImportRun(exchange, STREAMS, RUN_TIME)
    run.write_targets()
    run.audit(STREAMS)
    return read_audits(exchange.log.read())


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads without defaults and return the quarantined rows with their rejection reason.

    A normal load defaults an unparseable field to 0 or an empty string, which then looks like real
    data. Here only fully parsed rows reach the typed tables.
    """
    envelopes_df = read_table(spark, data_dir, "envelopes")
    return parse_or_quarantine(create_exchange(spark), envelopes_df, STREAMS, "waiting")


def backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed daily runs and return the target with the run day that added each row, if any.

    Loading the backlog as one batch would keep rows from several run days for the same business
    date. The replay keeps only the latest day's rows, as daily runs would have.
    """
    target = create_seeded_exchange(spark, data_dir, [KEYED_STREAM]).target(
        KEYED_STREAM
    )
    last_runs_df = replay_backlog(target, read_table(spark, data_dir, "envelopes"))
    return join_lookup(
        target.read().drop("insert_time"), last_runs_df, KEYED_STREAM.key, "left"
    )


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the business dates where at most 1% of the rows have a mismatched date.

    Overwrites are destructive, so the rule is validated on staged rows first. Returns each date's
    validation result and its target row count after publishing.
    """
    exchange = create_seeded_exchange(spark, data_dir, [DAILY_STREAM])
    envelopes_df = filter_by_stream(
        read_all_envelopes(spark, data_dir), DAILY_STREAM.name
    )
    return validate_and_publish(
        exchange.target(DAILY_STREAM),
        parse_envelopes(envelopes_df, DAILY_STREAM.fields, RUN_TIME),
        rule=format_date(F.col("id")) == F.col("wf_key"),
        max_stray_percent=1,
        held_path=exchange.warehouse.path("held", DAILY_STREAM.target),
    )
