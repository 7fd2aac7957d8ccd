"""Tests for the streaming jobs. Most restart the job for each batch and process the batch twice."""

import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_control_row,
    make_delivery_rows,
    create_envelopes_df,
    payload,
    collect_sorted_rows,
    count_scanned_rows,
    collect_sorted_values,
    write_mixed_line_endings,
)
from waybill import DefinitionError
from waybill.model import ENVELOPE_SCHEMA, LOG_SCHEMA
from waybill.operators.packets import is_control, packet_outcomes
from waybill.queries.dataset import DAILY_STREAM, KEYED_STREAM, LATEST_STREAM, RUN_TIME
from waybill.session import scoped_settings
from waybill.sources.csv_files import write_csv
from waybill.sources.folders import list_names, get_shared_root
from waybill.sources.literals import create_local_dataframe
from waybill.streaming import loads
from waybill.streaming.ingest import stream_envelope_files, ingest_envelopes
from waybill.streaming.packets import PacketTracker
from waybill.streaming.runner import StreamConfig
from waybill.streaming.volume import LogVolume

NOON = datetime(2024, 5, 1, 12)


class CrashBeforeCommitRun(StreamConfig):
    """Stream config that processes a batch, then fails before Spark commits it to the checkpoint."""

    def start(self, stream_df, process_batch):
        def process_and_crash(batch):
            process_batch(batch)
            raise InterruptedError

        return super().start(stream_df, process_and_crash)


def run_twice(start_query, stream_df, checkpoint_dir):
    settings = {"spark.sql.shuffle.partitions": 2}
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_query(
            stream_df, CrashBeforeCommitRun(str(checkpoint_dir), settings=settings)
        ).awaitTermination()
    start_query(
        stream_df, StreamConfig(str(checkpoint_dir), settings=settings)
    ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that feeds rows as one micro-batch to the query started by ``start_query``."""

    def feed_batch(start_query, rows, schema=ENVELOPE_SCHEMA):
        inbox = str(tmp_path / "inbox")
        create_local_dataframe(spark, rows, schema).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
        run_twice(
            start_query,
            spark.readStream.schema(schema).parquet(inbox),
            tmp_path / "progress",
        )

    return feed_batch


def test_files_are_ingested_exactly_once_regardless_of_mtime(spark, exchange, tmp_path):
    def start_query(stream_df, config):
        return ingest_envelopes(stream_df, exchange.source, config)

    rows = [(1, "a", "", ' "x",\r\n\\'), (1, "a", "", ""), (1, "a", "", "")]
    inbox = tmp_path / "in"
    for name, mtime in [("new", 1_700_000_000), ("old", 1_000)]:
        write_csv(create_envelopes_df(spark, rows), str(inbox / name))
        for file in (inbox / name).iterdir():
            os.utime(file, (mtime, mtime))
        run_twice(
            start_query, stream_envelope_files(spark, str(inbox)), tmp_path / "progress"
        )
    assert collect_sorted_rows(exchange.source.read()) == sorted(rows * 2)


def test_ingest_handles_mixed_line_endings(spark, exchange, tmp_path):
    rows = write_mixed_line_endings(tmp_path / "in")
    stream_df = stream_envelope_files(spark, str(tmp_path / "in"))
    config = StreamConfig(str(tmp_path / "progress"))
    ingest_envelopes(stream_df, exchange.source, config).awaitTermination()
    assert collect_sorted_rows(exchange.source.read()) == sorted(rows)


def test_batch_cleans_up_temp_directories(spark, exchange, feed):
    spec = replace(KEYED_STREAM, key="wf_id")

    def start_query(stream_df, config):
        return loads.import_deliveries(stream_df, exchange, [spec], config)

    initial_names = list_names(spark, get_shared_root(spark))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        feed(start_query, make_delivery_rows(1, {(spec.name, "k"): [payload(1, "a")]}))
    assert sorted(list_names(spark, get_shared_root(spark))) == sorted(initial_names)
    assert set(list_names(spark, exchange.warehouse.location)) <= {
        "tables",
        "notes",
        "staging",
    }
    assert list_names(spark, exchange.warehouse.path("staging")) == []


def test_valid_deliveries_are_loaded_and_audited_once(exchange, feed):
    spec = replace(KEYED_STREAM, key="wf_id")

    def start_query(stream_df, config):
        return loads.import_deliveries(stream_df, exchange, [spec], config)

    def make_delivery(wf_id, *values):
        payloads = [payload(1, value) for value in values]
        return make_delivery_rows(
            wf_id, {(spec.name, "k"): payloads, ("no loader", "k"): [""]}
        )

    feed(
        start_query,
        [*make_delivery(2, "a", "b"), *make_delivery(3, "lost", "came")[1:]],
    )
    feed(start_query, make_delivery(1, "c"))
    assert collect_sorted_values(exchange.target(spec).read(), "value") == [
        "a",
        "b",
        "c",
    ]
    assert collect_sorted_rows(exchange.log.read(), "wf_id", "cnt") == [(1, 1), (2, 2)]
    quarantined = collect_sorted_rows(exchange.quarantine.read(), "wf_data", "reason")
    assert quarantined == [(payload(1, "came"), "input_failed")]


def test_each_batch_consumer_scans_only_its_own_stream(exchange, feed, monkeypatch):
    spec = replace(KEYED_STREAM, key="wf_id")
    scan_counts = {}

    def spy_packet_outcomes(envelopes_df, stream_names):
        scan_counts["control rows"] = count_scanned_rows(
            envelopes_df.filter(is_control())
        )
        return packet_outcomes(envelopes_df, stream_names)

    def fake_load_packets(exchange, df, *args):
        scan_counts["data rows"] = count_scanned_rows(df)

    monkeypatch.setattr(loads, "packet_outcomes", spy_packet_outcomes)
    monkeypatch.setattr(loads, "load_packets", fake_load_packets)
    rows = make_delivery_rows(
        1, {(spec.name, "k"): ["{}"] * 2, ("no loader", "k"): ["{}"] * 20}
    )
    feed(
        lambda stream_df, config: loads.import_deliveries(
            stream_df, exchange, [spec], config
        ),
        rows,
    )
    assert scan_counts == {"control rows": 3, "data rows": 2}


def test_edge_case_and_duplicate_envelopes_are_routed_to_correct_tables(exchange, feed):
    spec = replace(KEYED_STREAM, name="", key="wf_id")
    payload_json = payload(1, "v")

    def start_query(stream_df, config):
        return loads.import_deliveries(stream_df, exchange, [spec], config)

    # Synthetic edge cases: unusual stream names, duplicates, an extra stream and null strings.
    valid_rows = make_delivery_rows(
        1, {("", ""): [payload_json, payload_json], ("a/b=c", "k"): [""]}
    )
    rows_with_extra_stream = [
        *make_delivery_rows(2, {("", "k"): ["", ""]}),
        (2, " ", "k", ""),
    ]
    rows_with_nulls = [
        (3, "", None, payload_json),
        (1, None, "k", payload_json),
        (4, "", "k", None),
    ]
    feed(start_query, [*valid_rows, *rows_with_extra_stream, *rows_with_nulls])
    feed(start_query, [])

    quarantined = collect_sorted_rows(
        exchange.quarantine.read(), "wf_id", "wf_data", "reason"
    )
    assert quarantined == [(2, "", "manifest_failed")] * 2 + [(4, None, "no_manifest")]
    # A null join key never matches a rejected packet, so its rows are loaded but not audited.
    loaded = collect_sorted_rows(
        exchange.target(spec).read().distinct(), "wf_id", "wf_key"
    )
    assert loaded == [(1, ""), (3, None)]
    assert collect_sorted_rows(exchange.log.read(), "wf_id", "cnt") == [(1, 1)]


def test_late_row_from_older_delivery_does_not_overwrite_newer_row(exchange, feed):
    spec = replace(LATEST_STREAM, max_unmerged=2)

    def start_query(stream_df, config):
        return loads.upsert_latest(stream_df, exchange, spec, config)

    feed(
        start_query,
        [
            (5, spec.name, "k", payload(1, "newer")),
            (1, spec.name, "k", payload(2, "old")),
        ],
    )
    feed(
        start_query,
        [
            (3, spec.name, "k", payload(1, "late")),
            (3, spec.name, "k", payload(2, "new")),
        ],
    )
    assert collect_sorted_rows(exchange.target(spec).read(), "id", "value") == [
        (1, "newer"),
        (2, "new"),
    ]


def test_partition_keeps_all_rows_of_latest_delivery_across_batches(
    spark, exchange, feed
):
    def start_query(stream_df, config):
        return loads.replace_partitions(stream_df, exchange, DAILY_STREAM, config)

    def make_envelopes(*rows):
        return [
            (wf_id, DAILY_STREAM.name, key, payload(str(NOON), value))
            for key, wf_id, value in rows
        ]

    existing_rows = [
        (RUN_TIME, NOON, 0, key, 5) for key in ("ahead", "overtaken", "sent again")
    ]
    exchange.target(DAILY_STREAM).load(
        create_local_dataframe(spark, existing_rows, DAILY_STREAM.schema)
    )
    feed(
        start_query,
        make_envelopes(
            ("ahead", 4, 1), ("overtaken", 6, 1), ("sent again", 5, 1), ("", 9, 1)
        ),
    )
    feed(
        start_query,
        make_envelopes(
            ("overtaken", 7, 2), ("sent again", 5, 1), ("sent again", 5, 2), ("", 8, 2)
        ),
    )
    assert collect_sorted_rows(
        exchange.target(DAILY_STREAM).read(), "wf_key", "wf_id", "value"
    ) == [
        ("", 9, 1),
        ("ahead", 5, 0),
        ("overtaken", 7, 2),
        ("sent again", 5, 1),
        ("sent again", 5, 2),
    ]


def test_long_running_query_updates_target_after_each_batch(spark, exchange, tmp_path):
    spec = replace(LATEST_STREAM, max_unmerged=1)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream_df = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(str(inbox))
    config = StreamConfig(str(tmp_path / "progress"), every="100 milliseconds")
    query = loads.upsert_latest(stream_df, exchange, spec, config)
    try:
        for wf_id in (1, 2, 3):
            rows = [
                (wf_id, spec.name, "k", payload(record_id, "v"))
                for record_id in (0, wf_id)
            ]
            create_envelopes_df(spark, rows).coalesce(1).write.mode("append").parquet(
                str(inbox)
            )
            # The first call may return based on a listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            expected = [(0, wf_id), *[(n, n) for n in range(1, wf_id + 1)]]
            assert (
                collect_sorted_rows(exchange.target(spec).read(), "id", "wf_id")
                == expected
            )
    finally:
        query.stop()


def test_upsert_rejects_stream_with_different_load_mode(spark, exchange, tmp_path):
    with pytest.raises(DefinitionError):
        loads.upsert_latest(
            create_envelopes_df(spark, []),
            exchange,
            DAILY_STREAM,
            StreamConfig(str(tmp_path)),
        )


def test_each_packet_state_change_is_published(warehouse, feed):
    row = (1, "a", "k", "{}")
    tracker = PacketTracker(warehouse)
    for batch in ([row], [make_control_row(1, "a", "k", 2)], [row], [row]):
        feed(tracker.start, batch)
    changes = collect_sorted_rows(tracker.changes.table.read(), "batch_no", "state")
    assert changes == list(
        enumerate(["unannounced", "waiting", "complete", "overfull"])
    )
    assert collect_sorted_rows(tracker.packets()) == [(1, "a", "k", 2, 3, "overfull")]


def test_log_rows_are_deduplicated_across_batches(warehouse, feed):
    def make_log_row(timestamp, cnt):
        return timestamp, "GP_OUT", "a", cnt, 10 * cnt, "{}", "k", 1

    volume = LogVolume(warehouse)
    old_timestamp = datetime(2020, 1, 1, 23, 59, 59)
    feed(volume.start, [make_log_row(NOON, 1), make_log_row(NOON, 1)], LOG_SCHEMA)
    assert collect_sorted_rows(volume.totals()) == [
        (NOON.date(), "GP_OUT", "a", 1, 1, 10)
    ]
    feed(
        volume.start,
        [make_log_row(NOON, 1), make_log_row(NOON, 2), make_log_row(old_timestamp, 4)],
        LOG_SCHEMA,
    )
    assert collect_sorted_rows(volume.totals()) == [
        (old_timestamp.date(), "GP_OUT", "a", 1, 4, 40),
        (NOON.date(), "GP_OUT", "a", 2, 3, 30),
    ]
