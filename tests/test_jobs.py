"""Tests for the table contents written by batch jobs, in addition to their return values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_delivery_rows,
    create_envelopes_df,
    payload,
    collect_sorted_rows,
    collect_sorted_values,
)
from waybill import DefinitionError, ImportRun, Status
from waybill.plans.export import export_tables
from waybill.plans.feeds import KeyedTable, TypedTable
from waybill.plans.publish import validate_and_publish
from waybill.plans.quarantine import import_valid_packets, parse_or_quarantine
from waybill.plans.replay import replay_backlog
from waybill.queries.dataset import (
    DAILY_STREAM,
    KEYED_STREAM,
    LATEST_STREAM,
    RUN_TIME,
    create_seeded_exchange,
    read_table,
)
from waybill.reports.deliveries import (
    get_loadable_streams,
    reconcile_packets,
    profile_streams,
)
from waybill.session import scoped_settings
from waybill.sources.folders import save
from waybill.sources.literals import create_local_dataframe


def test_export_import_round_trip_preserves_rows(spark, exchange, awkward_tables):
    tables = [
        (s, read_table(spark, awkward_tables, s.target).distinct())
        for s in (DAILY_STREAM, KEYED_STREAM)
    ]
    export_tables(exchange.source, tables, 0, RUN_TIME)
    assert set(
        collect_sorted_values(reconcile_packets(exchange.source.read()), "status")
    ) == {"ok"}

    assert set(
        ImportRun(exchange, [DAILY_STREAM, KEYED_STREAM], RUN_TIME).run().values()
    ) == {Status.LOADED}
    for spec, exported_df in tables:
        columns = ["id", "value", "wf_key"]
        assert collect_sorted_rows(
            exchange.target(spec).read(), *columns
        ) == collect_sorted_rows(exported_df, *columns)


def test_loadable_streams_require_loader_and_pending_rows(spark):
    df = create_envelopes_df(
        spark, make_delivery_rows(1, {("a", "k"): ["{}"], ("b", "k"): ["{}"]})
    )
    assert get_loadable_streams(profile_streams(df, ["b", "c"])) == ["b"]
    assert get_loadable_streams(profile_streams(df, ["c"])) == []


def test_invalid_packets_are_quarantined_and_valid_packets_loaded_once(spark, exchange):
    spec = replace(KEYED_STREAM, mode="append")
    packets = {(spec.name, "k"): ["{}", payload(1, "v")]}
    valid_rows, incomplete_rows, no_manifest_rows = (
        make_delivery_rows(wf_id, packets) for wf_id in (1, 2, 3)
    )
    batch_df = create_envelopes_df(
        spark, [*valid_rows, *incomplete_rows[1:], *no_manifest_rows[:-1]]
    )
    for _ in range(2):
        report_df = import_valid_packets(exchange, batch_df, [spec], RUN_TIME)

    assert collect_sorted_rows(report_df, "wf_id", "target_rows") == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(exchange.log.read(), "type", "wf_id", "cnt") == [
        ("CH_IN", 1, 2)
    ]
    expected = [
        (*incomplete_rows[1], "input_failed"),
        *[(*row, "no_manifest") for row in no_manifest_rows[:2]],
    ]
    assert collect_sorted_rows(exchange.quarantine.read().drop("batch")) == sorted(
        expected
    )


@pytest.mark.parametrize("adopted", [False, True])
def test_batch_is_scanned_at_most_twice_for_validation_and_once_per_table(
    spark, exchange, tmp_path, adopted
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row():
        rows_scanned.add(1)
        return True

    streams = [DAILY_STREAM, KEYED_STREAM]
    if adopted:
        for spec in streams:
            save(
                create_local_dataframe(spark, [], spec.schema),
                path := str(tmp_path / spec.target),
            )
            exchange.target(spec, adopt=path)
    packets = {(spec.name, "k"): [payload(1, 1)] for spec in streams}
    rows = [*make_delivery_rows(1, packets), *make_delivery_rows(2, packets)[:-1]]
    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    batch_df = save(create_envelopes_df(spark, rows), str(tmp_path / "batch")).filter(
        count_row_udf()
    )
    report_df = import_valid_packets(exchange, batch_df, streams, RUN_TIME)
    assert collect_sorted_rows(report_df, "wf_id", "target_rows") == [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 0),
    ]
    assert 0 < rows_scanned.value <= 5 * len(rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_edge_case_and_duplicate_envelopes_are_routed_to_expected_tables(
    spark, exchange, tmp_path, broadcast_limit
):
    spec = replace(KEYED_STREAM, name="")
    text = payload(1, "v")
    existing_rows = [(RUN_TIME, 1, "old", key, 9) for key in (None, "", "k", "m")]
    save(create_local_dataframe(spark, existing_rows, spec.schema), str(tmp_path))
    exchange.target(spec, adopt=str(tmp_path))
    # Synthetic edge cases: unusual stream names, duplicates and a null in each column.
    valid_rows = make_delivery_rows(
        1, {("", ""): [text, text], ("a/b=c", "k"): ["", ""]}
    )
    null_rows = [
        (1, "", None, text),
        (None, "", "k", text),
        (1, None, "k", text),
        (2, "", "m", None),
    ]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        report_df = import_valid_packets(
            exchange,
            create_envelopes_df(spark, valid_rows + null_rows),
            [spec],
            RUN_TIME,
        )

    assert collect_sorted_rows(report_df) == [
        (None, "", "k", 1, "no_manifest", 0),
        (1, "", None, 1, "input_failed", 0),
        (1, "", "", 2, "loaded", 1),
        (1, "a/b=c", "k", 2, "no_loader", 0),
        (2, "", "m", 1, "no_manifest", 0),
    ]
    expected_quarantined = [(1, "a/b=c", "k", "", "no_loader")] * 2 + [
        (2, "", "m", None, "no_manifest")
    ]
    assert (
        collect_sorted_rows(exchange.quarantine.read().drop("batch"))
        == expected_quarantined
    )
    # Rows with a null join key never match a rejected packet, so they are loaded but not audited.
    loaded_rows = collect_sorted_rows(exchange.target(spec).read(), "wf_id", "wf_key")
    assert loaded_rows == [(None, "k"), (1, None), (1, ""), (9, "m")]
    assert collect_sorted_rows(exchange.log.read(), "wf_id", "wf_key", "cnt") == [
        (1, "", 1)
    ]


def test_strict_parsing_keeps_or_quarantines_every_row(spark, exchange):
    payloads = [
        payload(0, ""),
        payload(0, ""),
        payload("7", 1),
        payload("x", "v"),
        payload(1, None),
    ]
    batch_df = create_envelopes_df(
        spark, [(1, KEYED_STREAM.name, "k", text) for text in [*payloads, "[]"]]
    )
    rejected_df = parse_or_quarantine(exchange, batch_df, [KEYED_STREAM], "first batch")
    assert collect_sorted_values(rejected_df, "reason") == [
        "bad_id",
        "bad_value",
        "malformed",
    ]
    valid_df = spark.table(exchange.warehouse.qualified("target_keyed_readable"))
    assert collect_sorted_rows(valid_df, "id", "value") == [(0, ""), (0, ""), (7, "1")]
    corrected_df = create_envelopes_df(
        spark, [(1, KEYED_STREAM.name, "k", payload(1, "v"))]
    )
    assert parse_or_quarantine(
        exchange, corrected_df, [KEYED_STREAM], "first batch"
    ).isEmpty()
    assert exchange.quarantine.read().isEmpty()


def test_key_is_published_only_within_invalid_row_threshold(spark, exchange, tmp_path):
    def create_typed_df(key, ids):
        return create_local_dataframe(
            spark, [(RUN_TIME, n, "v", key, 1) for n in ids], KEYED_STREAM.schema
        )

    target = exchange.target(KEYED_STREAM)
    target.load(
        create_typed_df("at the limit", [500]).union(create_typed_df("over it", [500]))
    )
    df = create_typed_df("at the limit", range(100)).union(
        create_typed_df("over it", range(99))
    )
    report_df = validate_and_publish(target, df, F.col("id") > 0, 1, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        ("at the limit", 100, 1, True, 100),
        ("over it", 99, 1, False, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(create_typed_df("over it", range(99)))


def test_incremental_replay_matches_full_replay(spark, awkward_tables):
    backlog_df = read_table(spark, awkward_tables, "envelopes")
    full_target, incremental_target = (
        create_seeded_exchange(spark, awkward_tables, [KEYED_STREAM]).target(
            KEYED_STREAM
        )
        for _ in "12"
    )
    replay_backlog(full_target, backlog_df)
    replay_backlog(incremental_target, backlog_df, last_day=date(2024, 5, 20))
    assert collect_sorted_rows(incremental_target.read()) != collect_sorted_rows(
        full_target.read()
    )
    replay_backlog(incremental_target, backlog_df, first_day=date(2024, 5, 21))
    assert collect_sorted_rows(incremental_target.read()) == collect_sorted_rows(
        full_target.read()
    )


def test_replay_requires_replace_mode(spark, exchange):
    with pytest.raises(DefinitionError):
        replay_backlog(exchange.target(LATEST_STREAM), create_envelopes_df(spark, []))


def test_key_range_reload_is_idempotent(spark, warehouse):
    schema = "id bigint, name string"
    pets = KeyedTable(warehouse, "pets", schema, key="id")
    pets.table.append(
        create_local_dataframe(spark, [(1, "gone"), (2, "old"), (9, "kept")], schema)
    )
    feed_rows = [(2, ""), (2, ""), (2, None), (None, "x"), (10, "one"), (10, "other")]
    for _ in range(2):
        pets.reload(create_local_dataframe(spark, feed_rows, schema))
        assert collect_sorted_rows(pets.table.read()) == [(2, ""), (9, "kept")]
    expected_reasons = ["conflicting_key", "conflicting_key", "null_column", "null_key"]
    assert collect_sorted_values(pets.refused.read(), "verdict") == expected_reasons


def test_typed_table_appends_valid_rows_by_column_name(spark, warehouse):
    def append_rows(*rows, schema="text string, key bigint"):
        table = TypedTable(warehouse, "metrics", {"key": "uint32", "text": "text"})
        return table, table.append(create_local_dataframe(spark, rows, schema))

    assert append_rows(("", 0), ("b", 2**32), (None, 1))[1] == 1
    assert append_rows(("c", -1))[1] == append_rows()[1] == 0
    table, inserted_count = append_rows(("d", 2**32 - 1), ("d", 2**32 - 1))
    assert inserted_count == 2
    assert collect_sorted_rows(table.table.read()) == [
        (0, ""),
        (2**32 - 1, "d"),
        (2**32 - 1, "d"),
    ]
    assert collect_sorted_values(table.refused.read(), "verdict") == [
        "null_text",
        *["out_of_range_key"] * 2,
    ]
    for invalid_schema in ("text string, key string", "text string, id bigint"):
        with pytest.raises(DefinitionError):
            append_rows(schema=invalid_schema)
