"""Tests on small synthetic tables with hand-computed results, covering each report status."""

from datetime import date, datetime, timedelta

import pytest

from tests import sample_tables
from tests.sample_tables import APRIL, EPOCH, JANUARY, MARCH
from tests.support import (
    SENT_AT,
    make_control_row,
    make_delivery_rows,
    payload,
    collect_sorted_rows,
)
from tests.support import create_envelopes_df as envelope_rows
from waybill.model import CONTROL_STREAM
from waybill.operators.packets import parse_manifest_entries
from waybill.plans.export import write_manifest
from waybill.queries import checks, envelopes, imports, targets
from waybill.queries.dataset import RUN_TIME
from waybill.queries.imports import NIGHTLY_RUN_TIMES


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, sample_tables.write(tmp_path, tables))
    )


def make_data_rows(wf_id, key, *payloads, stream="tb_tmp3"):
    return [(wf_id, stream, key, text) for text in payloads]


def make_manifest_row(wf_id, key, cnt, lengths=(0,)):
    return make_control_row(wf_id, "tb_tmp3", key, cnt, lengths)


def make_sent_audit_row(timestamp, key, cnt):
    return (
        timestamp,
        "GP_OUT",
        "tb_tmp3",
        cnt,
        0,
        make_manifest_row(1, key, cnt)[3],
        SENT_AT,
        1,
    )


def make_received_audit_row(timestamp, key, cnt):
    return timestamp, "CH_IN", "tb_tmp3", cnt, 0, "{}", key, 1


def test_delivery_completeness(result_of):
    packets = {("a", "k"): [""], ("a", "l"): [""]}
    complete, no_data, no_entry, no_self_entry = (
        make_delivery_rows(wf_id, packets) for wf_id in (1, 2, 3, 4)
    )
    held_rows = [
        *complete,
        *no_data[1:],
        *no_entry[:2],
        *no_entry[3:],
        *no_self_entry[:-1],
    ]
    assert result_of(
        envelopes.delivery_completeness, envelopes=complete, envelopes_held=held_rows
    ) == [
        (1, 2, 2, 2, 0, 0, True),
        (2, 2, 2, 1, 1, 0, False),
        (3, 2, 1, 2, 0, 1, False),
        (4, None, 2, 2, 0, 0, False),
    ]


def test_packet_reconcile(result_of):
    received = {
        "ok": ["é", "x"],
        "altered": ["", "abc"],
        "short": ["é"],
        "surplus": ["x"] * 3,
    }
    received |= {"conflict": ["é", "x"], "missing": []}
    rows = [make_manifest_row(1, key, 2, (1, 2)) for key in received] + [
        make_manifest_row(1, "conflict", 3)
    ]
    rows += [
        row
        for key, payloads in received.items()
        for row in make_data_rows(1, key, *payloads)
    ]
    held_rows = [
        make_manifest_row(1, "ok", 2, (1, 2)),
        *make_data_rows(1, "unannounced", ""),
    ]
    actual = result_of(
        envelopes.packet_reconcile, envelopes=rows, envelopes_held=held_rows
    )
    assert [row[2:] for row in actual] == [
        ("altered", 2, 3, 2, 3, "altered"),
        ("conflict", 2, 3, None, None, "conflict"),
        ("missing", 0, 0, 2, 3, "missing"),
        ("ok", 2, 3, 2, 3, "ok"),
        ("short", 1, 2, 2, 3, "short"),
        ("surplus", 3, 3, 2, 3, "surplus"),
        ("unannounced", 1, 0, None, None, "unannounced"),
    ]


def test_packet_log_check(result_of):
    rows = [
        *(row for key in "abcd" for row in make_data_rows(1, key, "", "")),
        make_manifest_row(1, "b", 2),
    ]
    audit_rows = [
        make_received_audit_row(MARCH, "a", 1),
        make_sent_audit_row(JANUARY, "c", 9),
        make_sent_audit_row(MARCH, "c", 2),
        make_sent_audit_row(MARCH, "d", 3),
    ]
    actual = result_of(
        envelopes.packet_log_check, envelopes=rows, control_log=audit_rows
    )
    assert [row[2:] for row in actual] == [
        ("a", 2, None, 1, "loaded_before"),
        ("b", 2, None, None, "new"),
        ("c", 2, 2, None, "waiting"),
        ("d", 2, 3, None, "mismatch"),
    ]


def test_readiness_check(result_of):
    rows = [
        *make_data_rows(1, "mon", "", ""),
        make_manifest_row(1, "mon", 1),
        make_manifest_row(1, "mon", 2),
    ]
    rows += [
        *make_data_rows(2, "tue", ""),
        make_manifest_row(2, "tue", 1),
        *make_data_rows(3, "tue", ""),
    ]
    rows += [
        *make_data_rows(4, "wed", "", ""),
        make_manifest_row(4, "wed", 1),
        make_manifest_row(5, "wed", 1),
    ]
    rows += make_data_rows(6, "thu", "", stream="no loader")
    assert result_of(envelopes.readiness_check, envelopes=rows) == [
        ("tb_tmp3", "mon", 1, 1, 0, "ready"),
        ("tb_tmp3", "tue", 2, 1, 0, "waiting"),
        ("tb_tmp3", "wed", 2, 0, 1, "failed"),
    ]


def test_packet_repeat_report(result_of):
    payloads = [
        payload(1, "a"),
        payload(1, "a"),
        payload("1", "a"),
        payload(1, "b"),
        "broken",
    ]
    rows = make_data_rows(1, "shrinks", *payloads) + make_data_rows(
        1, "stays", payload(1, "a"), payload(2, "a")
    )
    assert result_of(envelopes.packet_repeat_report, envelopes=rows) == [
        (1, "tb_tmp3", "shrinks", 5, 4, 3, 2)
    ]


def test_payload_field_quality(result_of):
    payloads = [
        "",
        "[]",
        '{"ID":1,"value":null}',
        payload(1.5, [1]),
        payload("7", ""),
        payload(0, 0),
    ]
    assert result_of(
        envelopes.payload_field_quality, envelopes=make_data_rows(1, "k", *payloads)
    ) == [
        ("tb_tmp3", "id", 6, 2, 1, 1, 2),
        ("tb_tmp3", "value", 6, 2, 1, 0, 3),
    ]


def test_replace_impact_report(result_of):
    rows = make_data_rows(
        5, "back", payload(1, "a"), payload("1", "a")
    ) + make_data_rows(5, "new", "", payload(1, ""))
    target_rows = [(MARCH, 1, "", "back", wf_id) for wf_id in (5, 6, 6)] + [
        (MARCH, 1, "", "x", 1)
    ]
    assert result_of(
        targets.replace_impact_report, envelopes=rows, target_keyed=target_rows
    ) == [
        ("tb_tmp3", "back", 1, 3, 2, 5, 6, True),
        ("tb_tmp3", "new", 2, 0, 0, 5, None, False),
    ]


def test_upsert_change_report(result_of):
    payloads = [
        payload(1, "a"),
        *(payload(record_id, "b") for record_id in (1, 2, 3, 4)),
    ]
    target_rows = [
        (MARCH, 2, "x", "k", 6),
        (MARCH, 3, "b", "k", 4),
        (APRIL, 3, "x", "k", 3),
    ]
    target_rows += [(MARCH, 4, "B", "k", 5), (MARCH, 9, "x", "k", 1)]
    rows = make_data_rows(5, "k", *payloads, stream="tb_tmp1")
    assert result_of(
        targets.upsert_change_report, envelopes=rows, target_latest=target_rows
    ) == [
        (1, "insert", None, None, 5, "b"),
        (2, "stale", 6, "x", 5, "b"),
        (3, "same", 4, "b", 5, "b"),
        (4, "update", 5, "B", 5, "b"),
    ]


def test_latest_as_of(result_of):
    cutoff = datetime(2024, 3, 31, 23, 59, 59)
    target_rows = [
        (JANUARY, 1, "a", "k", 2),
        (MARCH, 1, "b", "k", 1),
        (APRIL, 1, "a", "k", 3),
    ]
    target_rows += [
        (cutoff, 2, "a", "k", 1),
        (APRIL, 2, "b", "k", 2),
        (datetime(2024, 4, 1), 3, "", "", 1),
    ]
    assert result_of(targets.latest_as_of, target_latest=target_rows) == [
        (JANUARY, 1, "a", "k", 2, False),
        (cutoff, 2, "a", "k", 1, True),
    ]


def test_load_summary(result_of):
    target_rows = [
        (JANUARY, 1, "", "k", 4),
        (APRIL, 1, "", "k", 2),
        *[(MARCH, 2, "", "k", 3)] * 2,
    ]
    assert result_of(
        targets.load_summary, target_latest=target_rows, target_keyed=target_rows
    ) == [
        ("target_daily", "all", 0, 0, 0, EPOCH, EPOCH),
        ("target_daily", "now", 0, 0, 0, EPOCH, EPOCH),
        ("target_keyed", "all", 4, 2, 4, JANUARY, APRIL),
        ("target_keyed", "now", 1, 2, 2, APRIL, APRIL),
        ("target_latest", "all", 2, 3, 4, JANUARY, MARCH),
        ("target_latest", "now", 1, 3, 3, MARCH, MARCH),
    ]


def test_log_summary(result_of):
    audit_rows = [
        make_sent_audit_row(JANUARY, "a", 1),
        make_sent_audit_row(APRIL, "a", 2),
        make_sent_audit_row(MARCH, "b", 1),
        make_received_audit_row(MARCH, "b", 1),
    ]
    assert result_of(targets.log_summary, control_log=audit_rows) == [
        ("all", 3, 1, 1, MARCH, APRIL),
        ("now", 1, 1, 1, APRIL, APRIL),
    ]


def test_log_sent_vs_loaded(result_of):
    audit_rows = [
        *(make_sent_audit_row(MARCH, key, 2) for key in "abcd"),
        make_sent_audit_row(JANUARY, "a", 9),
    ]
    audit_rows += [
        make_received_audit_row(MARCH, key, cnt)
        for key, cnt in zip("aabce", (1, 2, 1, 3, 1))
    ]
    assert [
        row[2:] for row in result_of(targets.log_sent_vs_loaded, control_log=audit_rows)
    ] == [
        ("a", 2, 2, "ok"),
        ("b", 2, 1, "short"),
        ("c", 2, 3, "surplus"),
        ("d", 2, None, "not_loaded"),
        ("e", None, 1, "unannounced"),
    ]


def test_log_vs_target_check(result_of):
    audit_rows = [
        *(make_received_audit_row(MARCH, key, 2) for key in "abcd"),
        make_received_audit_row(JANUARY, "a", 9),
    ]
    audit_rows += [make_sent_audit_row(MARCH, "e", 1)]
    target_rows = [(APRIL, 1, "", key, 1) for key in "aabccce"]
    actual = result_of(
        targets.log_vs_target_check, control_log=audit_rows, target_keyed=target_rows
    )
    assert [row[2:] for row in actual] == [
        ("a", 2, 2, "ok"),
        ("b", 2, 1, "short"),
        ("c", 2, 3, "surplus"),
        ("d", 2, 0, "gone"),
        ("e", None, 1, "unaudited"),
    ]


def test_check_constraints(result_of):
    def make_pet_row(pet_id, name):
        return pet_id, name, "Newt", date(2020, 1, 1), ""

    feed = [
        make_pet_row(None, None),
        make_pet_row(1, None),
        make_pet_row(1, "a"),
        make_pet_row(2, "a"),
        make_pet_row(2, "a"),
    ]
    feed += [make_pet_row(3, ""), make_pet_row(3, None)]
    actual = result_of(
        checks.check_constraints, pet_feed=feed, pets=[make_pet_row(1, "other")]
    )
    assert [(*row[:2], row[-1]) for row in actual] == [
        (None, None, "null_key"),
        (1, None, "null_column"),
        (1, "a", "key_exists"),
        *[(2, "a", "duplicate_key")] * 2,
        (3, None, "null_column"),
        (3, "", "ok"),
    ]


def test_check_interval_history(result_of):
    days = [1] * 2 + [8] * 3 + [15] * 4 + [23]
    target_rows = [(datetime(2024, 1, day), 1, "", "", 1) for day in days]
    actual = result_of(checks.check_interval_history, target_keyed=target_rows)
    assert [(row[1].day, *row[2:]) for row in actual] == [
        (1, 2, 0, None, False),
        (8, 3, 2, 1.5, False),
        (15, 4, 3, 4 / 3, True),
        (22, 0, 4, None, False),
        (23, 1, 0, None, False),
    ]


def test_check_partition_rules(result_of):
    noon, day = datetime(2024, 1, 2, 12), "2024-01-02"
    target_rows = [(MARCH, noon - timedelta(seconds=1), 10_000, day, 1)]
    target_rows += [(MARCH, noon, 7, day, 1)] * 18
    target_rows += [
        (MARCH, noon + timedelta(days=1), 20_001, day, 1),
        (MARCH, EPOCH, 1, "timeless", 1),
    ]
    assert result_of(checks.check_partition_rules, target_daily=target_rows) == [
        (day, "enough_rows", 20, 20, True),
        (day, "morning_total", 1, 10_000, True),
        (day, "no_outlier", 19, 10_000, True),
        ("timeless", "enough_rows", 0, 0, False),
        ("timeless", "morning_total", 0, None, False),
        ("timeless", "no_outlier", 0, None, False),
    ]


def test_manifest_counts_bytes_and_adds_self_entry(spark, exchange):
    rows = make_data_rows(1, "k", "é", "é", "abc") + make_data_rows(1, "l", "")
    write_manifest(exchange.source, envelope_rows(spark, rows), RUN_TIME)
    entries_df = parse_manifest_entries(
        exchange.source.read(), ["cnt", "sum_len", "min_len", "max_len"]
    )
    assert collect_sorted_rows(entries_df.drop("sent_key")) == [
        (1, CONTROL_STREAM, str(RUN_TIME), 3, 7, 0, 3),
        (1, "tb_tmp3", "k", 3, 7, 2, 3),
        (1, "tb_tmp3", "l", 1, 0, 0, 0),
    ]


def test_next_run_loads_pending_and_late_arriving_rows(result_of):
    packets = {
        ("tb_tmp3", "k"): [payload(1, "late"), payload(2, "")],
        ("tb_tmp1", "k"): ["{}"],
    }
    late_row, *on_time_rows = make_delivery_rows(1, packets)
    next_delivery = make_delivery_rows(2, {("tb_tmp3", "l"): [payload(3, "")]})
    arrivals = [
        (*row, NIGHTLY_RUN_TIMES[0] - timedelta(seconds=1)) for row in on_time_rows
    ]
    arrivals += [(*row, NIGHTLY_RUN_TIMES[0]) for row in [late_row, *next_delivery]]
    target_rows = [(MARCH, 9, "", "k", 0), (MARCH, 9, "", "other", 0)]
    query = imports.exchange_import_next_run
    assert result_of(query, envelope_arrivals=arrivals, target_keyed=target_rows) == [
        (NIGHTLY_RUN_TIMES[0], "tb_tmp1", "loaded", 1, 1, 0, 1, 0),
        (NIGHTLY_RUN_TIMES[0], "tb_tmp2", "absent", 0, 0, 0, 0, 0),
        (NIGHTLY_RUN_TIMES[0], "tb_tmp3", "input_failed", 2, 0, 0, 0, 1),
        (NIGHTLY_RUN_TIMES[1], "tb_tmp1", "absent", 1, 0, 0, 0, 0),
        (NIGHTLY_RUN_TIMES[1], "tb_tmp2", "absent", 0, 0, 0, 0, 0),
        (NIGHTLY_RUN_TIMES[1], "tb_tmp3", "loaded", 4, 3, 2, 2, 0),
    ]


def test_round_trip_deduplicates_and_otherwise_preserves_rows(result_of):
    keyed_rows = [(MARCH, 1, 'a "b"\n\\é', "a", 1), *[(MARCH, 2, "", "b", 1)] * 2]
    daily_rows = [*[(MARCH, APRIL, -1, "", 1)] * 2, (MARCH, APRIL, 1, "b", 1)]
    tables = {
        "target_keyed": keyed_rows,
        "target_daily": daily_rows,
        "control_log": [make_received_audit_row(MARCH, "", 1)],
    }
    assert result_of(imports.exchange_round_trip, **tables) == [
        ("tb_tmp2", "", 2, "loaded", 2, 1, 0, 0, True),
        ("tb_tmp2", "b", 4, "loaded", 1, 1, 0, 0, True),
        ("tb_tmp3", "a", 3, "output_failed", 1, 1, 0, 0, True),
        ("tb_tmp3", "b", 4, "output_failed", 2, 1, 0, 0, True),
    ]


def test_each_run_records_executed_steps(result_of):
    rows = make_delivery_rows(
        1, {("tb_tmp1", "k"): ["{}"], ("tb_tmp3", "k"): ["{}"], ("x", "k"): ["", ""]}
    )
    held_rows = make_delivery_rows(2, {("tb_tmp1", "k"): ["lost"]})[1:]
    prior_audit_row = (
        *make_sent_audit_row(MARCH, "k", 5)[:-2],
        "2024-03-09 00:00:00",
        1,
    )
    tables = {
        "envelopes": rows,
        "envelopes_held": held_rows,
        "control_log": [prior_audit_row],
    }
    assert result_of(imports.exchange_run_record, **tables) == [
        (RUN_TIME, "input", "tb_tmp1", 1, "k", 1, 1, "ok"),
        (RUN_TIME, "input", "tb_tmp3", 1, "k", 1, 1, "ok"),
        (RUN_TIME, "input", "tb_tmp3", 1, "k", 1, 5, "failed"),
        (RUN_TIME, "manifest", None, 1, SENT_AT, 4, 4, "ok"),
        (RUN_TIME, "output", "tb_tmp1", 1, None, 1, 1, "ok"),
        (RUN_TIME, "profile", "tb_tmp1", None, None, 1, None, "load"),
        (RUN_TIME, "profile", "tb_tmp3", None, None, 1, None, "load"),
        (RUN_TIME, "profile", "x", None, None, 2, None, "no_loader"),
        (RUN_TIME + timedelta(days=1), "manifest", None, 2, SENT_AT, 1, 2, "failed"),
    ]
