from dataclasses import replace
from datetime import timedelta

import pytest

from tests import sample_tables
from tests.sample_tables import EDGE_CASE_TABLES
from tests.support import (
    SENT_AT,
    make_control_row,
    make_delivery_rows,
    create_envelopes_df,
    payload,
    reopen_exchange,
    collect_sorted_rows,
    collect_sorted_values,
)
from waybill import CheckFailed, DefinitionError, ImportRun, Status, run_import
from waybill.model import CONTROL_STREAM
from waybill.operators.audit import read_audits
from waybill.plans.gates import judge_batch
from waybill.queries.dataset import (
    DAILY_STREAM,
    KEYED_STREAM,
    LATEST_STREAM,
    RUN_TIME,
    STREAMS,
    create_seeded_exchange,
)
from waybill.sources.folders import JsonStateStore, list_names
from waybill.sources.tables import Table

APPEND_STREAM = replace(
    KEYED_STREAM, name="tb_tmp4", target="target_appended", mode="append"
)
NEXT_DAY = RUN_TIME + timedelta(days=1)


def run(exchange, rows, streams=STREAMS, run_time=RUN_TIME):
    exchange.source.land(create_envelopes_df(exchange.spark, rows), str(run_time))
    job = ImportRun(exchange, streams, run_time)
    return job, job.run()


def test_each_stream_gets_independent_status(exchange):
    packets = {
        ("tb_tmp1", "k"): [payload(1, "first"), payload(1, "second")],
        ("tb_tmp3", "k"): [payload(1, "lost"), payload(2, "came")],
        ("tb_tmp4", "k"): [payload(-1, "é")],
        ("no loader", "k"): ["{}"],
    }
    rows = [row for row in make_delivery_rows(7, packets) if "lost" not in row[3]]
    job, statuses = run(exchange, rows, [*STREAMS, APPEND_STREAM])

    assert list(statuses.values()) == [
        "output_failed",
        "absent",
        "input_failed",
        "loaded",
    ]
    assert [target.read().count() for target in job.targets.values()] == [1, 0, 0, 1]
    assert set(collect_sorted_values(exchange.source.read(), "wf_name")) == {
        "tb_tmp1",
        "tb_tmp3",
        "no loader",
    }
    assert collect_sorted_rows(job.input_check().filter("NOT is_ok")) == [
        (7, "tb_tmp3", "k", 1, 2, False)
    ]
    assert collect_sorted_rows(job.output_check().filter("NOT is_ok")) == [
        ("tb_tmp1", 7, 1, 1, 2, False, True)
    ]
    audits_df = read_audits(exchange.log.read())
    control_audit, stream_audit = collect_sorted_rows(
        audits_df, "wf_name", "wf_key", "cnt", "sum_len"
    )
    assert control_audit[:3] == (CONTROL_STREAM, SENT_AT, 5)
    assert stream_audit == ("tb_tmp4", "k", 1, len(f"{RUN_TIME}-1ék7".encode()))


def test_checks_and_source_release_can_be_disabled(exchange):
    rows = [
        *make_delivery_rows(1, {("tb_tmp3", "k"): [payload(1, "a")]}),
        (1, "tb_tmp3", "k", "surplus"),
    ]
    lenient_spec = replace(
        KEYED_STREAM, check_input=False, check_output=False, release_source=False
    )
    assert run(exchange, rows, [lenient_spec])[1] == {"tb_tmp3": Status.LOADED}
    assert exchange.source.read("tb_tmp3").count() == 2


@pytest.mark.parametrize(
    "damage",
    [
        lambda rows: [],
        lambda rows: rows[:-1],
        lambda rows: rows[1:],
        lambda rows: rows + rows[-1:],
    ],
    ids=["nothing came", "no self-row", "stream lost", "self-row doubled"],
)
def test_failed_manifest_check_writes_only_run_record(exchange, damage):
    rows = damage(make_delivery_rows(1, {("tb_tmp3", "k"): [payload(1, "a")]}))
    assert set(run(exchange, rows)[1].values()) == {Status.MANIFEST_FAILED}
    summary_df = run_import(exchange, STREAMS, RUN_TIME)
    assert (
        collect_sorted_rows(summary_df, "status", "row_cnt")
        == [("manifest_failed", 0)] * 6
    )
    assert set(list_names(exchange.spark, exchange.warehouse.path("tables"))) <= {
        "envelopes"
    }
    assert collect_sorted_rows(exchange.source.read()) == sorted(rows)


def test_run_can_be_retried_with_late_rows_after_manifest_failure(spark, exchange):
    late_row, *early_rows = make_delivery_rows(1, {("tb_tmp3", "k"): [payload(1, "a")]})
    job, _ = run(exchange, early_rows, [KEYED_STREAM])
    assert collect_sorted_values(job.record.rows("manifest_check"), "is_ok") == [False]
    exchange.source.land(create_envelopes_df(spark, [late_row]), "late")
    assert ImportRun(exchange, [KEYED_STREAM], RUN_TIME).run() == {
        "tb_tmp3": Status.LOADED
    }


def test_rows_that_failed_output_check_are_not_appended_again(exchange):
    duplicate_rows = make_delivery_rows(
        1, {("tb_tmp4", "mon"): [payload(1, "twice")] * 2}
    )
    assert run(exchange, duplicate_rows, [APPEND_STREAM])[1] == {
        "tb_tmp4": Status.OUTPUT_FAILED
    }
    for wf_id in (2, 3):
        rows = make_delivery_rows(wf_id, {("tb_tmp4", "tue"): [payload(wf_id, "once")]})
        _, statuses = run(
            reopen_exchange(exchange),
            rows,
            [APPEND_STREAM],
            RUN_TIME + timedelta(days=wf_id),
        )
        assert statuses == {"tb_tmp4": Status.LOADED}
    exchange = reopen_exchange(exchange)
    assert collect_sorted_values(exchange.target(APPEND_STREAM).read(), "id") == [
        1,
        2,
        3,
    ]
    audits_df = read_audits(exchange.log.read()).filter("wf_name = 'tb_tmp4'")
    assert collect_sorted_rows(audits_df, "wf_id", "cnt") == [(1, 1), (2, 1), (3, 1)]
    assert exchange.source.read().isEmpty()


def test_missing_control_row_stops_run_before_loading_targets(exchange):
    data_row, _, self_row = make_delivery_rows(1, {("tb_tmp3", "k"): [payload(1, "a")]})
    job, statuses = run(exchange, [data_row, self_row])
    assert set(statuses.values()) == {Status.CONTROL_FAILED}
    assert job.control_check() == (1, 1, False)
    assert collect_sorted_values(exchange.log.read(), "type") == ["GP_OUT"]
    assert exchange.source.read().count() == 2
    assert exchange.target(KEYED_STREAM).read().isEmpty()


def test_incomplete_packet_is_loaded_after_late_row_arrives(exchange):
    late_row, *early_rows = make_delivery_rows(
        1, {("tb_tmp3", "mon"): [payload(1, "late"), payload(2, "early")]}
    )
    assert run(exchange, early_rows, [KEYED_STREAM])[1] == {
        "tb_tmp3": Status.INPUT_FAILED
    }

    rows = [
        late_row,
        *make_delivery_rows(2, {("tb_tmp3", "tue"): [payload(3, "next")]}),
    ]
    assert run(exchange, rows, [KEYED_STREAM], NEXT_DAY)[1] == {
        "tb_tmp3": Status.LOADED
    }
    assert collect_sorted_values(exchange.target(KEYED_STREAM).read(), "value") == [
        "early",
        "late",
        "next",
    ]
    assert exchange.source.read().isEmpty()


def test_upsert_status_depends_only_on_latest_delivery(exchange):
    rows = []
    for wf_id in (1, 2, 3, 4):
        rows += make_delivery_rows(
            wf_id, {("tb_tmp1", "k"): [payload(n * wf_id, "v") for n in range(9)]}
        )
    job, statuses = run(exchange, rows, [LATEST_STREAM])
    assert statuses == {"tb_tmp1": Status.LOADED}
    assert collect_sorted_rows(job.output_check(), "wf_id", "row_cnt") == [
        (1, 3),
        (2, 3),
        (3, 6),
        (4, 9),
    ]


def snapshot_exchange(exchange, streams):
    """Collect the log, audit, source and target rows, excluding audit durations."""
    log_df = exchange.log.read()
    tables = [log_df.drop("wf_data"), read_audits(log_df), exchange.source.read()]
    return [
        collect_sorted_rows(df)
        for df in [*tables, *[exchange.target(s).read() for s in streams]]
    ]


def test_run_resumed_after_crash_at_each_write_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    # Exclude the logged count that conflicts with delivery 3 so that every stream is written.
    log_rows = [
        row
        for row in EDGE_CASE_TABLES["control_log"]
        if (row[1], row[-1]) != ("GP_OUT", 3)
    ]
    data_dir = sample_tables.write(
        tmp_path, EDGE_CASE_TABLES | {"control_log": log_rows}
    )
    streams = [LATEST_STREAM, DAILY_STREAM, KEYED_STREAM, APPEND_STREAM]
    baseline_exchange, exchange = (
        create_seeded_exchange(spark, data_dir, STREAMS, log=True) for _ in "12"
    )
    expected = ImportRun(baseline_exchange, streams, RUN_TIME).run()
    assert list(expected.values()) == ["loaded", "loaded", "loaded", "output_failed"]

    original_put = JsonStateStore.put
    crash_points = set()

    def fail_once_before_each_put(store, name, value):
        if (crash_point := (store._folder, name, value is None)) not in crash_points:
            crash_points.add(crash_point)
            raise InterruptedError(name)
        original_put(store, name, value)

    monkeypatch.setattr(JsonStateStore, "put", fail_once_before_each_put)
    statuses = None
    while statuses is None:
        try:
            statuses = ImportRun(
                exchange := reopen_exchange(exchange), streams, RUN_TIME
            ).run()
        except InterruptedError:
            assert len(crash_points) < 100

    assert len(crash_points) > 20
    assert statuses == ImportRun(exchange, streams, RUN_TIME).run() == expected
    assert snapshot_exchange(reopen_exchange(exchange), streams) == snapshot_exchange(
        baseline_exchange, streams
    )


def test_retried_append_is_idempotent(spark, exchange, monkeypatch):
    rows = make_delivery_rows(1, {("tb_tmp4", "k"): [payload(1, "a")]})
    exchange.source.land(create_envelopes_df(spark, rows), "drop")
    original_append = Table.append
    failed_tables = set()

    def append_then_fail_once(table, df):
        original_append(table, df)
        if table.name not in failed_tables:
            failed_tables.add(table.name)
            raise InterruptedError

    monkeypatch.setattr(Table, "append", append_then_fail_once)
    job = ImportRun(exchange, [APPEND_STREAM], RUN_TIME)
    for _ in ("target", "log"):
        with pytest.raises(InterruptedError):
            job.load_streams()
    assert job.load_streams() == {"tb_tmp4": Status.LOADED}
    assert (
        exchange.target(APPEND_STREAM).read().count()
        == exchange.log.read().count()
        == 1
    )
    with pytest.raises(DefinitionError):
        ImportRun(exchange, STREAMS, RUN_TIME)


def test_enforced_gate_saves_check_results_and_raises_on_failure(spark, tmp_path):
    rows = [
        *make_delivery_rows(1, {("a", "k"): ["{}"], ("b", "k"): ["{}"]}),
        make_control_row(1, "b", "k", 2),
    ]
    batch_df = create_envelopes_df(spark, rows)
    report_path = str(tmp_path)
    assert collect_sorted_values(
        judge_batch(batch_df, ["a"], report_path, enforce=True), "may_load"
    ) == [True, True]
    with pytest.raises(CheckFailed, match='"gate":"b"'):
        judge_batch(batch_df, ["a", "b"], report_path, enforce=True)
    failed_df = spark.read.parquet(report_path).filter("NOT is_ok")
    assert collect_sorted_rows(failed_df, "wf_name", "wf_cnt", "chk_cnt") == [
        ("b", 1, 2)
    ]
