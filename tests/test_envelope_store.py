import csv
import gzip
import re
from unittest.mock import Mock, create_autospec

import pytest

from tests.support import (
    create_envelopes_df,
    get_executed_plan,
    reopen_exchange,
    collect_sorted_rows,
    collect_sorted_values,
    write_mixed_line_endings,
)
from waybill import DefinitionError
from waybill.model import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from waybill.sources.csv_files import HEADER_CHUNK_BYTES, read_csv_files, write_csv
from waybill.sources.folders import JsonStateStore, save

STREAMS = ["a", "A", "a ", ""]


def create_envelope_batch(spark, wf_id):
    return create_envelopes_df(
        spark, [(wf_id, stream, "", ' "x",\n') for stream in STREAMS]
    )


def test_land_files_preserves_rows_and_is_idempotent_per_drop(
    spark, exchange, tmp_path
):
    write_csv(create_envelope_batch(spark, 1), str(tmp_path))
    for drop_name in ("first", "first", "second"):
        exchange.land_files(str(tmp_path), drop_name)
    assert collect_sorted_rows(exchange.source.read()) == sorted(
        collect_sorted_rows(create_envelope_batch(spark, 1)) * 2
    )


def test_reading_one_stream_prunes_partitions(spark, exchange):
    exchange.source.land(create_envelope_batch(spark, 1), "drop")
    stream_df = exchange.source.read("a")
    assert collect_sorted_values(stream_df, "wf_name") == ["a"]
    assert "by_wf_name=a/" in "".join(
        stream_df.inputFiles()
    ) and "Filter (" not in get_executed_plan(stream_df)


def test_external_csv_preserves_line_breaks_and_empty_strings(exchange, tmp_path):
    rows = [(1, "a", "", ""), (2, "", "k", 'one\r\ntwo\nthree\r"')]
    with open(tmp_path / "drop.csv", "w", newline="") as file:
        csv.writer(file).writerows([ENVELOPE_COLUMNS, *rows])
    exchange.land_files(str(tmp_path), "drop")
    assert collect_sorted_rows(exchange.source.read()) == rows


def test_land_rejects_batch_with_null_wf_id(spark, exchange):
    with pytest.raises(Exception, match="has no wf_id"):
        exchange.source.land(
            create_envelope_batch(spark, 1).union(create_envelope_batch(spark, None)),
            "drop",
        )
    assert exchange.source.read().isEmpty()


def test_released_rows_do_not_reappear_after_restart(spark, exchange, tmp_path):
    external_df = save(create_envelope_batch(spark, 1), str(tmp_path))
    exchange.source.attach(str(tmp_path), "attached")
    exchange.source.land(create_envelope_batch(spark, 2), "landed")
    watermark = exchange.source.last_drop()
    exchange.source.land(create_envelope_batch(spark, 3), "later")

    exchange.source.release(["a"], watermark)
    for source in (exchange.source, reopen_exchange(exchange).source):
        assert collect_sorted_values(source.read("a"), "wf_id") == [3]
        assert collect_sorted_values(source.read("A"), "wf_id") == [1, 2, 3]

    exchange.source.release(STREAMS, watermark)
    assert set(collect_sorted_values(exchange.source.read(), "wf_id")) == {3}
    assert set(
        collect_sorted_values(
            spark.table(reopen_exchange(exchange).source.table.name), "wf_id"
        )
    ) == {3}
    assert external_df.count() == len(STREAMS)


def test_line_ending_is_detected_per_file(exchange, tmp_path):
    rows = write_mixed_line_endings(tmp_path / "drop")
    exchange.land_files(str(tmp_path / "drop"), "drop")
    assert collect_sorted_rows(exchange.source.read()) == sorted(rows)


def test_line_ending_detection_triggers_no_spark_jobs(spark, tmp_path):
    rows = write_mixed_line_endings(tmp_path / "drop")
    files = [str(file) for file in (tmp_path / "drop").iterdir()]
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    result_df = read_csv_files(spark, files, ENVELOPE_SCHEMA)
    assert scheduler.numTotalJobs() == jobs_before
    assert collect_sorted_rows(result_df.fillna("")) == sorted(rows)


def test_edge_case_files_preserve_duplicates_and_empty_strings(exchange, tmp_path):
    header = ",".join(ENVELOPE_COLUMNS).encode()
    # Synthetic edge cases: gzip compression, a UTF-8 BOM, no trailing newline and no data rows.
    contents = {
        "packed.csv.gz": gzip.compress(header + b'\r\n1,a,k,"x"\r\n1,a,k,"x"\r\n'),
        "marked.csv": b"\xef\xbb\xbf" + header + b"\r\n2,,,\r\n",
        "no last line end.csv": header + b"\n3,a,k,x",
        "packed nothing.csv.gz": gzip.compress(b""),
        "mark only.csv": b"\xef\xbb\xbf",
        "header only.csv": header,
        "blank line.csv": b"\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    exchange.land_files(str(tmp_path), "drop")
    expected = [
        (1, "a", "k", "x"),
        (1, "a", "k", "x"),
        (2, "", "", ""),
        (3, "a", "k", "x"),
    ]
    assert collect_sorted_rows(exchange.source.read()) == expected


@pytest.mark.parametrize("length", [HEADER_CHUNK_BYTES - 1, HEADER_CHUNK_BYTES])
def test_line_ending_is_detected_at_header_chunk_boundary(spark, tmp_path, length):
    column_name = "n" * length
    file = tmp_path / "wide.csv"
    file.write_bytes(f"{column_name}\r\nvalue\r\n".encode())
    assert collect_sorted_rows(
        read_csv_files(spark, [str(file)], f"{column_name} string")
    ) == [("value",)]


def test_land_files_ingests_new_files_and_rejects_modified_files(exchange, tmp_path):
    def write_and_land(name, line):
        (tmp_path / name).write_text(f"{','.join(ENVELOPE_COLUMNS)}\n{line}\n")
        exchange.land_files(str(tmp_path), "folder")

    write_and_land("one.csv", "1,a,k,x")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        write_and_land("two.csv", "broken on purpose")
    write_and_land("two.csv", "2,a,k,x")
    with pytest.raises(DefinitionError, match="one.csv"):
        write_and_land("one.csv", "1,a,k,longer")
    assert collect_sorted_values(exchange.source.read(), "wf_id") == [1, 2]


def test_uncommitted_rows_are_not_visible(spark, exchange, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exchange.source, "_complete", Mock(side_effect=InterruptedError))
        exchange.source.land(create_envelope_batch(spark, 1), "cut short")
    exchange.source.land(create_envelope_batch(spark, 2).limit(1), "next")
    assert collect_sorted_values(exchange.source.read(), "wf_id") == [2]


def test_read_overhead_does_not_grow_with_drop_count(spark, exchange, monkeypatch):
    def measure_read_overhead(num_drops):
        for drop_id in range(num_drops):
            exchange.source.land(
                create_envelope_batch(spark, drop_id).limit(2).coalesce(1), str(drop_id)
            )
        exchange.source.release(["a"], num_drops)
        with monkeypatch.context() as patch:
            patch.setattr(
                JsonStateStore,
                "get",
                mock_get := create_autospec(
                    JsonStateStore.get, side_effect=JsonStateStore.get
                ),
            )
            pending_df = exchange.source.read()
        assert pending_df.count() == num_drops
        plan = pending_df._jdf.queryExecution().analyzed().toString()
        return mock_get.call_count, len(re.sub("[0-9]", "", plan))

    assert measure_read_overhead(2) == measure_read_overhead(20)
