"""Test helpers for building envelopes and comparing results."""

from __future__ import annotations

import csv
import json
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb

from waybill.model import CONTROL_STREAM, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from waybill.plans.exchange import Exchange
from waybill.queries.dataset import generate_database_name
from waybill.session import run_concurrently
from waybill.sources.literals import create_local_dataframe

SENT_AT = "2024-05-20 10:00:00"


def payload(record_id, value):
    return json.dumps(
        {"id": record_id, "value": value}, separators=(",", ":"), ensure_ascii=False
    )


def make_control_row(wf_id, stream, key, row_count, lengths=(0,), sent=SENT_AT):
    entry = {"type": "OUT", "wf_name": stream, "wf_key": key, "cnt": row_count}
    entry |= {"sum_len": sum(lengths), "min_len": min(lengths), "max_len": max(lengths)}
    return (
        wf_id,
        CONTROL_STREAM,
        sent,
        json.dumps(entry | {"time": "0"}, separators=(",", ":")),
    )


def make_delivery_rows(wf_id, packets, sent=SENT_AT):
    """Return data, manifest and summary rows, in that order, for payloads keyed by (stream, key)."""
    data_rows, manifest = [], []
    for (stream, key), payloads in packets.items():
        data_rows += [(wf_id, stream, key, text) for text in payloads]
        lengths = [len(text.encode()) for text in payloads]
        manifest.append(
            make_control_row(wf_id, stream, key, len(payloads), lengths, sent)
        )
    lengths = [len(row[3].encode()) for row in data_rows]
    summary_row = make_control_row(
        wf_id, CONTROL_STREAM, sent, len(packets) + 1, lengths, sent
    )
    return [*data_rows, *manifest, summary_row]


def create_envelopes_df(spark, rows):
    return create_local_dataframe(spark, rows, ENVELOPE_SCHEMA)


def write_mixed_line_endings(output_dir):
    """Write empty, LF and CRLF envelope CSV files and return all rows written."""
    rows = [
        (1, "a", "", ""),
        (2, "a", "k", "plain"),
        (3, "", "k", '"one\r\ntwo\nthree\r'),
    ]
    output_dir.mkdir()
    (output_dir / "empty.csv").touch()
    for name, line_ending in {"unix [1].csv": "\n", "windows 100%.csv": "\r\n"}.items():
        with open(output_dir / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [ENVELOPE_COLUMNS, *rows]
            )
    return rows * 2


def reopen_exchange(exchange):
    """Reopen the exchange in a new database to simulate a restart without a metastore."""
    return Exchange(
        exchange.spark, generate_database_name(), exchange.warehouse.location
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Count the rows scanned before filtering. The query must have no joins or shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_duckdb(data_dir, sql):
    """Run SQL on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _to_multiset(rows):
    """Count rows, rounding floats to ten digits because floating-point sums depend on row order."""
    return Counter(
        tuple(f"{round(v, 9) + 0.0:.9e}" if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(spark, data_dirs, query, sql):
    """Assert that the query and the DuckDB SQL return the same columns and rows for each dataset."""

    def compare(data_dir):
        result_df = query(spark.newSession(), data_dir)
        expected_columns, expected = run_duckdb(data_dir, sql)
        assert result_df.columns == expected_columns
        actual = _to_multiset(result_df.collect())
        expected = _to_multiset(expected)
        assert (actual - expected, expected - actual) == ({}, {}), data_dir

    run_concurrently(spark, [partial(compare, data_dir) for data_dir in data_dirs])
