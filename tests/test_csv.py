"""Tests for CSV I/O and line parsing. The data is synthetic, and malformed lines are intentional."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, collect_sorted_values
from waybill import DefinitionError
from waybill.operators.csv_lines import get_valid_rows, infer_columns, parse_lines
from waybill.plans import tabular
from waybill.queries.dataset import RUN_TIME, SCHEMAS
from waybill.session import scoped_settings
from waybill.sources.csv_files import (
    read_csv,
    read_csv_partition,
    write_csv,
    write_partitioned_csv,
)
from waybill.sources.literals import create_local_dataframe
from waybill.sources.text_files import read_lines

COLUMNS = {"Name": "string", "Day": "date", "Amount": "double"}


def generate_random_texts(count, alphabet):
    rng = random.Random(2)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)]


def create_lines_df(spark, files):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["measure_lines"])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        "null",
        "\\N",
        "x" * 300_000,
        *generate_random_texts(3_000, '",\\ \t\r\n#é\0﻿a'),
    ]
    df = create_local_dataframe(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_single_file_output_has_one_header_and_reads_as_strings(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path), single_file=True)
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["id\n0\n1\n"]
    assert collect_sorted_values(read_csv(spark, str(tmp_path)), "id") == ["0", "1"]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1,2,3\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_each_partition_can_be_read_independently(spark, tmp_path):
    partition_values = ["F", "f", None, "", "a/b", "*"]
    df = create_local_dataframe(
        spark, enumerate(partition_values), "id int, kind string"
    )
    write_partitioned_csv(df, str(tmp_path), "kind")
    for partition_value, expected in [
        *[(v, [(n,)]) for n, v in enumerate(partition_values)],
        ("absent", []),
    ]:
        partition_df = read_csv_partition(
            spark, str(tmp_path), df.schema, "kind", partition_value
        )
        assert collect_sorted_rows(partition_df) == expected


def test_parse_lines_round_trips_csv_writer_output(spark):
    texts = generate_random_texts(3_000, '",\\ aé')
    records = list(zip(texts[0::3], texts[1::3], texts[2::3]))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("x", "y", "z"), *records])
    lines_df = create_lines_df(spark, {"file": buffer.getvalue().splitlines()})
    valid_df = get_valid_rows(parse_lines(lines_df, dict.fromkeys("xyz", "string")))
    expected = [tuple(field or None for field in record) for record in records]
    assert [row[2:] for row in collect_sorted_rows(valid_df)] == expected


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(600)],
        "short.csv": ["é"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [(Path(path).name, *rest) for path, *rest in actual] == collect_sorted_rows(
        create_lines_df(spark, files)
    )


def test_infers_column_types_from_all_files(spark):
    files = {
        "one": ["a,b,c,d,e", "1,1,2024-01-01,1,"],
        "two": ["a,b,c,d,e", "+2,.5,,x,"],
    }
    inferred = infer_columns(create_lines_df(spark, files), list("abcde"))
    assert list(inferred.values()) == ["bigint", "double", "date", "string", "string"]


def test_rejects_unknown_column_type(spark):
    with pytest.raises(DefinitionError):
        parse_lines(create_lines_df(spark, {}), {"a": "money"})


def test_load_aggregates_overwrites_table_and_exports_csv(spark, warehouse):
    def load(*lines):
        lines_df = create_lines_df(spark, {"file": ["Name,Day,Amount", *lines]})
        aggregations = {"Amount": "sum"}
        return tabular.load_aggregates(
            lines_df, COLUMNS, ["Name"], aggregations, warehouse, "sums", RUN_TIME
        )

    load("earlier,,1", "bad")
    result = load("a,2024-01-01,1.5", "a,,2", "b,,", ",,4", "a,tomorrow,8", "")
    assert collect_sorted_rows(result.table.read()) == [
        ("a", 3.5, RUN_TIME),
        ("b", 0.0, RUN_TIME),
    ]
    assert (result.rejected_cnt, collect_sorted_values(result.rejected, "reason")) == (
        2,
        ["bad_date", "blank"],
    )
    exported_df = read_csv(spark, warehouse.path("exports", "sums"))
    assert collect_sorted_rows(exported_df, "name", "amount") == [
        ("a", "3.5"),
        ("b", "0.0"),
    ]


def test_copy_with_row_numbers_partitions_by_file_and_overwrites_output(
    spark, tmp_path
):
    header = "Name,Day,Amount"
    tabular.copy_with_row_numbers(
        create_lines_df(spark, {"old": [header, "x,,"]}), COLUMNS, str(tmp_path)
    )
    files = {"one": [header, "bad", '" a,",2024-01-01,1', "b,,"], "two": [header, ",,"]}
    copied_df = tabular.copy_with_row_numbers(
        create_lines_df(spark, files), COLUMNS, str(tmp_path)
    )
    assert collect_sorted_rows(copied_df) == [
        (0, None, None, None, "two"),
        (0, " a,", date(2024, 1, 1), 1.0, "one"),
        (1, "b", None, None, "one"),
    ]
    assert {path.name for path in tmp_path.glob("by_*")} == {
        f"by_file_name={n}" for n in files
    }
