"""Parsing, validation and schema inference for the lines of downloaded CSV files.

The input is a DataFrame of ``(file_name, line_no, line)``, with the header at ``line_no`` 1. Lines
are parsed independently, so a file of any size can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.functions.csv_text import unquote_field, split_fields
from waybill.functions.text import parse_date, parse_decimal, parse_integer, parse_time
from waybill.operators.payloads import select_with_pushdown_barrier

LINE_COLUMNS = ["file_name", "line_no", "line"]

# Maps each column type to its parser and the rejection reason used when parsing fails.
_TYPE_PARSERS = {
    "string": (lambda text: text, None),
    "bigint": (lambda text: parse_integer(text, allow_plus=True), "bad_number"),
    "double": (parse_decimal, "bad_number"),
    "date": (parse_date, "bad_date"),
    "timestamp_ntz": (parse_time, "bad_time"),
}


def _split_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 1).withColumn(
        "_fields", split_fields(F.col("line"))
    )


def _get_field_text(index: int) -> Column:
    return unquote_field(F.get("_fields", index))


def parse_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each line after the header into typed ``values`` and a rejection ``reason``, if any.

    ``columns`` maps header names to SQL types, in file order. Empty fields become null. The reason
    is ``blank``, ``header``, ``field_count``, or the reason for the first unparseable field.
    """
    if unknown := set(columns.values()) - set(_TYPE_PARSERS):
        raise DefinitionError(
            f"unknown column types {sorted(unknown)}; use {', '.join(_TYPE_PARSERS)}"
        )
    line, values = F.col("line"), F.col("values")
    reason = (
        F.when(line == "", "blank")
        .when(line == ",".join(columns), "header")
        .when(F.size("_fields") != len(columns), "field_count")
    )
    typed_cols = []
    for index, (name, sql_type) in enumerate(columns.items()):
        parse, reject_reason = _TYPE_PARSERS[sql_type]
        text = F.col(f"_text_{index}")
        typed_cols.append(parse(text).alias(name))
        if reject_reason:
            reason = reason.when(
                text.isNotNull() & values[name].isNull(), reject_reason
            )
    parsed = (
        _split_data_lines(lines)
        .withColumns(
            {f"_text_{index}": _get_field_text(index) for index in range(len(columns))}
        )
        .withColumn("values", F.struct(*typed_cols))
    )
    return select_with_pushdown_barrier(
        parsed, *LINE_COLUMNS, "values", reason.alias("reason")
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as ``file_name``, ``line_no`` and their typed columns."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "values.*"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def infer_types(
    lines: DataFrame, header: Sequence[str], by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count values by detected type for each file and column, and infer a type that fits them all.

    Uses every line with as many fields as ``header``, without sampling.
    """
    map_args = [
        arg
        for index, name in enumerate(header)
        for arg in (F.lit(name), _get_field_text(index))
    ]
    field_map = F.when(F.size("_fields") == len(header), F.create_map(*map_args))
    values = _split_data_lines(lines).select(
        *by, F.explode(field_map).alias("column_name", "text")
    )
    text = F.col("text")
    value_type = (
        F.when(text.isNull(), "empty")
        .when(parse_integer(text, allow_plus=True).isNotNull(), "integer")
        .when(parse_decimal(text).isNotNull(), "decimal")
        .when(parse_date(text).isNotNull(), "date")
        .otherwise("text")
    )
    types = ["empty", "integer", "decimal", "date", "text"]
    counts = (
        values.withColumn("kind", value_type)
        .groupBy(*by, "column_name")
        .agg(
            *[F.count_if(F.col("kind") == name).alias(f"{name}_cnt") for name in types]
        )
    )
    _, has_integer, has_decimal, has_date, has_text = (
        F.col(f"{name}_cnt") > 0 for name in types
    )
    inferred_type = (
        F.when(has_text | (has_date & (has_integer | has_decimal)), "string")
        .when(has_date, "date")
        .when(has_decimal, "double")
        .when(has_integer, "bigint")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def infer_columns(lines: DataFrame, header: Sequence[str]) -> dict[str, str]:
    """Infer a ``columns`` mapping for ``parse_lines`` that accepts every value in every file."""
    rows = infer_types(lines, header, by=()).take(len(header))
    return dict.fromkeys(header, "string") | {
        row.column_name: row.inferred_type for row in rows
    }
