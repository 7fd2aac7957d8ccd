"""Jobs that load downloaded CSV files into working copies and tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import timestamp_ntz_literal
from waybill.model import validate_identifier
from waybill.operators.csv_lines import get_valid_rows, parse_lines, get_rejected_lines
from waybill.operators.ordering import with_row_number
from waybill.operators.reshape import aggregate
from waybill.session import run_concurrently
from waybill.sources.csv_files import read_csv, write_csv, write_partitioned_csv
from waybill.sources.folders import pin, save, temporary_pins
from waybill.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TabularLoadResult:
    """The table a job loaded and the lines it rejected."""

    table: Table
    rejected: DataFrame
    rejected_cnt: int


def write_rejected_lines(
    lines: DataFrame, columns: Mapping[str, str], path: str
) -> DataFrame:
    """Write invalid lines and their rejection reasons to Parquet, and return them."""
    return save(get_rejected_lines(parse_lines(lines, columns)), path)


def copy_with_row_numbers(
    lines: DataFrame, columns: Mapping[str, str], path: str
) -> DataFrame:
    """Write valid lines as CSV partitioned by source file, with a zero-based ``row_no`` per file.

    Overwrites existing output at ``path`` and returns a DataFrame that reads the new files.
    """
    with temporary_pins(lines.sparkSession):
        valid_df = pin(get_valid_rows(parse_lines(lines, columns)))
        numbered_df = with_row_number(
            valid_df, "file_name", "line_no", "row_no", restart=True
        )
        output_df = numbered_df.select("row_no", *columns, "file_name")
        partitioned_df = output_df.repartitionByRange("file_name", "row_no")
        write_partitioned_csv(
            partitioned_df, path, "file_name", few=True, order=["row_no"]
        )
    return read_csv(lines.sparkSession, path, output_df.schema)


def load_rows(
    lines: DataFrame,
    columns: Mapping[str, str],
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
) -> TabularLoadResult:
    """Replace table ``name`` with the valid lines, adding a sequential ``row_no`` across files."""

    def add_row_numbers(df: DataFrame) -> DataFrame:
        return with_row_number(df, "file_name", "line_no", "row_no").select(
            "row_no", *columns
        )

    return _replace(add_row_numbers, lines, columns, warehouse, name, run_time)


def load_aggregates(
    lines: DataFrame,
    columns: Mapping[str, str],
    group: Sequence[str],
    aggregates: Mapping[str, str],
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
) -> TabularLoadResult:
    """Replace table ``name`` with aggregates of the valid lines, and export them as CSV."""
    transform = partial(aggregate, group=group, aggregates=aggregates)
    result = _replace(transform, lines, columns, warehouse, name, run_time)
    write_csv(result.table.read().drop("insert_time"), warehouse.path("exports", name))
    return result


def _replace(
    transform: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    columns: Mapping[str, str],
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
) -> TabularLoadResult:
    """Parse once, replace the table with the transformed valid rows, and save rejected lines."""
    rejected_path = warehouse.path("rejected", validate_identifier(name, "table"))
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    with temporary_pins(warehouse.spark):
        parsed_df = pin(parse_lines(lines, columns).withColumn("line", rejected_line))
        df = transform(get_valid_rows(parsed_df)).withColumn(
            "insert_time", timestamp_ntz_literal(run_time)
        )
        # Metastores store column names in lowercase.
        load = partial(
            Table.replace, warehouse, name, df.toDF(*map(str.lower, df.columns))
        )
        table, rejected_df = run_concurrently(
            warehouse.spark,
            [load, partial(save, get_rejected_lines(parsed_df), rejected_path)],
        )
    result = TabularLoadResult(table, rejected_df, rejected_df.count())
    logger.info("%s replaced; %d bad lines set aside", table.name, result.rejected_cnt)
    return result
