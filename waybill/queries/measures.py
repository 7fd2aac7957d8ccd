"""Jobs for downloaded CSV files with two label columns, a date and a numeric measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.csv_lines import infer_types
from waybill.plans import tabular
from waybill.queries.dataset import RUN_TIME, create_warehouse, read_table
from waybill.sources.folders import new_scratch_path

COLUMNS = {"A": "string", "B": "string", "C": "date", "D": "double"}


def _read_measure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_lines")


def csv_group_sum_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measure by both labels and the date, and write it to a table with a load timestamp.

    Runs the full tabular ETL job: counts and quarantines invalid lines, overwrites the table, and
    also exports the sums as CSV.
    """
    result = tabular.load_aggregates(
        _read_measure_lines(spark, data_dir),
        COLUMNS,
        group=["A", "B", "C"],
        aggregates={"D": "sum"},
        warehouse=create_warehouse(spark),
        name="measure_sums",
        run_time=RUN_TIME,
    )
    return result.table.read()


def csv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all files into a table with a row number and a load timestamp.

    Rows are numbered by file name and line number, so the numbering is deterministic.
    """
    lines_df = _read_measure_lines(spark, data_dir)
    warehouse = create_warehouse(spark)
    return tabular.load_rows(
        lines_df, COLUMNS, warehouse, "measures", RUN_TIME
    ).table.read()


def csv_copy_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each file to a scratch directory with row numbers added and return the copied rows."""
    copied_df = tabular.copy_with_row_numbers(
        _read_measure_lines(spark, data_dir), COLUMNS, new_scratch_path(spark)
    )
    return copied_df.select(
        "file_name",
        "row_no",
        *[copied_df[name].alias(name.lower()) for name in COLUMNS],
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their rejection reason.

    The file name and line number show the data producer what to correct.
    """
    return tabular.write_rejected_lines(
        _read_measure_lines(spark, data_dir), COLUMNS, new_scratch_path(spark)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and return them with value counts per type.

    A single nonconforming value makes a column fall back to string; the counts show when this happens.
    """
    return infer_types(_read_measure_lines(spark, data_dir), list(COLUMNS))
