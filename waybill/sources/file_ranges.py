"""Per-file min/max statistics for a table column, used for data skipping.

Spark opens every file to read Parquet's own statistics, and ignores them for TIMESTAMP_NTZ columns.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.folders import escape_glob
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Table, Warehouse


class FileRangeIndex:
    """A min/max index for a table with no adopted or staged data (see ``Table.is_settled``).

    Data files are immutable, so the index can be stale but never incorrect. It has one row per
    data file, and Spark already lists those files for every read.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, table: Table, column: str
    ) -> None:
        sql_type = table.schema[column].dataType.simpleString()
        self._ranges = Table(
            warehouse, name, f"file string, least {sql_type}, greatest {sql_type}"
        )
        self._table, self._column = table, column

    def refresh(self) -> None:
        """Compute statistics for new files and remove the entries of deleted files."""
        files = self._files()
        index_df = self._ranges.read()
        indexed_files = {row.file for row in index_df.select("file").collect()}
        unindexed_df = self._read(
            [path for name, path in files.items() if name not in indexed_files]
        )
        new_stats_df = unindexed_df.groupBy(
            F.substring_index(F.input_file_name(), "/", -2)
        ).agg(F.min(self._column), F.max(self._column))
        current_files_df = create_local_dataframe(
            self._table.spark, [(name,) for name in files], "file string"
        )
        self._ranges.rewrite(
            index_df.join(current_files_df, "file", "left_semi").union(new_stats_df)
        )

    def between(self, low: Column, high: Column) -> DataFrame:
        """Read rows with values in ``[low, high]``, skipping files that cannot match."""
        out_of_range_df = self._ranges.read().filter(
            (F.col("greatest") < low) | (F.col("least") > high)
        )
        skipped_files = {row.file for row in out_of_range_df.select("file").collect()}
        df = self._read(
            [path for name, path in self._files().items() if name not in skipped_files]
        )
        return df.filter(F.col(self._column).between(low, high))

    def _files(self) -> dict[str, str]:
        """Return the table's file URIs, keyed by parent directory and file name."""
        return {
            "/".join(uri.split("/")[-2:]): uri
            for uri in self._table.read().inputFiles()
        }

    def _read(self, files: list[str]) -> DataFrame:
        paths = [escape_glob(unquote(uri)) for uri in files]
        return self._table.spark.read.schema(self._table.schema).parquet(*paths)
