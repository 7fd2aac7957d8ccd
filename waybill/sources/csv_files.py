"""CSV readers and writers that round-trip values losslessly.

Spark's default options trim surrounding whitespace, treat backslashes as escapes, end a record at
any line break and read empty strings as null. Here quotes are doubled per RFC 4180, null is an
empty field and the empty string is ``""``.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.operators.reshape import union_by_name
from waybill.session import run_concurrently
from waybill.sources.folders import exists, escape_glob, open_decompressed
from waybill.sources.layouts import partition_and_sort, partition_by_value, folder_of
from waybill.sources.literals import create_local_dataframe

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_ROWS_PER_FILE = 1_000_000
HEADER_CHUNK_BYTES = 4_096

_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Unquoted empty fields stay null with any value here; the default would make "" null as well.
    "nullValue": "\x00null\x00",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV directory with ``rows``. Use ``single_file`` for small reports only."""
    if single_file:
        rows.coalesce(1).write.options(**_DIALECT).csv(path, mode="overwrite")
    else:
        _create_csv_writer(rows).csv(path)


def write_partitioned_csv(
    rows: DataFrame,
    path: str,
    partition_col: str,
    few: bool = False,
    order: Sequence[str] = (),
) -> None:
    """Like ``write_csv``, but partition by ``partition_col`` and sort each file by ``order``.

    Set ``few`` to skip the shuffle when each task holds only a few partition values.
    """
    layout = partition_by_value(partition_col, few)
    _create_csv_writer(partition_and_sort(rows, [layout], order)).partitionBy(
        layout.column
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files or directories recursively. Without a schema, every column is a string.

    Fails if a header or record doesn't match the schema. ``options`` are passed to Spark's reader.
    """
    reader = spark.read.options(
        **{**READ_OPTIONS, "recursiveFileLookup": "true", **options}
    )
    return reader.csv(path, schema=schema)


def read_csv_files(
    spark: SparkSession, files: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read external files with ``read_csv``, detecting each file's line separator from its header.

    Spark's own detection would also rewrite the line breaks inside quoted values.
    """
    detection_jobs = {
        file: partial(_detect_line_separator, spark, file) for file in files
    }
    paths_by_line_sep = defaultdict(list)
    for file, line_sep in zip(
        detection_jobs, run_concurrently(spark, list(detection_jobs.values()))
    ):
        if line_sep:
            paths_by_line_sep[line_sep].append(escape_glob(file))
    dfs = [
        read_csv(spark, paths, schema, **{"lineSep": line_sep, **options})
        for line_sep, paths in paths_by_line_sep.items()
    ]
    return union_by_name(dfs or [create_local_dataframe(spark, [], schema)])


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file that Spark would read at or below ``path`` to its size, without opening it."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return dict(files_df.select("path", "length").collect())


def read_csv_partition(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_col: str,
    value: str | None,
) -> DataFrame:
    """Read only the ``write_partitioned_csv`` partition for ``value``, dropping ``partition_col``."""
    partition_path = (
        f"{path}/{partition_by_value(partition_col).column}={folder_of(value)}"
    )
    if not exists(spark, partition_path):
        return create_local_dataframe(spark, [], schema).drop(partition_col)
    return read_csv(spark, partition_path, schema).drop(partition_col)


def _detect_line_separator(spark: SparkSession, file: str) -> str | None:
    """Return the separator that ends the file's first line, or None if the file is empty.

    Reads the file directly because a Spark scan would read every line.
    """
    with open_decompressed(spark, file) as read:
        chunk = read(HEADER_CHUNK_BYTES).removeprefix(BOM_UTF8)
        if not chunk:
            return None
        while b"\n" not in chunk and (next_chunk := read(HEADER_CHUNK_BYTES)):
            chunk = chunk[-1:] + next_chunk
    return "\r\n" if chunk.partition(b"\n")[0].endswith(b"\r") else "\n"


def _create_csv_writer(rows: DataFrame):
    return rows.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
