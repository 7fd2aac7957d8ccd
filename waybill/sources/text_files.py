"""Read text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.operators.ordering import with_group_totals
from waybill.sources.folders import pin

_SPLIT_KEY = ["file_name", "offset"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` as ``file_name``, 1-based ``line_no`` and ``line``.

    Spark reads large files in splits. Lines are numbered within each split, and only the counts are
    shuffled. The lines are checkpointed first, since a second read might produce different splits.
    """
    lines_df = pin(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    line_offsets_df = with_group_totals(
        splits_df, ["file_name"], ["offset"], F.col("size")
    )
    return join_lookup(lines_df, line_offsets_df, _SPLIT_KEY, "inner").selectExpr(
        "file_name", "before + place - first + 1 AS line_no", "line"
    )
