"""Union, aggregation and pivot transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from waybill.errors import DefinitionError
from waybill.functions.aggregates import coalesce_zero
from waybill.functions.text import quote_identifier
from waybill.sources.folders import pin
from waybill.sources.literals import create_local_dataframe

AGGREGATES = {
    "sum": lambda column: coalesce_zero(F.sum(column)),
    "count": F.count,
    "distinct": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate(
    rows: DataFrame, group: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group and aggregate using a mapping such as ``{"salary": "sum"}``.

    As in spreadsheets, rows with a null grouping key are dropped and a sum of nulls is 0. Each
    aggregate keeps the name of its input column.
    """
    if not aggregates or not set(aggregates.values()) <= set(AGGREGATES):
        raise DefinitionError(
            f"map columns to {', '.join(AGGREGATES)}, not {dict(aggregates)}"
        )
    if overlap := set(group) & set(aggregates):
        raise DefinitionError(f"{sorted(overlap)} can't be both grouped and aggregated")
    keys = [quote_identifier(column) for column in group]
    agg_exprs = [
        AGGREGATES[func](quote_identifier(name)).alias(name)
        for name, func in aggregates.items()
    ]
    return rows.dropna(subset=keys).groupBy(*keys).agg(*agg_exprs)


def pivot_counts(
    rows: DataFrame, index: str, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Count rows by ``index``, pivoting on the listed values of ``column``. Missing counts are 0.

    ``aliases`` maps each pivot value to its output column name. Takes one scan and one shuffle.
    """
    count_exprs = [
        F.count_if(F.col(column) == value).alias(name)
        for value, name in aliases.items()
    ]
    return rows.groupBy(index).agg(*count_exprs)


def pivot_all_counts(rows: DataFrame, index: str, column: str) -> DataFrame:
    """Pivot row counts on every distinct non-null value of ``column``, in ascending order.

    Spark column names are case-insensitive, so colliding names get the suffix ``_2``, ``_3`` and
    so on. The values become the output schema; there is no other limit on their cardinality.
    """
    counts_df = pin(rows.groupBy(index, column).agg(F.count("*").alias("_rows")))
    values_df = counts_df.select(column).dropna().distinct()
    values = [row[0] for row in values_df.orderBy(column).collect()]
    schema = StructType([StructField("_place", IntegerType()), *values_df.schema])
    indexed_df = counts_df.join(
        create_local_dataframe(rows.sparkSession, enumerate(values), schema),
        column,
        "left",
    )

    def left_pad_with_zeros(entry: Column, entry_index: Column) -> Column:
        prev_position = F.coalesce(
            F.get("_cells", entry_index - 1)["_place"], F.lit(-1)
        )
        return F.array_append(
            F.array_repeat(F.lit(0), entry["_place"] - prev_position - 1),
            entry["_rows"],
        )

    # Each collected list is bounded by the number of output columns.
    entries = F.collect_list(
        F.when(F.col("_place").isNotNull(), F.struct("_place", "_rows"))
    )
    sparse_df = indexed_df.groupBy(index).agg(F.sort_array(entries).alias("_cells"))
    dense_df = sparse_df.select(
        index, F.flatten(F.transform("_cells", left_pad_with_zeros)).alias("_all")
    )
    count_exprs = [
        f"coalesce(get(_all, {position}), 0)" for position in range(len(values))
    ]
    wide_df = dense_df.selectExpr(quote_identifier(index), *count_exprs)
    return wide_df.toDF(*_disambiguate_names([index, *map(str, values)]))


def unpivot_counts(
    wide_df: DataFrame,
    index: str,
    column: str,
    aliases: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Unpivot the result of ``pivot_counts`` to long format, including zero counts."""
    structs = [
        F.struct(
            F.lit(value).alias(column), F.col(quote_identifier(name)).alias(count_col)
        )
        for value, name in aliases.items()
    ]
    return wide_df.select(index, F.inline(F.array(*structs)))


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().casefold() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.upper().casefold()] = candidate
    return list(unique_names.values())
