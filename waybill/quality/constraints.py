"""Not-null, primary key and type constraints, which Parquet tables don't enforce natively."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from waybill.errors import DefinitionError
from waybill.operators.joins import join_lookup

OK = "ok"

# Declared type -> (SQL storage type, accepted input types, valid range).
_COLUMN_TYPES = {
    "uint32": ("bigint", IntegralType, (0, 2**32 - 1)),
    "int32": ("int", IntegralType, (-(2**31), 2**31 - 1)),
    "int64": ("bigint", IntegralType, None),
    "double": ("double", NumericType, None),
    "text": ("string", StringType, None),
    "boolean": ("boolean", BooleanType, None),
    "date": ("date", DateType, None),
    "time": ("timestamp_ntz", TimestampNTZType, None),
}


def _has_no_nulls(df: DataFrame) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in df.columns])


def _with_verdict(
    incoming_df: DataFrame, key: str, conflicts_df: DataFrame
) -> DataFrame:
    verdict = (
        F.when(F.col(key).isNull(), "null_key")
        .when(~_has_no_nulls(incoming_df), "null_column")
        .otherwise(F.coalesce("verdict", F.lit(OK)))
    )
    return join_lookup(incoming_df, conflicts_df, [key], "left").withColumn(
        "verdict", verdict
    )


def validate_inserts(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Validate each incoming row against primary key and not-null constraints.

    Adds a ``verdict`` column with the first match among ``null_key``, ``null_column``,
    ``key_exists``, ``duplicate_key`` (within the incoming rows) and ``ok``.
    """
    incoming_keys = incoming_df.filter(_has_no_nulls(incoming_df)).select(
        key, F.lit(False).alias("_stored")
    )
    key_counts = (
        incoming_keys.unionByName(existing_df.select(key, F.lit(True).alias("_stored")))
        .groupBy(key)
        .agg(
            F.count_if(~F.col("_stored")).alias("_offers"),
            F.bool_or("_stored").alias("_stored"),
        )
    )
    incoming_count = F.col("_offers")
    conflict = F.when((incoming_count > 0) & F.col("_stored"), "key_exists").when(
        incoming_count > 1, "duplicate_key"
    )
    return _with_verdict(
        incoming_df, key, key_counts.select(key, conflict.alias("verdict")).dropna()
    )


def validate_reload(incoming_df: DataFrame, key: str) -> DataFrame:
    """Like ``validate_inserts``, but for replacing existing rows. Exact duplicates are allowed.

    Rows without nulls that share a key but differ all get the verdict ``conflicting_key``.
    """
    version_counts = (
        incoming_df.filter(_has_no_nulls(incoming_df))
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    conflicts_df = version_counts.filter(F.col("_rows") > 1).select(key)
    return _with_verdict(
        incoming_df, key, conflicts_df.withColumn("verdict", F.lit("conflicting_key"))
    )


def to_storage_schema(columns: Mapping[str, str]) -> str:
    """Convert declared column types such as ``uint32`` or ``text`` to a Spark DDL schema."""
    if unknown := set(columns.values()) - set(_COLUMN_TYPES):
        raise DefinitionError(
            f"unknown types {sorted(unknown)}; use {', '.join(_COLUMN_TYPES)}"
        )
    return ", ".join(
        f"`{name}` {_COLUMN_TYPES[declared_type][0]}"
        for name, declared_type in columns.items()
    )


def validate_types(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a ``verdict`` to each row: ``ok``, ``null_<column>`` or ``out_of_range_<column>``.

    Columns are matched by name. Mismatched names or incompatible types raise ``DefinitionError``.
    """
    to_storage_schema(columns)
    if sorted(df.columns) != sorted(columns):
        raise DefinitionError(
            f"the table has the columns {list(columns)}, not {df.columns}"
        )
    violations = []
    for name, declared_type in columns.items():
        _, accepted_type, bounds = _COLUMN_TYPES[declared_type]
        if not isinstance(actual_type := df.schema[name].dataType, accepted_type):
            raise DefinitionError(
                f"{name} is {declared_type} and can't take {actual_type.simpleString()}"
            )
        violations.append(F.when(F.col(name).isNull(), f"null_{name}"))
        if bounds:
            violations.append(
                F.when(~F.col(name).between(*bounds), f"out_of_range_{name}")
            )
    return df.withColumn("verdict", F.coalesce(*violations, F.lit(OK)))
