"""Small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from waybill.errors import DefinitionError


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings by column name, validated against ``schema``.

    Converting through Arrow produces a local relation: Spark knows its size and needs no Python
    worker to read it.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        ]
        if unknown_columns := {name for record in records for name in record} - set(
            schema.names
        ):
            raise ValueError(f"there are no columns {sorted(unknown_columns)}")
        int_columns = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        if any(
            isinstance(record.get(name), float)
            for record in records
            for name in int_columns
        ):
            raise ValueError("a fraction would be cut to an integer")
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    except (ValueError, TypeError, OverflowError) as error:
        raise DefinitionError(
            f"the rows don't fit {schema.simpleString()}: {error}"
        ) from error
    return spark.createDataFrame(arrow_table, schema)
