"""Apply vectorized functions to a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waybill.functions.text import quote_identifier
from waybill.shipping import ship_library

SLICE_SIZE = 2**20


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain special characters."""
    return F.col(quote_identifier(name))


def to_valid_utf8(name: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.select(column(name)).schema[0].dataType.simpleString()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of up to ``size`` string bytes or list elements, plus at most one extra row."""
    end_offsets = np.arange(1, len(values) + 1)
    if not pa.types.is_primitive(values.type):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets += np.cumsum(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = (
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + size
                )
            )
            + 1
        )
        yield slice(start, min(stop, len(values)))
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], dict[str, object]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, which ``func`` returns by name for each slice of ``input_col``.

    Only ``input_col`` is sent to Python, and only once, regardless of downstream transformations.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                result = func(batch[batch_slice])
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Use a generator because Spark would duplicate a plain expression in each downstream filter.
    new_cols = F.inline(F.array(F.arrow_udf(process_batches, result_type)(input_col)))
    return df.select(*columns_except(df, result_type.names), new_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]],
    schema: str,
) -> DataFrame:
    """Map each partition's record batches through ``func``, which yields output columns by name."""
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_batches, result_type)
