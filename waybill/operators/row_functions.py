"""Derived columns computed by user-defined functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError


@dataclass(frozen=True)
class RowFunction:
    """A row-level function with its input columns and SQL return type.

    ``takes`` selects the argument type, from fastest to slowest: ``"columns"`` for Spark columns,
    which keeps execution in the JVM; ``"arrays"`` for batches of Arrow arrays; or ``"values"``
    for the Python values of a single row.
    """

    function: Callable
    inputs: Sequence[Column | str]
    result_type: str
    takes: str = "columns"

    def __post_init__(self) -> None:
        if self.takes not in ("columns", "arrays", "values"):
            raise DefinitionError(
                f"a function takes columns, arrays or values, not {self.takes!r}"
            )

    def column(self) -> Column:
        inputs = [
            F.col(item) if isinstance(item, str) else item for item in self.inputs
        ]
        if self.takes == "arrays":
            return F.arrow_udf(self.function, self.result_type)(*inputs)
        if self.takes == "values":
            return F.udf(self.function, self.result_type, useArrow=True)(*inputs)
        return self.function(*inputs).cast(self.result_type)


def apply_functions(df: DataFrame, functions: Mapping[str, RowFunction]) -> DataFrame:
    """Add one column per function, using its mapping key as the column name."""
    return df.withColumns(
        {name: function.column() for name, function in functions.items()}
    )
