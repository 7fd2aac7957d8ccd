"""Checks and branching based on a probe: a query whose first row is evaluated."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from waybill.errors import CheckFailed, DefinitionError
from waybill.functions.aggregates import coalesce_false
from waybill.quality.bounds import meets_condition

R = TypeVar("R")


@dataclass(frozen=True)
class ValueCheck:
    """Every value in the probe's first row must equal ``expected``.

    Numeric values may differ by the relative ``tolerance``.
    """

    probe: DataFrame
    expected: float | str
    tolerance: float | None = None


@dataclass(frozen=True)
class ThresholdCheck:
    """The probe's first value must lie between two bounds, each a number or another probe."""

    probe: DataFrame
    least: DataFrame | float
    most: DataFrame | float


def _select_first_rows(probes: Sequence[DataFrame]) -> tuple[DataFrame, list[Column]]:
    """Return a single-row DataFrame and one struct column per probe with its first row, or null.

    Probes run as scalar subqueries so Spark can merge aggregates over the same rows into one pass.
    """
    if not probes:
        raise DefinitionError("declare at least one check")
    subqueries = {}
    for probe_index, probe in enumerate(probes):
        first_row_df = probe.limit(1).toDF(
            *[f"value_{index}" for index in range(len(probe.columns))]
        )
        subqueries[f"probe_{probe_index}"] = first_row_df.select(F.struct("*")).scalar()
    return probes[0].sparkSession.range(0, 1, 1, 1).withColumns(subqueries), list(
        map(F.col, subqueries)
    )


def _get_probe_values(row: Column, probe: DataFrame) -> list[Column]:
    return [row[f"value_{index}"] for index in range(len(probe.columns))]


def _is_truthy(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, BooleanType):
        return coalesce_false(value)
    if isinstance(field.dataType, NumericType):
        return coalesce_false(value != 0)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce_false(F.octet_length(value) > 0)
    if isinstance(field.dataType, (ArrayType, MapType)):
        return coalesce_false(F.size(value) > 0)
    return value.isNotNull()


def check_truthy(probes: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each probe returns a first row with no null, false, zero or empty values.

    The ``reason`` is ``no_row``, ``falsy`` or ``ok``.
    """
    probes_df, first_rows = _select_first_rows(list(probes.values()))
    results = []
    for (name, probe), row in zip(probes.items(), first_rows):
        all_truthy = reduce(
            and_, map(_is_truthy, _get_probe_values(row, probe), probe.schema)
        )
        reason = (
            F.when(row.isNull(), "no_row").when(all_truthy, "ok").otherwise("falsy")
        )
        results.append(
            _result_struct(probe=F.lit(name), reason=reason, is_ok=all_truthy)
        )
    return probes_df.select(F.inline(F.array(*results)))


def check_values(checks: Mapping[str, ValueCheck]) -> DataFrame:
    """Run value checks, reporting each probe's first value as ``actual_number`` or ``actual_text``.

    A null value or an empty result fails the check.
    """
    probes_df, first_rows = _select_first_rows(
        [check.probe for check in checks.values()]
    )
    results = []
    for (name, check), row in zip(checks.items(), first_rows):
        is_text, null_lit = isinstance(check.expected, str), F.lit(None)
        values = [
            value.cast("string") if is_text else value
            for value in _get_probe_values(row, check.probe)
        ]
        predicates = [
            meets_condition(value, "equal_to", check.expected, check.tolerance)
            for value in values
        ]
        results.append(
            _result_struct(
                check_name=F.lit(name),
                actual_number=(null_lit if is_text else values[0]).cast("double"),
                actual_text=(values[0] if is_text else null_lit).cast("string"),
                is_ok=coalesce_false(reduce(and_, predicates)),
            )
        )
    return probes_df.select(F.inline(F.array(*results)))


def check_thresholds(checks: Mapping[str, ThresholdCheck]) -> DataFrame:
    """Compare each check's ``result`` to its inclusive bounds. A missing result or bound fails."""
    operands = [
        operand
        for check in checks.values()
        for operand in (check.probe, check.least, check.most)
    ]
    probes_df, first_rows = _select_first_rows(
        [operand for operand in operands if isinstance(operand, DataFrame)]
    )
    first_values = (row["value_0"] for row in first_rows)
    operand_cols = [
        next(first_values) if isinstance(operand, DataFrame) else F.lit(operand)
        for operand in operands
    ]
    results = [
        _result_struct(
            check_name=F.lit(name),
            result=value.cast("double"),
            min_bound=min_bound.cast("double"),
            max_bound=max_bound.cast("double"),
            is_ok=coalesce_false(value.between(min_bound, max_bound)),
        )
        for name, (value, min_bound, max_bound) in zip(checks, batched(operand_cols, 3))
    ]
    return probes_df.select(F.inline(F.array(*results)))


def _result_struct(**columns: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in columns.items()])


def branch_on_probe(
    probe: DataFrame, if_true: Callable[[], R], if_false: Callable[[], R]
) -> R:
    """Call ``if_true`` if the probe's first value is truthy; otherwise call ``if_false``."""
    return if_true() if is_ready(probe) else if_false()


def is_ready(
    probe: DataFrame,
    succeeded: Callable[[Row], object] = lambda row: row[0],
    failed: Callable[[Row], object] = lambda row: False,
) -> bool:
    """Evaluate the probe's first row once, for a polling scheduler. No row means not ready.

    ``failed`` is checked first and raises ``CheckFailed`` on a match, so the caller fails fast.
    """
    row = probe.first()
    if row is not None and failed(row):
        raise CheckFailed(f"the awaited data has failed: {row.asDict()}")
    return row is not None and bool(succeeded(row))
