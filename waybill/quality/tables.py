"""Column- and row-level table checks. Checks declared together run in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from waybill.errors import DefinitionError
from waybill.functions.aggregates import coalesce_false, coalesce_zero
from waybill.operators.reshape import union_by_name
from waybill.quality.bounds import CONDITIONS, meets_condition

# Each measure takes the column's values (null outside the row filter) and the filter itself.
MEASURES = {
    "null_check": lambda values, row_filter: F.count_if(row_filter) - F.count(values),
    "distinct_check": lambda values, row_filter: F.count_distinct(values),
    "unique_check": lambda values, row_filter: F.count(values)
    - F.count_distinct(values),
    "min": lambda values, row_filter: F.min(values),
    "max": lambda values, row_filter: F.max(values),
}


def _to_column(condition: Column | str | None) -> Column:
    if condition is None:
        return F.lit(True)
    return F.expr(condition) if isinstance(condition, str) else condition


def _validate_conditions(conditions: Mapping[str, float]) -> None:
    if not conditions or not set(conditions) <= set(CONDITIONS):
        raise DefinitionError(f"conditions must be among {', '.join(CONDITIONS)}")


@dataclass(frozen=True)
class ColumnCheck:
    """Conditions such as ``{"at_least": 1}`` on a column metric from ``MEASURES``.

    ``where`` restricts the check to matching rows.
    """

    column: str
    measure: str
    conditions: Mapping[str, float]
    tolerance: float | None = None
    where: Column | str | None = None

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise DefinitionError(
                f"unknown check {self.measure!r}; use {', '.join(MEASURES)}"
            )
        _validate_conditions(self.conditions)


@dataclass(frozen=True)
class RowRule:
    """A condition that must be true for every row, optionally filtered by ``where``."""

    condition: Column | str
    where: Column | str | None = None


@dataclass(frozen=True)
class AggregateRule:
    """A condition such as ``count(*) >= 1000`` over all rows, optionally filtered by ``where``."""

    condition: Column | str
    where: Column | str | None = None


@dataclass(frozen=True)
class PartitionRule:
    """Conditions such as ``{"at_least": 20}`` on an aggregate of the rows matching ``where``.

    ``aggregate`` must be an aggregate function that ignores nulls, such as ``F.sum``.
    """

    aggregate: Callable[[Column], Column]
    value: Column | str
    conditions: Mapping[str, float]
    where: Column | str | None = None

    def __post_init__(self) -> None:
        _validate_conditions(self.conditions)


def _aggregate_to_rows(
    df: DataFrame, results: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    if not results:
        raise DefinitionError("declare at least one check")
    aggregated_df = df.groupBy(*group_cols).agg(F.array(*results).alias("results"))
    return aggregated_df.select(*group_cols, F.inline("results"))


def check_columns(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return ``column_name``, ``check_name``, ``result`` and ``is_ok`` for each check.

    A null result is treated as 0.
    """
    results = []
    for check in checks:
        is_numeric = isinstance(df.select(check.column).schema[0].dataType, NumericType)
        if check.measure in ("min", "max") and not is_numeric:
            raise DefinitionError(
                f"{check.column} isn't a number; check it with an AggregateRule"
            )
        row_filter = _to_column(check.where)
        result = coalesce_zero(
            MEASURES[check.measure](F.when(row_filter, F.col(check.column)), row_filter)
        )
        predicates = [
            meets_condition(result, *condition, check.tolerance)
            for condition in check.conditions.items()
        ]
        results.append(
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.lit(check.measure).alias("check_name"),
                result.alias("result"),
                coalesce_false(reduce(and_, predicates)).alias("is_ok"),
            )
        )
    return _aggregate_to_rows(df, results)


def check_rules(
    df: DataFrame, rules: Mapping[str, RowRule | AggregateRule]
) -> DataFrame:
    """Return ``rule_name``, ``checked_cnt``, ``failed_cnt`` and ``is_ok`` for each named rule.

    A rule fails if it applies to no rows, and a row fails if its condition evaluates to null. Each
    aggregate rule with a filter runs in a separate pass over the matching rows.
    """
    shared_exprs, filtered_results = [], []
    for name, rule in rules.items():
        if isinstance(rule, AggregateRule) and rule.where is not None:
            filtered_results.append(
                _aggregate_to_rows(df.filter(rule.where), [_evaluate_rule(name, rule)])
            )
        else:
            shared_exprs.append(_evaluate_rule(name, rule))
    return union_by_name(
        [_aggregate_to_rows(df, shared_exprs), *filtered_results]
        if shared_exprs or not filtered_results
        else filtered_results
    )


def check_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    rules: Mapping[str, PartitionRule],
    where: Column | str | None = None,
) -> DataFrame:
    """Return ``rule_name``, ``checked_cnt``, ``measured`` and ``is_ok`` per rule and partition.

    ``where`` is a filter applied to all rules. A partition with no matching rows is still
    reported, and fails.
    """
    results = []
    for name, rule in rules.items():
        row_filter = _to_column(where) & _to_column(rule.where)
        checked_count = F.count_if(row_filter)
        metric = rule.aggregate(F.when(row_filter, _to_column(rule.value)))
        predicates = [
            meets_condition(metric, *condition, None)
            for condition in rule.conditions.items()
        ]
        results.append(
            F.struct(
                F.lit(name).alias("rule_name"),
                checked_count.alias("checked_cnt"),
                metric.alias("measured"),
                coalesce_false(reduce(and_, predicates, checked_count > 0)).alias(
                    "is_ok"
                ),
            )
        )
    return _aggregate_to_rows(df, results, partition_cols)


def _evaluate_rule(name: str, rule: RowRule | AggregateRule) -> Column:
    passed = coalesce_false(_to_column(rule.condition))
    if isinstance(rule, RowRule):
        row_filter = _to_column(rule.where)
        checked_count = F.count_if(row_filter)
        failed_count = F.count_if(row_filter & ~passed)
        passed = failed_count == 0
    else:
        checked_count = F.count("*")
        failed_count = F.lit(None).cast("bigint")
    return F.struct(
        F.lit(name).alias("rule_name"),
        checked_count.alias("checked_cnt"),
        failed_count.alias("failed_cnt"),
        ((checked_count > 0) & passed).alias("is_ok"),
    )
