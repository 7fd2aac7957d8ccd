"""Compare a measured value against a bound, with an optional tolerance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column

from waybill.errors import DefinitionError

CONDITIONS = {
    "equal_to": lambda value, low, high: value.between(low, high),
    "above": lambda value, low, high: value > low,
    "at_least": lambda value, low, high: value >= low,
    "below": lambda value, low, high: value < high,
    "at_most": lambda value, low, high: value <= high,
}


def meets_condition(
    value: Column, condition: str, bound: object, tolerance: float | None = None
) -> Column:
    """Test ``value`` against one of ``CONDITIONS``. ``tolerance`` is a fraction of the bound."""
    if condition not in CONDITIONS:
        raise DefinitionError(
            f"unknown condition {condition!r}; use {', '.join(CONDITIONS)}"
        )
    if not tolerance:
        return CONDITIONS[condition](value, bound, bound)
    if tolerance < 0 or not isinstance(bound, (int, float, Decimal)):
        raise DefinitionError(
            "a tolerance must be positive and needs a number as its bound"
        )
    # Use Decimal: in floating point, 100 * (1 + 0.15) is just below 115, so 115 would fail.
    decimal_bound = Decimal(str(bound))
    margin = abs(decimal_bound) * Decimal(str(tolerance))
    return CONDITIONS[condition](value, decimal_bound - margin, decimal_bound + margin)
