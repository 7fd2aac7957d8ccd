"""Quality gate that turns check results into a pass/fail decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import CheckFailed
from waybill.functions.aggregates import coalesce_false
from waybill.functions.json_text import to_json_string_map

MAX_ROWS_IN_MESSAGE = 5


def get_failed_checks(checks: DataFrame, status_col: str = "is_ok") -> DataFrame:
    """Return the checks that failed. A null status counts as a failure."""
    return checks.filter(~coalesce_false(F.col(status_col)))


def all_checks_passed(checks: DataFrame, if_empty: bool = True) -> bool:
    """Return whether every check passed, or ``if_empty`` if there are none."""
    all_passed = checks.agg(F.bool_and(coalesce_false(F.col("is_ok")))).first()[0]
    return if_empty if all_passed is None else all_passed


def as_json(checks: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object of strings in column ``json``, for logs and messages."""
    fields = {name: checks[name] for name in checks.columns}
    return checks.select(to_json_string_map(fields).alias("json"))


def get_failure_examples(checks: DataFrame, status_col: str = "is_ok") -> list[str]:
    """Return a few failing rows as JSON. The list is empty only if all checks passed."""
    return [
        row.json
        for row in as_json(get_failed_checks(checks, status_col)).take(
            MAX_ROWS_IN_MESSAGE
        )
    ]


def require_checks_passed(
    checks: DataFrame, check_name: str = "check", status_col: str = "is_ok"
) -> DataFrame:
    """Return ``checks`` if all passed; otherwise raise ``CheckFailed`` with example failures."""
    if failures := get_failure_examples(checks, status_col):
        raise CheckFailed("\n".join([f"{check_name} failed, for example:", *failures]))
    return checks
