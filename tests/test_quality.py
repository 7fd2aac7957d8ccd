from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows, collect_sorted_values
from waybill import CheckFailed, DefinitionError
from waybill.quality import probes
from waybill.quality.gate import require_checks_passed
from waybill.quality.probes import ThresholdCheck, ValueCheck
from waybill.quality.tables import (
    MEASURES,
    AggregateRule,
    ColumnCheck,
    RowRule,
    check_columns,
    check_rules,
)
from waybill.quality.trends import (
    ChangeLimit,
    check_interval,
    check_volume_against_baseline,
)
from waybill.queries.dataset import read_table
from waybill.sources.literals import create_local_dataframe


def numbers(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "n bigint")


def test_tolerance_widens_bound_exactly(spark):
    cases = [
        ("max", {"equal_to": 100}, 0.15, True),
        ("max", {"equal_to": 100}, 0.14, False),
        ("max", {"at_most": 100}, 0.15, True),
        ("max", {"below": 100}, 0.15, False),
        ("min", {"at_least": -100}, 0.1, True),
        ("min", {"above": -100}, 0.1, False),
        ("null_check", {"above": 0, "below": 2}, None, True),
        ("null_check", {"above": 0, "below": 1}, None, False),
    ]
    checks = [ColumnCheck("n", *case[:3]) for case in cases]
    results = check_columns(numbers(spark, -110, 115, None), checks).collect()
    assert [row.is_ok for row in results] == [case[3] for case in cases]


@pytest.mark.parametrize(
    "declare",
    [
        lambda: ColumnCheck("n", "median", {"above": 0}),
        lambda: ColumnCheck("n", "min", {"around": 0}),
        lambda: ColumnCheck("n", "min", {}),
        lambda: ChangeLimit("squared", 2),
    ],
)
def test_rejects_invalid_check_definition(declare):
    with pytest.raises(DefinitionError):
        declare()


def test_rejects_max_check_on_string_column(spark):
    with pytest.raises(DefinitionError):
        check_columns(
            spark.sql("SELECT '9' AS age"), [ColumnCheck("age", "max", {"below": 100})]
        )


def test_all_column_checks_share_one_scan(spark, awkward_tables):
    checks = [
        ColumnCheck(c, m, {"above": 0}) for c in ("id", "dep_id") for m in MEASURES
    ]
    result_df = check_columns(read_table(spark, awkward_tables, "staff"), checks)
    assert get_executed_plan(result_df).count("FileScan") == 1


def test_row_rule_fails_on_null_or_empty_input(spark):
    rules = {
        "all": RowRule("n > 0"),
        "known": RowRule("n > 0", where="n IS NOT NULL"),
        "none": RowRule("n > 0", where="n > 9"),
        "total": AggregateRule("sum(n) = 3"),
    }
    assert collect_sorted_rows(check_rules(numbers(spark, 1, 2, None), rules)) == [
        ("all", 3, 1, False),
        ("known", 2, 0, True),
        ("none", 0, 0, False),
        ("total", 3, None, True),
    ]


def test_quality_gate_raises_unless_all_checks_pass(spark):
    checks_df = create_local_dataframe(
        spark, [("good", True), ("open", None)], "name string, is_ok boolean"
    )
    assert require_checks_passed(checks_df.filter("name = 'good'")).count() == 1
    with pytest.raises(CheckFailed, match='"name":"open"'):
        require_checks_passed(checks_df)


def test_only_zero_empty_false_and_null_are_falsy(spark):
    truthy = ["'0'", "' '", "-1", "DATE '1970-01-01'"]
    falsy = ["0.0", "''", "false", "NULL", "1, 0"]
    result_df = probes.check_truthy(
        {expr: spark.sql(f"SELECT {expr}") for expr in truthy + falsy}
    )
    assert collect_sorted_values(result_df.filter("is_ok"), "probe") == sorted(truthy)


def test_value_check_validates_every_column_of_first_row(spark):
    checks = {
        "both": ValueCheck(spark.sql("SELECT 9, 11"), 10, tolerance=0.1),
        "no row": ValueCheck(numbers(spark), 0),
        "one": ValueCheck(spark.sql("SELECT 10, 12"), 10, tolerance=0.1),
    }
    failed_df = probes.check_values(checks).filter("NOT is_ok")
    assert collect_sorted_values(failed_df, "check_name") == ["no row", "one"]


def test_thresholds_are_inclusive_and_missing_bound_fails(spark):
    five_df = numbers(spark, 5)
    checks = {
        "met": ThresholdCheck(five_df, 5, five_df),
        "open": ThresholdCheck(five_df, 0, numbers(spark)),
    }
    expected = [("met", 5, 5, 5, True), ("open", 5, 0, None, False)]
    assert collect_sorted_rows(probes.check_thresholds(checks)) == expected


@pytest.mark.parametrize(
    ("answer", "calls"), [([3], (1, 0)), ([0], (0, 1)), ([], (0, 1))]
)
def test_only_selected_branch_runs(spark, answer, calls):
    if_true, if_false = Mock(), Mock()
    probes.branch_on_probe(numbers(spark, *answer), if_true, if_false)
    assert (if_true.call_count, if_false.call_count) == calls


def test_failure_condition_is_evaluated_before_readiness(spark):
    assert not probes.is_ready(numbers(spark, 1), succeeded=lambda row: row.n > 1)
    with pytest.raises(CheckFailed):
        probes.is_ready(numbers(spark, 3), failed=lambda row: row.n > 2)


def test_change_threshold_is_exclusive(spark):
    today = date(2024, 3, 1)
    df = create_local_dataframe(
        spark, [(today, 15), (date(2024, 2, 28), 10)], "day date, n bigint"
    )
    limits = {
        "total": [ChangeLimit("max_over_min", 1.5), ChangeLimit("relative_diff", 0.51)]
    }
    result_df = check_interval(
        df, "day", today, {"total": F.sum("n")}, limits, days_back=2
    )
    assert collect_sorted_rows(result_df, "ratio", "is_ok") == [
        (0.5, True),
        (1.5, False),
    ]


def test_volume_baseline_matches_least_squares_fit_and_flags_outage(spark):
    start_date = date(2024, 1, 2)
    training_days = 60
    days = np.arange(75)
    volumes = (1_000 + 3 * days + 200 * (days % 7) + days * 37 % 21).astype(int)
    outage_day = 70
    rows = [
        ("s", start_date + timedelta(int(d)), int(volumes[d]))
        for d in days
        if d != outage_day
    ]
    daily_df = create_local_dataframe(
        spark, rows, "wf_name string, run_day date, row_cnt bigint"
    )
    period_bounds = (
        start_date,
        start_date + timedelta(training_days - 1),
        start_date + timedelta(len(days) - 1),
    )
    results = (
        check_volume_against_baseline(daily_df, ["s"], *period_bounds)
        .orderBy("run_day")
        .collect()
    )

    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[:training_days], volumes[:training_days])[0]
    )
    assert [row.expected for row in results] == pytest.approx(fitted[training_days:])
    assert results[0].sigma == pytest.approx((volumes - fitted)[:training_days].std())
    assert [row.run_day for row in results if not row.is_ok] == [
        start_date + timedelta(outage_day)
    ]


def test_aggregate_rule_evaluates_only_filtered_rows(spark):
    rules = {
        "all": AggregateRule("sum(n) = 3"),
        "none": AggregateRule("count(*) = 0", where="n > 9"),
        "positive": AggregateRule("sum(10 / n) = 2", where=F.col("n") > 0),
    }
    result_df = check_rules(numbers(spark, -2, 0, 5, None), rules).drop("failed_cnt")
    assert collect_sorted_rows(result_df) == [
        ("all", 4, True),
        ("none", 0, False),
        ("positive", 1, True),
    ]


def test_interval_check_pushes_down_date_filter(spark, small_tables):
    pets_df = read_table(spark, small_tables, "pets")
    limits = {"n": [ChangeLimit("max_over_min", 2)]}
    result_df = check_interval(
        pets_df, "birth_date", date(2020, 1, 8), {"n": F.count("*")}, limits
    )
    assert "GreaterThanOrEqual(birth_date,2020-01-08)" in get_executed_plan(result_df)
