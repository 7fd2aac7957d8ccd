"""Data quality checks for the target tables, the staff table and the pet feed.

Each check returns all of its result rows. Pass them to
``waybill.quality.gate.require_checks_passed`` to raise an error if any check fails.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.aggregates import exact_sum
from waybill.functions.text import EPOCH, format_date, timestamp_ntz_literal
from waybill.operators.log_entries import is_loaded, is_sent
from waybill.operators.packets import filter_by_stream
from waybill.operators.reshape import union_by_name, union_with_source_label
from waybill.quality import constraints, probes, tables, trends
from waybill.quality.probes import ThresholdCheck, ValueCheck
from waybill.quality.tables import AggregateRule, ColumnCheck, PartitionRule, RowRule
from waybill.quality.trends import ChangeLimit
from waybill.queries.dataset import (
    DAILY_STREAM,
    KEYED_STREAM,
    RUN_TIME,
    STREAMS,
    read_table,
)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check nulls, uniqueness, distinct counts and min/max values in the staff table."""
    checks = [
        ColumnCheck("id", "null_check", {"equal_to": 0}),
        ColumnCheck("id", "unique_check", {"equal_to": 0}),
        ColumnCheck("first_name", "distinct_check", {"above": 10}),
        ColumnCheck("dep_id", "distinct_check", {"equal_to": 65}, tolerance=0.1),
        ColumnCheck("dep_id", "min", {"at_least": 1}),
        ColumnCheck("salary", "min", {"at_least": 0}),
        ColumnCheck("salary", "max", {"below": 100_000}, tolerance=0.5),
        ColumnCheck("salary", "null_check", {"at_most": 0}, where="dep_id IS NULL"),
    ]
    return tables.check_columns(read_table(spark, data_dir, "staff"), checks)


def check_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate row and aggregate rules on the daily target, and a salary rule on the staff table."""
    event_time, value = F.col("id"), F.col("value")
    in_april = event_time.cast("date").between(date(2024, 4, 1), date(2024, 4, 30))
    daily_rules = {
        "id_known": RowRule(event_time > timestamp_ntz_literal(EPOCH)),
        "key_matches_id": RowRule(F.col("wf_key") == format_date(event_time)),
        "loaded_after_event": RowRule(F.col("insert_time") >= event_time),
        "april_not_negative": RowRule(value >= 0, where=in_april),
        "has_1000_rows": AggregateRule(F.count("*") >= 1000),
        "total_positive": AggregateRule(F.sum(value.cast("decimal(38,0)")) > 0),
    }
    staff_rules = {"salary_not_negative": RowRule("salary >= 0")}
    return union_by_name(
        [
            tables.check_rules(
                read_table(spark, data_dir, DAILY_STREAM.target), daily_rules
            ),
            tables.check_rules(read_table(spark, data_dir, "staff"), staff_rules),
        ]
    )


def check_partition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each business date of the daily target, excluding rows without an event time.

    Each date must have at least 20 rows, a morning total of at least 10,000, and no value above
    20,000 among rows whose event date matches it. Failing dates should be requested from the
    sender again.
    """
    event_time = F.col("id")
    decimal_value = F.col("value").cast("decimal(38,0)")
    rules = {
        "enough_rows": PartitionRule(F.count, F.lit(1), {"at_least": 20}),
        "morning_total": PartitionRule(
            F.sum, decimal_value, {"at_least": 10_000}, F.hour(event_time) < 12
        ),
        "no_outlier": PartitionRule(
            F.max,
            "value",
            {"at_most": 20_000},
            F.col("wf_key") == format_date(event_time),
        ),
    }
    df = read_table(spark, data_dir, DAILY_STREAM.target)
    results_df = tables.check_partitions(
        df, ["wf_key"], rules, where=event_time > timestamp_ntz_literal(EPOCH)
    )
    return results_df.withColumn("measured", F.col("measured").try_cast("bigint"))


def check_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each keyed-target query returns a row with no zero, empty, false or null value."""
    df = read_table(spark, data_dir, KEYED_STREAM.target)
    future_df = df.filter(F.col("insert_time") > timestamp_ntz_literal(RUN_TIME))
    return probes.check_truthy(
        {
            "filled": df.agg(F.count("*"), F.max("wf_key")),
            "no_default_ids": df.agg(F.count_if(F.col("id") == 0) == 0),
            "least_value": df.agg(F.min("value")),
            "future_max": future_df.agg(F.max("wf_id")),
            "future_first": future_df.select("wf_id").orderBy(F.desc("wf_id")),
        }
    )


def check_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily target's metrics with their expected values."""
    df = read_table(spark, data_dir, DAILY_STREAM.target)
    return probes.check_values(
        {
            "mean_value": ValueCheck(df.agg(F.avg("value")), 900, tolerance=0.1),
            "key_count": ValueCheck(
                df.agg(F.count_distinct("wf_key")), 121, tolerance=0.05
            ),
            "least_value": ValueCheck(df.agg(F.min("value")), 0),
            "last_key": ValueCheck(df.agg(F.max("wf_key")), "2024-04-30"),
        }
    )


def check_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check target metrics against fixed bounds and bounds derived from the control log."""
    daily_df = read_table(spark, data_dir, DAILY_STREAM.target)
    log_df = read_table(spark, data_dir, "control_log")
    keyed_log_df = filter_by_stream(log_df, KEYED_STREAM.name)
    delivery_count = F.count_distinct("wf_id")
    expected_row_count = F.sum(F.col("cnt").cast("decimal(38,0)"))
    return probes.check_thresholds(
        {
            "mean_value": ThresholdCheck(daily_df.agg(F.avg("value")), 500, 1500),
            "max_value": ThresholdCheck(daily_df.agg(F.max("value")), 0, 10_000),
            "keyed_deliveries": ThresholdCheck(
                read_table(spark, data_dir, KEYED_STREAM.target).agg(delivery_count),
                least=keyed_log_df.filter(is_loaded()).agg(delivery_count),
                most=keyed_log_df.filter(is_sent()).agg(delivery_count),
            ),
            "daily_rows": ThresholdCheck(
                daily_df.agg(F.count("*")),
                least=0,
                most=filter_by_stream(log_df, DAILY_STREAM.name)
                .filter(is_sent())
                .agg(expected_row_count),
            ),
        }
    )


def check_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily target's metrics for April 30 with those from one week earlier.

    Using the same weekday controls for weekly seasonality. An empty day has no ratio and passes.
    """
    metrics = {
        "row_cnt": F.count("*"),
        "sum_value": exact_sum(F.col("value")),
        "max_value": F.max("value"),
    }
    change_limits = [
        ChangeLimit("max_over_min", 1.5),
        ChangeLimit("relative_diff", 0.25),
    ]
    limits_by_metric = dict.fromkeys(metrics, change_limits)
    df = read_table(spark, data_dir, DAILY_STREAM.target)
    return trends.check_interval(df, "id", date(2024, 4, 30), metrics, limits_by_metric)


def check_interval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the week-over-week volume check for each target, including days with a missed load.

    Shows how often the check would have alerted. Unlike in ``check_interval``, an empty day fails.
    """
    load_times = {
        s.target: read_table(spark, data_dir, s.target).select("insert_time")
        for s in STREAMS
    }
    limit = ChangeLimit("max_over_min", 1.5, ignore_zero=False)
    df = union_with_source_label(load_times, "target")
    return trends.check_volume_history(df, "target", "insert_time", limit)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pet feed row against the pet table's constraints.

    A database would abort the insert at the first violation. This flags all invalid rows up front.
    """
    feed_df = read_table(spark, data_dir, "pet_feed")
    pets_df = read_table(spark, data_dir, "pets")
    return constraints.validate_inserts(feed_df, pets_df, "pet_id")


def branch_on_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows to replace per key if the batch and target share keys, otherwise rows to append.

    The number of shared keys selects the branch, and only that branch's query is run.
    """
    target_df = read_table(spark, data_dir, KEYED_STREAM.target).select("wf_key")
    pending_df = filter_by_stream(
        read_table(spark, data_dir, "envelopes"), KEYED_STREAM.name
    ).select("wf_key")
    shared_keys_df = target_df.distinct().join(pending_df.distinct(), "wf_key")

    def count_rows_by_key(df: DataFrame, branch: str) -> DataFrame:
        counts_df = df.groupBy("wf_key").agg(F.count("*").alias("row_cnt"))
        return counts_df.withColumn("branch", F.lit(branch))

    result_df = probes.branch_on_probe(
        shared_keys_df.agg(F.count("*")),
        if_true=lambda: count_rows_by_key(target_df, "replace").join(
            pending_df.distinct(), "wf_key"
        ),
        if_false=lambda: count_rows_by_key(pending_df, "append"),
    )
    return result_df.select("branch", "wf_key", "row_cnt")
