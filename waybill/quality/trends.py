"""Checks that compare daily metrics against historical values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.functions.aggregates import coalesce_zero
from waybill.sources.literals import create_local_dataframe

CHANGE_FORMULAS = {
    "max_over_min": lambda current, past: F.greatest(current, past)
    / F.least(current, past),
    "relative_diff": lambda current, past: F.abs(current.cast("double") - past) / past,
}


@dataclass(frozen=True)
class ChangeLimit:
    """A metric's change, computed by one of ``CHANGE_FORMULAS``, must be less than ``threshold``.

    The ratio is null if either value is 0; ``ignore_zero`` controls whether that case passes.
    """

    formula: str
    threshold: float
    ignore_zero: bool = True

    def __post_init__(self) -> None:
        if self.formula not in CHANGE_FORMULAS:
            raise DefinitionError(
                f"unknown formula {self.formula!r}; use {', '.join(CHANGE_FORMULAS)}"
            )

    def judge(self, current: Column, past: Column) -> list[Column]:
        """Return the ``ratio`` and ``is_ok`` columns for the change between two values."""
        ratio = F.when(
            (current != 0) & (past != 0), CHANGE_FORMULAS[self.formula](current, past)
        )
        is_ok = F.coalesce(ratio < self.threshold, F.lit(self.ignore_zero))
        return [ratio.alias("ratio"), is_ok.alias("is_ok")]


def check_interval(
    df: DataFrame,
    time_column: str,
    day: date,
    metrics: Mapping[str, Column],
    limits: Mapping[str, Sequence[ChangeLimit]],
    days_back: int = 7,
) -> DataFrame:
    """Compare named aggregates on ``day`` with their values ``days_back`` earlier, in one pass.

    Returns one row per metric and limit. A metric defaults to 0 on a day with no rows.
    """
    if not limits or not set(limits) <= set(metrics):
        raise DefinitionError(f"give limits for some of the metrics {list(metrics)}")
    days = (day, day - timedelta(days=days_back))
    time = F.col(time_column)
    time_type = df.select(time_column).schema[0].dataType

    def is_on_day(target_day: date) -> Column:
        """Build a range filter on the uncast column to allow predicate pushdown."""
        start, end = (
            F.lit(target_day + timedelta(days=offset)).cast(time_type)
            for offset in (0, 1)
        )
        return (time >= start) & (time < end)

    daily_metrics = (
        df.filter(is_on_day(days[0]) | is_on_day(days[1]))
        .groupBy(time.cast("date").alias("_day"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    results = []
    for name, metric_limits in limits.items():
        current, past = (
            coalesce_zero(F.max(F.when(F.col("_day") == d, F.col(name)))) for d in days
        )
        results += [
            F.struct(
                F.lit(name).alias("metric"),
                F.lit(limit.formula).alias("formula"),
                current.alias("current_value"),
                past.alias("past_value"),
                *limit.judge(current, past),
            )
            for limit in metric_limits
        ]
    return daily_metrics.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def check_volume_history(
    df: DataFrame,
    series_column: str,
    time_column: str,
    limit: ChangeLimit,
    days_back: int = 7,
) -> DataFrame:
    """Compare each day's row count with the count ``days_back`` earlier, per ``series_column``.

    Days with no rows are included if the earlier day had rows, up to the last day of the series.
    The first aggregation leaves one row per calendar day, which bounds the window size.
    """
    daily_counts = df.groupBy(
        series_column, F.col(time_column).cast("date").alias("day")
    ).count()
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), "day", count, zero, F.date_add("day", days_back), zero, count
    )
    current = F.col("current_cnt")
    past = F.col("past_cnt")
    return (
        daily_counts.withColumn(
            "last_day", F.max("day").over(Window.partitionBy(series_column))
        )
        .select(
            series_column,
            "last_day",
            stacked_counts.alias("load_date", "current_cnt", "past_cnt"),
        )
        .filter(F.col("load_date") <= F.col("last_day"))
        .groupBy(series_column, "load_date")
        .agg(F.sum(current).alias("current_cnt"), F.sum(past).alias("past_cnt"))
        .select("*", *limit.judge(current, past))
    )


def check_volume_against_baseline(
    daily_counts: DataFrame,
    streams: Sequence[str],
    first_day: date,
    last_training_day: date,
    last_day: date,
    num_sigmas: float = 3,
) -> DataFrame:
    """Fit a baseline volume for each stream and flag anomalous days after the training period.

    ``daily_counts`` has ``wf_name``, ``run_day`` and ``row_cnt``; missing days count as 0. The
    model has one intercept per weekday and a shared slope. Its least-squares fit has a closed form:
    centre days and volumes within each weekday, then regress volume on day. A day passes if its
    absolute residual is at most ``num_sigmas`` times the training RMSE. Window partitions hold one
    row per calendar day.
    """
    if (last_training_day - first_day).days < 13 or last_day <= last_training_day:
        raise DefinitionError(
            "train on two weeks at least, and judge at least one later day"
        )
    streams_df = create_local_dataframe(
        daily_counts.sparkSession, [(name,) for name in streams], "wf_name string"
    )
    date_spine = streams_df.withColumn(
        "run_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    is_training = F.col("run_day") <= last_training_day
    stream_window = Window.partitionBy("wf_name")
    weekday_window = Window.partitionBy("wf_name", F.weekday("run_day"))

    def training_mean(value: Column, window) -> Column:
        return F.avg(F.when(is_training, value)).over(window)

    day_index = F.datediff("run_day", F.lit(first_day))
    volume = F.col("row_cnt")
    offset = F.col("offset")
    level = F.col("level")
    residual = volume - F.col("expected")
    covariance = training_mean(offset * (volume - level), stream_window)
    slope = covariance / training_mean(offset * offset, stream_window)
    return (
        date_spine.join(daily_counts, ["wf_name", "run_day"], "left")
        .withColumn("row_cnt", coalesce_zero(volume))
        .repartition("wf_name")
        .withColumn("offset", day_index - training_mean(day_index, weekday_window))
        .withColumn("level", training_mean(volume, weekday_window))
        .withColumn("expected", level + slope * offset)
        .withColumn("sigma", F.sqrt(training_mean(residual * residual, stream_window)))
        .filter(~is_training)
        .select("wf_name", "run_day", "row_cnt", "expected", "sigma")
        .withColumn("is_ok", F.abs(residual) <= num_sigmas * F.col("sigma"))
    )
