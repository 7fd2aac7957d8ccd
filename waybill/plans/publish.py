"""Stage a batch and publish only the keys whose rows pass a data quality rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_false, coalesce_zero
from waybill.model import LoadMode
from waybill.operators.joins import join_lookup
from waybill.plans.targets import TargetTable
from waybill.session import run_concurrently
from waybill.sources.folders import ScratchDir, pin, save


def validate_and_publish(
    target: TargetTable,
    df: DataFrame,
    rule: Column,
    max_stray_percent: float,
    held_path: str,
) -> DataFrame:
    """Replace the target keys where at most ``max_stray_percent`` of new rows violate ``rule``.

    New rows for the other keys are written to ``held_path`` as Parquet, and their existing target
    rows are unchanged. Returns each key's ``staged_cnt``, ``stray_cnt`` (rule violations),
    ``published`` flag and resulting ``target_cnt``.
    """
    spark = df.sparkSession
    key_cols = list(target.spec.key)
    target.spec.require_mode(LoadMode.REPLACE_KEYS, LoadMode.REPLACE_PARTITIONS)
    within_threshold = (
        F.col("stray_cnt") * 100 <= F.col("staged_cnt") * max_stray_percent
    )
    with ScratchDir(spark) as scratch:
        staged_df = scratch.pin(df.distinct())
        results_df = pin(
            staged_df.groupBy(*key_cols)
            .agg(
                F.count("*").alias("staged_cnt"),
                F.count_if(~coalesce_false(rule)).alias("stray_cnt"),
            )
            .withColumn("published", within_threshold)
        )
        failed_keys = results_df.filter(~F.col("published")).select(*key_cols)
        run_concurrently(
            spark,
            [
                lambda: target.replace(
                    join_lookup(staged_df, failed_keys, key_cols, "left_anti")
                ),
                lambda: save(
                    join_lookup(staged_df, failed_keys, key_cols, "left_semi"),
                    held_path,
                ),
            ],
        )
    target_counts = (
        target.table.read_near(results_df)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("target_cnt"))
    )
    return results_df.join(target_counts, key_cols, "left").withColumn(
        "target_cnt", coalesce_zero("target_cnt")
    )
