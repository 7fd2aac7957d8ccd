"""Dry-run reports on how loading a batch of typed rows would change its target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_false
from waybill.model import StreamSpec
from waybill.operators.reshape import union_by_name


def _union_batch_and_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union both inputs with a ``_new`` flag so one aggregation can compare them without a join."""
    return union_by_name(
        [
            batch_df.withColumn("_new", F.lit(True)),
            stored_df.withColumn("_new", F.lit(False)),
        ]
    )


def compute_replace_impact(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the rows that replacing each ``wf_key`` in the batch would add and remove.

    ``lost_cnt`` counts removed rows whose delivery is not reloaded by the batch, and
    ``goes_back`` flags keys where an older delivery would overwrite a newer one.
    """
    is_new = F.col("_new")
    added = F.col("added")
    removed = F.col("removed")
    delivery_counts_df = (
        _union_batch_and_stored(
            batch_df.distinct().select("wf_key", "wf_id"),
            stored_df.select("wf_key", "wf_id"),
        )
        .groupBy("wf_key", "wf_id")
        .agg(F.count_if(is_new).alias("added"), F.count_if(~is_new).alias("removed"))
    )
    impact_df = delivery_counts_df.groupBy("wf_key").agg(
        F.sum(added).alias("added_cnt"),
        F.sum(removed).alias("removed_cnt"),
        F.sum(F.when(added == 0, removed).otherwise(0)).alias("lost_cnt"),
        F.max(F.when(added > 0, F.col("wf_id"))).alias("batch_max_id"),
        F.max(F.when(removed > 0, F.col("wf_id"))).alias("stored_max_id"),
    )
    is_stale = coalesce_false(F.col("stored_max_id") > F.col("batch_max_id"))
    return impact_df.filter(F.col("added_cnt") > 0).withColumn("goes_back", is_stale)


def classify_upsert_changes(
    batch_df: DataFrame, stored_df: DataFrame, spec: StreamSpec
) -> DataFrame:
    """Return each batch key's ``change`` (insert, stale, same or update) and old and new values."""
    is_new = F.col("_new")
    version = F.struct(*spec.version_order)
    old, new = F.col("old"), F.col("new")
    value_cols = [name for name in spec.fields if name not in spec.key]
    change_type = (
        F.when(old.isNull(), "insert")
        .when(old["wf_id"] > new["wf_id"], "stale")
        .when(
            F.struct(*[old[c] for c in value_cols])
            == F.struct(*[new[c] for c in value_cols]),
            "same",
        )
        .otherwise("update")
    )
    output_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("wf_id", *value_cols)
    ]
    return (
        _union_batch_and_stored(batch_df, stored_df)
        .groupBy(*spec.key)
        .agg(
            F.max(F.when(~is_new, version)).alias("old"),
            F.max(F.when(is_new, version)).alias("new"),
        )
        .filter(new.isNotNull())
        .select(*spec.key, change_type.alias("change"), *output_cols)
    )


def compare_tables_by_key(
    original_df: DataFrame, imported_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count, per ``wf_key``, each table's rows and the distinct values found in only one table.

    Both tables are counted in one aggregation to avoid skew from hot keys or duplicate rows.
    """
    original_count = F.col("_original")
    imported_count = F.col("_copied")
    grouped = _union_batch_and_stored(imported_df, original_df).groupBy(
        "wf_key", *fields
    )
    counts_df = grouped.agg(
        F.count_if(~F.col("_new")).alias("_original"),
        F.count_if("_new").alias("_copied"),
    )
    return counts_df.groupBy("wf_key").agg(
        F.sum(original_count).alias("original_cnt"),
        F.sum(imported_count).alias("imported_cnt"),
        F.count_if(imported_count == 0).alias("missing_cnt"),
        F.count_if(original_count == 0).alias("extra_cnt"),
        F.bool_and((original_count > 0) & (imported_count > 0)).alias("is_ok"),
    )
