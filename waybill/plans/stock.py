"""Row counts for an exchange's tables immediately after an import."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_zero
from waybill.functions.text import timestamp_ntz_literal
from waybill.operators.log_entries import is_loaded
from waybill.operators.packets import is_control, filter_by_stream
from waybill.operators.reshape import union_by_name, union_with_source_label
from waybill.plans.import_run import ImportRun, Status
from waybill.sources.literals import create_local_dataframe

_COUNT_COLUMNS = (
    "target_rows",
    "new_rows",
    "carried_rows",
    "audit_rows",
    "source_rows",
)


def count_stored_rows(run: ImportRun, statuses: Mapping[str, Status]) -> DataFrame:
    """Return the status and stored row counts for each stream in a run.

    ``new_rows`` counts the ``target_rows`` loaded by this run. ``carried_rows`` counts the new rows
    whose delivery no longer had a control row in the source. ``audit_rows`` covers this run only.
    """
    exchange = run.exchange
    stream_names = [spec.name for spec in run.streams]
    is_current_run = F.col("insert_time") == timestamp_ntz_literal(run.run_time)
    target_dfs = {
        s.name: exchange.target_rows(s).select("wf_id", "insert_time")
        for s in run.streams
    }
    by_delivery = union_with_source_label(target_dfs, "wf_name").groupBy(
        "wf_name", "wf_id"
    )
    delivery_counts = by_delivery.agg(
        F.count("*").alias("target_rows"), F.count_if(is_current_run).alias("new_rows")
    )
    control_counts = (
        run.record.rows("row_counts").filter(is_control()).groupBy("wf_id").count()
    )
    carried_count = F.when(F.col("count").isNull(), F.col("new_rows"))
    audit_df = exchange.log.read().filter(is_loaded() & is_current_run)
    metric_dfs = [
        create_local_dataframe(
            exchange.spark, statuses.items(), "wf_name string, status string"
        ),
        delivery_counts.join(control_counts, "wf_id", "left").withColumn(
            "carried_rows", carried_count
        ),
        filter_by_stream(audit_df, *stream_names).selectExpr(
            "wf_name", "1 AS audit_rows"
        ),
        *(
            exchange.source.read(name).selectExpr("wf_name", "1 AS source_rows")
            for name in stream_names
        ),
    ]
    sum_exprs = [
        coalesce_zero(F.sum(column)).alias(column) for column in _COUNT_COLUMNS
    ]
    summary_df = (
        union_by_name(metric_dfs)
        .groupBy("wf_name")
        .agg(F.max("status").alias("status"), *sum_exprs)
    )
    return summary_df.select(timestamp_ntz_literal(run.run_time).alias("run_time"), "*")
