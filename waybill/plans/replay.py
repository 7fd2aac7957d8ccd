"""Backfill missed daily runs for a stream that uses a replace load mode."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.model import LoadMode
from waybill.operators.joins import join_lookup
from waybill.operators.packets import filter_by_stream, get_send_times
from waybill.operators.payloads import parse_envelopes
from waybill.plans.targets import TargetTable
from waybill.sources.folders import ScratchDir, pin


def replay_backlog(
    target: TargetTable,
    envelopes: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the target as if one import had run for each send date in the range.

    Each run overwrites the keys it contains, so only the latest run per key affects the result.
    That run is selected for all keys at once and the target is written once, regardless of backlog
    size. ``insert_time`` is midnight of the run date. Returns each affected key and its ``run_day``.
    """
    spec = target.spec
    key_cols = list(target.spec.key)
    spec.require_mode(LoadMode.REPLACE_KEYS, LoadMode.REPLACE_PARTITIONS)
    parsed_df = parse_envelopes(filter_by_stream(envelopes, spec.name), spec.fields)
    run_days = get_send_times(envelopes).select(
        "wf_id", F.col("sent_time").cast("date").alias("run_day")
    )
    run_days = run_days.filter(
        F.col("run_day").between(first_day.isoformat(), last_day.isoformat())
    )
    join_keys = list(dict.fromkeys([*key_cols, "wf_id"]))
    with ScratchDir(envelopes.sparkSession) as scratch:
        key_deliveries = scratch.pin(
            join_lookup(
                parsed_df.select(*join_keys).distinct(), run_days, ["wf_id"], "inner"
            )
        )
        latest_runs = pin(
            key_deliveries.groupBy(*key_cols).agg(F.max("run_day").alias("run_day"))
        )
        latest_deliveries = join_lookup(
            key_deliveries, latest_runs, [*key_cols, "run_day"], "left_semi"
        )
        insert_times = latest_deliveries.select(
            *join_keys, F.col("run_day").cast("timestamp_ntz").alias("insert_time")
        )
        target.load(join_lookup(parsed_df, insert_times, join_keys, "inner"))
    return latest_runs
