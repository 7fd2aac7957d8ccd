"""Reconciliation of received packets against the counts announced in their manifests.

Data rows are pre-aggregated to per-packet counts before any shuffle or join, so large packets don't
cause skew. Their payloads are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import exact_sum, coalesce_false, coalesce_zero
from waybill.functions.json_text import may_contain
from waybill.functions.text import parse_time
from waybill.model import CONTROL_STREAM, MANIFEST_FIELDS, PACKET_COLUMNS
from waybill.operators.joins import join_lookup
from waybill.operators.payloads import (
    select_with_pushdown_barrier,
    get_parsed_field,
    values_or_defaults,
    with_parsed_fields,
)

LOADED = "loaded"


def is_control() -> Column:
    return F.col("wf_name") == CONTROL_STREAM


def filter_by_stream(df: DataFrame, *stream_names: str) -> DataFrame:
    return df.filter(F.col("wf_name").isin(*stream_names))


def count_envelope_rows(envelopes: DataFrame) -> DataFrame:
    """Compute ``row_cnt`` per delivery, stream and key, including duplicates and control rows."""
    return envelopes.groupBy(*PACKET_COLUMNS).agg(F.count("*").alias("row_cnt"))


def get_packet_sizes(
    envelopes: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return each packet's ``row_cnt``, including duplicates.

    ``counts`` is an optional precomputed result of ``count_envelope_rows``.
    """
    counts = count_envelope_rows(envelopes) if counts is None else counts
    return counts.filter(~is_control())


def parse_manifest_entries(
    envelopes: DataFrame, metrics: Sequence[str] = ("cnt",), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each control row into the ``wf_name`` and ``wf_key`` it describes, plus ``metrics``.

    The row's own key becomes ``sent_key``. Rows without a parseable stream name are dropped.
    """
    fields = ["wf_key", *metrics]
    parsed = with_parsed_fields(
        envelopes.filter(is_control()), MANIFEST_FIELDS, ["wf_name", *fields]
    )
    entries = select_with_pushdown_barrier(
        parsed,
        "wf_id",
        get_parsed_field("wf_name").alias("wf_name"),
        *values_or_defaults(MANIFEST_FIELDS, fields),
        F.col("wf_key").alias("sent_key"),
        *keep,
    )
    return entries.filter(F.col("wf_name").isNotNull())


def get_announcements(
    envelopes: DataFrame, metrics: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Return the announced packets, one row per distinct combination of ``metrics``."""
    entries = parse_manifest_entries(envelopes, metrics)
    return entries.filter(~is_control()).select(*PACKET_COLUMNS, *metrics).distinct()


def get_send_times(envelopes: DataFrame) -> DataFrame:
    """Return each delivery's ``sent_time``: the latest valid timestamp in its control row keys."""
    sent_time = F.max(parse_time(F.col("wf_key"))).alias("sent_time")
    return envelopes.filter(is_control()).groupBy("wf_id").agg(sent_time).dropna()


def manifest_check(envelopes: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Compare the declared and received stream counts for each delivery with a self-row.

    ``wf_cnt`` sums all of a delivery's self-rows, so a duplicate fails the check. ``chk_cnt`` is
    its stream count, including the control stream, and ``chk_row`` is its row count. If ``counts``
    from ``count_envelope_rows`` is given, only the control rows in ``envelopes`` are read.
    """
    declared = (
        parse_manifest_entries(
            envelopes.filter(may_contain(F.col("wf_data"), CONTROL_STREAM))
        )
        .filter(is_control())
        .groupBy("wf_id")
        .agg(F.max("sent_key").alias("wf_key"), exact_sum(F.col("cnt")).alias("wf_cnt"))
    )
    counts = envelopes.withColumn("row_cnt", F.lit(1)) if counts is None else counts
    received = counts.groupBy("wf_id").agg(
        F.count_distinct("wf_name").alias("chk_cnt"), F.sum("row_cnt").alias("chk_row")
    )
    counts_match = coalesce_false(F.col("wf_cnt") == F.col("chk_cnt"))
    return declared.join(received, "wf_id").withColumn("is_ok", counts_match)


def build_packet_reconciliation(
    envelopes: DataFrame,
    announced: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``reconcile_counts`` on the packets in ``envelopes``.

    ``announced`` overrides the announcements in the control rows, and ``counts`` is an optional
    precomputed result of ``count_envelope_rows``.
    """
    announced = get_announcements(envelopes) if announced is None else announced
    return reconcile_counts(get_packet_sizes(envelopes, counts), announced)


def reconcile_counts(
    sizes: DataFrame, announced: DataFrame, with_missing: bool = False
) -> DataFrame:
    """Pair each packet's row count (``wf_cnt``) with each distinct announced count (``chk_cnt``).

    ``with_missing`` includes announced packets that have no rows. Missing counts default to 0.
    """
    joined = sizes.join(announced, PACKET_COLUMNS, "full" if with_missing else "left")
    return joined.select(
        *PACKET_COLUMNS,
        coalesce_zero("row_cnt").alias("wf_cnt"),
        coalesce_zero("cnt").alias("chk_cnt"),
    )


def input_check(reconciliation: DataFrame) -> DataFrame:
    """Filter to received packets and flag whether their received and announced counts match."""
    received = reconciliation.filter(F.col("wf_cnt") > 0)
    return received.withColumn("is_ok", F.col("wf_cnt") == F.col("chk_cnt"))


def packet_outcomes(
    envelopes: DataFrame, loaders: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Return each packet's ``row_cnt`` and ``outcome``: ``loaded``, or why it can't be loaded.

    If ``counts`` from ``count_envelope_rows`` is given, only the control rows in ``envelopes`` are
    read.
    """
    deliveries = manifest_check(envelopes, counts).selectExpr(
        "wf_id", "is_ok AS manifest_ok"
    )
    packets = (
        input_check(build_packet_reconciliation(envelopes, counts=counts))
        .groupBy(*PACKET_COLUMNS)
        .agg(F.max("wf_cnt").alias("row_cnt"), F.bool_and("is_ok").alias("input_ok"))
    )
    outcome = (
        F.when(F.col("manifest_ok").isNull(), "no_manifest")
        .when(~F.col("manifest_ok"), "manifest_failed")
        .when(~F.col("input_ok"), "input_failed")
        .when(~F.col("wf_name").isin(*loaders), "no_loader")
        .otherwise(LOADED)
    )
    check_results = join_lookup(packets, deliveries, ["wf_id"], "left")
    return check_results.select(*PACKET_COLUMNS, "row_cnt", outcome.alias("outcome"))


def to_packet_events(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each data row and announcement to a packet event, in batch or streaming queries.

    A data row adds 1 to its packet's ``arrived_cnt``, and an announcement sets ``expected_cnt``.
    """
    received = envelopes.filter(~is_control()).selectExpr(
        *PACKET_COLUMNS,
        "CAST(NULL AS bigint) AS expected_cnt",
        "1L AS arrived_cnt",
        *keep,
    )
    announced = (
        parse_manifest_entries(envelopes, keep=keep)
        .filter(~is_control())
        .selectExpr(*PACKET_COLUMNS, "cnt AS expected_cnt", "0L AS arrived_cnt", *keep)
    )
    return received.unionByName(announced)


def aggregate_packet_progress(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the output of ``to_packet_events`` into per-packet counts, ``extra_aggs`` and state.

    The state is ``unannounced``, ``waiting``, ``complete`` or ``overfull``.
    """
    expected = F.col("expected_cnt")
    arrived = F.col("arrived_cnt")
    state = (
        F.when(expected.isNull(), "unannounced")
        .when(arrived < expected, "waiting")
        .when(arrived == expected, "complete")
        .otherwise("overfull")
    )
    count_aggs = [
        F.max(expected).alias("expected_cnt"),
        F.sum(arrived).alias("arrived_cnt"),
    ]
    return (
        events.groupBy(*PACKET_COLUMNS)
        .agg(*count_aggs, *extra_aggs)
        .withColumn("state", state)
    )
