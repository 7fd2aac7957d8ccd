"""Payload reports: field quality, schema drift and duplicate ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import json_text
from waybill.model import PACKET_COLUMNS, Fields, StreamSpec
from waybill.operators.packets import is_control, filter_by_stream
from waybill.operators.payloads import (
    WELL_FORMED,
    is_mistyped,
    get_parsed_field,
    values_or_defaults,
    with_parsed_fields,
)
from waybill.operators.reshape import union_by_name


def profile_field_quality(
    envelopes: DataFrame, default_fields: Fields, overrides: Mapping[str, Fields]
) -> DataFrame:
    """Count the malformed, absent, mistyped and readable values per data stream and field.

    Streams are parsed with ``default_fields`` unless they have an entry in ``overrides``.
    """
    default_df = envelopes.filter(~is_control() & ~F.col("wf_name").isin(*overrides))
    override_profiles = [
        _profile_field_quality(filter_by_stream(envelopes, name), stream_fields)
        for name, stream_fields in overrides.items()
    ]
    return union_by_name(
        [_profile_field_quality(default_df, default_fields), *override_profiles]
    )


def _profile_field_quality(envelopes: DataFrame, fields: Fields) -> DataFrame:
    row_count = F.count("*")
    well_formed_count = F.count_if(WELL_FORMED)
    field_metrics = []
    for name in fields:
        mistyped_count = F.count_if(is_mistyped(name))
        readable_count = F.count(get_parsed_field(name))
        field_metrics.append(
            F.struct(
                F.lit(name).alias("field"),
                row_count.alias("row_cnt"),
                (row_count - well_formed_count).alias("malformed_cnt"),
                (well_formed_count - mistyped_count - readable_count).alias(
                    "absent_cnt"
                ),
                mistyped_count.alias("mistyped_cnt"),
                readable_count.alias("readable_cnt"),
            )
        )
    metrics_df = (
        with_parsed_fields(envelopes, fields)
        .groupBy("wf_name")
        .agg(F.array(*field_metrics).alias("all"))
    )
    return metrics_df.select("wf_name", F.inline("all"))


def profile_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Return the row count and first and last delivery per stream, top-level field and JSON type.

    Payloads have few distinct shapes, so rows are aggregated by shape and each is parsed once.
    """
    shape = json_text.normalize_payload_shape(F.col("wf_data")).alias("shape")
    shapes_df = envelopes.groupBy("wf_name", shape).agg(
        F.count("*").alias("row_cnt"),
        F.min("wf_id").alias("first_id"),
        F.max("wf_id").alias("last_id"),
    )
    parsed = F.col("parsed")
    members = F.when(
        json_text.is_well_formed(F.col("shape"), parsed), json_text.get_members(parsed)
    )
    field, json_type = json_text.decode_tagged_member(F.col("key"), F.col("value"))
    return (
        shapes_df.withColumn("parsed", json_text.parse_tagged(F.col("shape")))
        .select("*", F.explode(members))
        .groupBy("wf_name", field.alias("field"), json_type.alias("json_type"))
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
    )


def find_packets_with_duplicate_ids(
    envelopes: DataFrame, streams: Sequence[StreamSpec], id_field: str
) -> DataFrame:
    """Find packets with duplicate ids and count their distinct payloads, typed rows and ids."""
    stream_dfs = []
    for spec in streams:
        # Duplicates are combined before the shuffle, and each distinct payload is parsed once.
        payload_counts_df = (
            filter_by_stream(envelopes, spec.name)
            .groupBy(*PACKET_COLUMNS, "wf_data")
            .count()
        )
        typed_df = (
            with_parsed_fields(payload_counts_df, spec.fields)
            .groupBy(*PACKET_COLUMNS, *values_or_defaults(spec.fields))
            .agg(F.sum("count").alias("_rows"), F.count("*").alias("_payloads"))
        )
        id_col = F.col(id_field).cast("string").alias("_id")
        stream_dfs.append(
            typed_df.select(*PACKET_COLUMNS, id_col, "_rows", "_payloads")
        )
    grouped = union_by_name(stream_dfs).groupBy(*PACKET_COLUMNS)
    return grouped.agg(
        F.sum("_rows").alias("row_cnt"),
        F.sum("_payloads").alias("payload_cnt"),
        F.count("*").alias("typed_cnt"),
        F.count_distinct("_id").alias("id_cnt"),
    ).filter(F.col("id_cnt") < F.col("row_cnt"))
