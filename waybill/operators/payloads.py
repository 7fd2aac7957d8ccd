"""Parsing of JSON envelope payloads into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import json_text
from waybill.functions.text import timestamp_ntz_literal
from waybill.model import Fields, FieldType

WELL_FORMED = "_well_formed"


def get_parsed_field(name: str) -> Column:
    """Return a typed field added by ``with_parsed_fields``; null if missing or unparseable."""
    return F.col(f"_value_{name}")


def is_mistyped(name: str) -> Column:
    """Return whether a field from ``with_parsed_fields`` is present but invalid for its type."""
    return F.col(f"_present_{name}") & get_parsed_field(name).isNull()


def with_parsed_fields(
    df: DataFrame,
    fields: Fields,
    subset: Sequence[str] | None = None,
    column: str = "wf_data",
) -> DataFrame:
    """Parse payloads, adding ``WELL_FORMED`` and the requested fields for ``get_parsed_field``.

    Payloads that contain exactly ``fields`` in their simplest form use direct string extraction,
    which is several times faster. The rest are parsed as JSON once, however many fields are read.
    """
    for columns in _build_parse_projections(
        tuple(fields.items()), tuple(subset or fields), column
    ):
        df = df.withColumns(columns)
    return df


@cache
def _build_parse_projections(
    schema: tuple[tuple[str, FieldType], ...], subset: tuple[str, ...], column: str
) -> list[dict[str, Column]]:
    """Build the projections for ``with_parsed_fields``. Cached to save about 1,000 JVM calls."""
    fields, payload = dict(schema), F.col(column)
    is_simple = F.col("_simple")
    parsed = F.col("_parsed")
    is_well_formed = json_text.is_well_formed(payload, parsed)
    text_cols = {}
    result_cols = {WELL_FORMED: is_simple | is_well_formed}
    for name in subset:
        dtype, text = fields[name], F.col(f"_text_{name}")
        member = json_text.extract_member(payload, parsed, name, dtype)
        fast_path = F.when(
            is_simple, json_text.extract_simple_field(payload, fields, name)
        )
        text_cols[f"_text_{name}"] = F.when(is_well_formed, member)
        result_cols[f"_value_{name}"] = fast_path.otherwise(
            json_text.cast_to_field_type(text, dtype)
        )
        result_cols[f"_present_{name}"] = is_simple | text.isNotNull()
    return [
        {"_simple": json_text.is_simple_payload(payload, fields)},
        {"_parsed": F.when(~is_simple, json_text.parse_members(payload, subset))},
        text_cols,
        result_cols,
    ]


def values_or_defaults(
    fields: Fields, subset: Sequence[str] | None = None
) -> list[Column]:
    """Return the fields from ``with_parsed_fields`` by name, filling nulls with type defaults."""
    return [
        F.coalesce(
            get_parsed_field(name), json_text.default_for_type(fields[name])
        ).alias(name)
        for name in subset or fields
    ]


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns while blocking predicate pushdown from later filters.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each payload several times. Filters on a generator's output aren't pushed down.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def parse_envelopes(
    envelopes: DataFrame, fields: Fields, insert_time: datetime | None = None
) -> DataFrame:
    """Parse envelopes into typed rows: ``insert_time`` if given, the fields, ``wf_key``, ``wf_id``.

    Missing or unparseable fields get their type's default, so no field is null and no row is dropped.
    """
    time_cols = (
        []
        if insert_time is None
        else [timestamp_ntz_literal(insert_time).alias("insert_time")]
    )
    parsed = with_parsed_fields(envelopes, fields)
    return parsed.select(*time_cols, *values_or_defaults(fields), "wf_key", "wf_id")


def parse_envelopes_strict(envelopes: DataFrame, fields: Fields) -> DataFrame:
    """Add a ``typed`` struct of parsed fields and a rejection ``reason`` to each envelope.

    The reason is ``malformed``, ``bad_<field>`` for the first missing or unparseable field, or null.
    """
    values = [get_parsed_field(name).alias(name) for name in fields]
    reason = F.when(~F.col(WELL_FORMED), "malformed")
    for name in fields:
        reason = reason.when(F.col("typed")[name].isNull(), f"bad_{name}")
    parsed = with_parsed_fields(envelopes, fields).withColumn(
        "typed", F.struct(*values)
    )
    return select_with_pushdown_barrier(
        parsed, *envelopes.columns, "typed", reason.alias("reason")
    )
