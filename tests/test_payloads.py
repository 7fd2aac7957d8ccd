"""Fuzz payload parsing against Python's JSON parser using thousands of mutated payloads."""

import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.sample_tables import EPOCH, TEXT_PAYLOADS, TIME_PAYLOADS
from tests.support import create_envelopes_df, collect_sorted_rows
from waybill.model import FieldType
from waybill.operators.payloads import parse_envelopes, parse_envelopes_strict
from waybill.queries.dataset import ID_TEXT_FIELDS, TIME_NUMBER_FIELDS
from waybill.reports.payloads import profile_schema_drift

DEFAULTS = {FieldType.INTEGER: 0, FieldType.TIME: EPOCH, FieldType.TEXT: ""}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_json(value):
    """Serialize to compact JSON, preserving the original formatting of numbers."""
    if isinstance(value, list):
        return f"[{','.join(map(as_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{as_json(k)}:{as_json(v)}' for k, v in value.items())}}}"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def read_field(text, name, field_type):
    value = (parse_json_object(text) or {}).get(name)
    if field_type is FieldType.TEXT:
        if value is None or isinstance(value, str):
            return value
        return as_json(value)
    if not isinstance(value, str):
        return None
    if field_type is FieldType.INTEGER:
        is_int64 = re.fullmatch("-?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        return int(value) if is_int64 else None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp
        if len(value) == 19 and timestamp.replace(tzinfo=None).isoformat(" ") == value
        else None
    )


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(1)
    seeds = [*TEXT_PAYLOADS, *TIME_PAYLOADS]
    seeds += [
        '{"id":-0,"value":1.50}',
        '{"id":1e3,"value":"1.50"}',
        '{"id":1,"value":-2E+999}',
    ]
    seeds += [
        '{"a:":"b:", "c1234" : 1020.5e10, "":false}',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
    ]
    seeds += [
        '{"id":1,"value":-0}',
        '{"id":1,"value":NaN}',
        '{"id":1},{"end of payload":""}',
    ]
    nested = [
        "[1.50, 1e2]",
        '{"a":0.12345678901234567890123}',
        "[1e400]",
        '[-0,"1.50"]',
        '"[1.0"',
    ]
    seeds += [f'{{"id":1,"value":{value}}}' for value in [*nested, r'"[\u0001x\""']]
    seeds += ['{"id":4,"value":"x"},{"end of payload":""}]} junk']
    corpus = set(seeds)
    for _ in range(6_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            char = rng.choice('"\\{}[],: 0-.e\né')
            text = (
                text[:pos] + char * rng.randint(0, 1) + text[pos + rng.randint(0, 1) :]
            )
        corpus.add(text)
    return sorted(corpus)


@pytest.fixture(scope="module")
def rows(spark, payloads):
    return create_envelopes_df(
        spark, [(n, f"stream {n}", "key", text) for n, text in enumerate(payloads)]
    )


@pytest.mark.parametrize("fields", [ID_TEXT_FIELDS, TIME_NUMBER_FIELDS])
def test_parsing_returns_field_values_or_defaults(rows, payloads, fields):
    actual = {
        payloads[row.wf_id]: [row.id, row.value]
        for row in parse_envelopes(rows, fields).collect()
    }
    for text in payloads:
        values = [
            (read_field(text, name, field_type), DEFAULTS[field_type])
            for name, field_type in fields.items()
        ]
        assert actual[text] == [
            default if v is None else v for v, default in values
        ], text


@pytest.mark.parametrize("fields", [ID_TEXT_FIELDS, TIME_NUMBER_FIELDS])
def test_strict_parsing_reports_first_error(rows, fields):
    for row in parse_envelopes_strict(rows, fields).collect():
        text = row.wf_data
        errors = ["malformed"] if parse_json_object(text) is None else []
        errors += [
            f"bad_{name}"
            for name, field_type in fields.items()
            if read_field(text, name, field_type) is None
        ]
        assert row.reason == next(iter(errors), None), text


def test_schema_drift_lists_every_field_with_its_type(rows, payloads):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (text, field, type_names.get(type(value), "null"))
        for text in payloads
        for field, value in (parse_json_object(text) or {}).items()
    )
    drift = collect_sorted_rows(
        profile_schema_drift(rows), "first_id", "field", "json_type"
    )
    actual = Counter(
        (payloads[wf_id], field, json_type) for wf_id, field, json_type in drift
    )
    assert (actual - expected, expected - actual) == ({}, {})


def test_large_payloads_are_not_truncated(spark):
    values = ["x" * 3_000_000, '"\\' * 500_000]
    texts = [
        json.dumps({"id": 1, "value": value}, separators=(",", ":")) for value in values
    ]
    df = create_envelopes_df(
        spark, [(1, "stream", "key", text) for text in [*texts, texts[1][:-4]]]
    )
    assert {row.value for row in parse_envelopes(df, ID_TEXT_FIELDS).collect()} == {
        *values,
        "",
    }
    assert collect_sorted_rows(profile_schema_drift(df), "field", "row_cnt") == [
        ("id", 2),
        ("value", 2),
    ]
