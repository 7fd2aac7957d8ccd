from dataclasses import replace

import pytest

from waybill import DefinitionError, FieldType, LoadMode, StreamSpec
from waybill.model import CONTROL_STREAM, validate_unique_streams

ORDERS = StreamSpec(
    "orders", "orders", {"id": "integer", "note": "text"}, "upsert_latest", "id"
)


def test_stream_spec_normalizes_string_arguments():
    assert ORDERS.mode is LoadMode.UPSERT_LATEST
    assert ORDERS.fields["note"] is FieldType.TEXT
    assert ORDERS.key == ("id",)
    assert ORDERS.version_order == ["wf_id", "insert_time", "wf_key", "note"]


@pytest.mark.parametrize(
    "fault",
    [
        {"mode": "merge"},
        {"fields": {"id": "float"}},
        {"fields": {}},
        {"fields": {"id": "integer", "WF_KEY": "text"}},
        {"key": "missing"},
        {"key": ()},
        {"target": "../elsewhere"},
        {"target": "control_log"},
        {"name": CONTROL_STREAM},
        {"buckets": 0},
        {"mode": "replace_partitions", "key": ("wf_key", "id")},
    ],
    ids=str,
)
def test_rejects_invalid_stream_spec(fault):
    with pytest.raises(DefinitionError):
        replace(ORDERS, **fault)


def test_two_streams_cannot_share_a_target():
    with pytest.raises(DefinitionError):
        validate_unique_streams(
            [ORDERS, replace(ORDERS, name="returns", target="ORDERS")]
        )
