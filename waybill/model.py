"""Data model of the exchange format and the stream specification.

An *envelope* is one row ``(wf_id, wf_name, wf_key, wf_data)`` with a JSON payload. A *delivery* is
all rows with one ``wf_id``, a *stream* all rows with one ``wf_name``, and a *packet* the data rows
that share ``wf_id``, ``wf_name`` and ``wf_key``. *Control rows* are sent in a dedicated stream and
form the manifest: an *announcement* declares each packet's size, and the *self-row* declares the
number of control rows in the delivery.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from waybill.errors import DefinitionError

# Exchange format constants that senders and control log consumers depend on.
CONTROL_STREAM = "_gp_exchange"
MANIFEST_TYPE = "OUT"
LOG_SENT = "GP_OUT"
LOG_LOADED = "CH_IN"

SOURCE_TABLE = "envelopes"
LOG_TABLE = "control_log"
QUARANTINE_TABLE = "quarantine"
OWN_TABLES = (SOURCE_TABLE, LOG_TABLE, QUARANTINE_TABLE)

PACKET_COLUMNS = ["wf_id", "wf_name", "wf_key"]
ENVELOPE_COLUMNS = [*PACKET_COLUMNS, "wf_data"]
ENVELOPE_SCHEMA = "wf_id bigint, wf_name string, wf_key string, wf_data string"
LOG_SCHEMA = (
    "insert_time timestamp_ntz, type string, wf_name string, cnt bigint, sum_len bigint, "
    "wf_data string, wf_key string, wf_id bigint"
)


class FieldType(StrEnum):
    """The data type a payload field is parsed as."""

    INTEGER = "integer"
    TIME = "time"
    TEXT = "text"

    @property
    def sql_type(self) -> str:
        return {"integer": "bigint", "time": "timestamp_ntz", "text": "string"}[
            self.value
        ]


class LoadMode(StrEnum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    FULL_REPLACE = "full_replace"
    REPLACE_PARTITIONS = "replace_partitions"
    REPLACE_KEYS = "replace_keys"
    UPSERT_LATEST = "upsert_latest"


Fields = Mapping[str, FieldType]

# Payload schemas of control rows and audit rows, with fields in serialization order.
MANIFEST_FIELDS: Fields = {
    "type": FieldType.TEXT,
    "wf_name": FieldType.TEXT,
    "wf_key": FieldType.TEXT,
    "cnt": FieldType.INTEGER,
    "sum_len": FieldType.INTEGER,
    "min_len": FieldType.INTEGER,
    "max_len": FieldType.INTEGER,
    "time": FieldType.TEXT,
}
AUDIT_FIELDS: Fields = {
    "min_len": FieldType.INTEGER,
    "max_len": FieldType.INTEGER,
    "time": FieldType.INTEGER,
}


def validate_identifier(name: str, label: str) -> str:
    """Return ``name`` if it can name a table, column or directory in any catalog or file system."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise DefinitionError(
            f"{label} {name!r} must be a letter followed by letters, digits or _"
        )
    return name


def format_run_name(run_time: datetime) -> str:
    """Return a run's directory name. Runs are identified by their start time, to the second."""
    return f"{run_time:%Y%m%dT%H%M%S}"


def _parse_enum(enum_cls: type[StrEnum], value: str, label: str):
    try:
        return enum_cls(value)
    except ValueError:
        raise DefinitionError(
            f"unknown {label} {value!r}; use {', '.join(enum_cls)}"
        ) from None


@dataclass(frozen=True)
class StreamSpec:
    """Configuration for parsing and loading one stream, validated on construction.

    Attributes:
        name: The stream's ``wf_name``.
        target: Name of the table that the typed rows are written to.
        fields: Payload fields to parse, ideally in the order the sender writes them. The first is
            the row id, which the target's files are sorted by.
        mode: How existing rows in the target are handled.
        key: The columns to match on in the replace and upsert modes.
        buckets: Maximum number of bucket directories for a target that is replaced by key or
            upserted. A load rewrites only the affected buckets. Defaults to one per day for
            business dates and timestamps, 1,024 for integers and 64 for other strings. Like
            ``keys_per_bucket``, it can't be changed once the table exists.
        keys_per_bucket: Number of consecutive values of an integer key that share a bucket.
        max_unmerged: Number of consecutive upserts that may just append row versions before one
            merges them all. Increase it when the target is much larger than a batch.
        check_input: Reject the stream unless every packet has its announced row count.
        check_output: Write audit rows only if the latest delivery was fully loaded into the target.
        release_source: Remove the stream from the source once it is audited.
    """

    name: str
    target: str
    fields: Fields
    mode: LoadMode
    key: Sequence[str] = ("wf_key",)
    buckets: int | None = None
    keys_per_bucket: int = 65_536
    max_unmerged: int = 0
    check_input: bool = True
    check_output: bool = True
    release_source: bool = True

    def __post_init__(self) -> None:
        fields = {
            validate_identifier(name, "field"): _parse_enum(
                FieldType, field_type, "field type"
            )
            for name, field_type in self.fields.items()
        }
        key = (self.key,) if isinstance(self.key, str) else tuple(self.key)
        object.__setattr__(self, "fields", fields)
        object.__setattr__(self, "mode", _parse_enum(LoadMode, self.mode, "load mode"))
        object.__setattr__(self, "key", key)

        if validate_identifier(self.target, "target").lower() in OWN_TABLES:
            raise DefinitionError(f"{self.target} is one of the exchange's own tables")
        column_names = [
            name.lower() for name in ("insert_time", *ENVELOPE_COLUMNS, *fields)
        ]
        if self.name == CONTROL_STREAM:
            raise DefinitionError(
                f"{CONTROL_STREAM} carries the manifests and can't have a loader"
            )
        if not fields or len(set(column_names)) < len(column_names):
            raise DefinitionError(
                f"{self.name} needs fields whose names no other column has"
            )
        if not key or not set(key) <= {*fields, "wf_key", "wf_id"}:
            raise DefinitionError(
                f"the key of {self.name} must name fields, wf_key or wf_id"
            )
        if self.mode is LoadMode.REPLACE_PARTITIONS and len(key) > 1:
            raise DefinitionError(f"{self.name} can be partitioned by one column only")
        if (self.buckets is not None and self.buckets < 1) or self.keys_per_bucket < 1:
            raise DefinitionError(
                f"{self.name} needs at least one bucket of at least one key"
            )

    def require_mode(self, *modes: LoadMode) -> None:
        """Raise ``DefinitionError`` unless the stream uses one of ``modes``."""
        if self.mode not in modes:
            raise DefinitionError(
                f"this needs the mode {' or '.join(modes)} for {self.name}"
            )

    @property
    def schema(self) -> str:
        """The target table's schema as a DDL string."""
        fields_ddl = ", ".join(
            f"`{name}` {dtype.sql_type}" for name, dtype in self.fields.items()
        )
        return f"insert_time timestamp_ntz, {fields_ddl}, wf_key string, wf_id bigint"

    @property
    def id_field(self) -> str:
        return next(iter(self.fields))

    @property
    def version_order(self) -> list[str]:
        """The columns that determine the latest row for a key, in order of precedence."""
        order_cols = ["wf_id", "insert_time", "wf_key", *self.fields]
        return [name for name in order_cols if name not in self.key]


def validate_unique_streams(streams: Sequence[StreamSpec]) -> list[StreamSpec]:
    """Return ``streams`` after checking that their names and targets are unique."""
    names = {spec.name for spec in streams}
    targets = {spec.target.lower() for spec in streams}
    if not len(names) == len(targets) == len(streams):
        raise DefinitionError("every stream needs a name and a target of its own")
    return list(streams)
