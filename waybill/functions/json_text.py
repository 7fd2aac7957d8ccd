"""Parse and serialize JSON payloads.

A payload is *well-formed* if it is exactly one JSON object. ``from_json`` alone can't validate this
because it ignores trailing content and recovers from some errors. The payload is therefore parsed
as the first element of an array, followed by an end marker. The marker is the second element only
if the payload terminates correctly, and the corrupt record column captures any parse error. The
marker contains the payload's own digest, so the payload can't forge it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import (
    EPOCH,
    TIME_PATTERN,
    is_full_match,
    parse_integer,
    parse_time,
    timestamp_ntz_literal,
    format_timestamp,
)
from waybill.model import Fields, FieldType

_END_MARKER = "end of payload"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_MAYBE_REFORMATTED_PATTERN = r'0|-?[0-9]++\.[0-9E-]++|"-?Infinity"|(?s:[\[{].*+)'
_UP_TO_NEXT_NUMBER = rf'\G((?:"{_STRING_CONTENT}"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_SIMPLE_VALUE_PATTERNS = {
    FieldType.INTEGER: "(?:-?[1-9][0-9]*+|0)",
    FieldType.TIME: f'"{TIME_PATTERN}"',
    FieldType.TEXT: r'"[^"\\\x00-\x1f]*+"',
}


def is_simple_payload(payload: Column, fields: Fields) -> Column:
    """Check that the payload has exactly these fields, in order, correctly typed and with no escapes.

    Nearly all machine-generated rows have this form, so their fields can be read without a parser.
    """
    members_pattern = ",".join(
        f'"{name}":{_SIMPLE_VALUE_PATTERNS[field_type]}'
        for name, field_type in fields.items()
    )
    return is_full_match(payload, rf"\{{{members_pattern}\}}")


def extract_simple_field(payload: Column, fields: Fields, name: str) -> Column:
    """Extract a field from a payload that passes ``is_simple_payload``; null if out of range."""
    if fields[name] is FieldType.INTEGER:
        start = f'"{name}":'
        end = "}" if name == list(fields)[-1] else ","
    else:
        start, end = f'"{name}":"', '"'
    text = F.substring_index(F.substring_index(payload, start, -1), end, 1)
    return text.try_cast(fields[name].sql_type)


def may_contain(payload: Column, text: str) -> Column:
    """Cheaply prefilter for keys or strings that decode to ``text``, with no false negatives."""
    return payload.contains(text) | payload.contains("\\")


def _digest(payload: Column) -> Column:
    """Return the payload's SHA-256 digest, used as a sentinel that the payload can't contain."""
    return F.sha2(payload, 256)


def _parse_with_end_marker(payload: Column, text: Column, element_type: str) -> Column:
    """Parse ``text`` (the original or transformed payload) followed by the payload's end marker."""
    marker = F.lit(f',{{"{_END_MARKER}":"'), _digest(payload), F.lit('"}')
    wrapped_json = F.concat(F.lit('{"items":['), text, *marker, F.lit("]}"))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return F.from_json(
        wrapped_json, f"items array<{element_type}>, error string", options
    )


def parse_members(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named members of any payload for ``is_well_formed`` and ``extract_member``."""
    members_ddl = ", ".join(f"`{name}` string" for name in (*names, _END_MARKER))
    return _parse_with_end_marker(payload, payload, f"struct<{members_ddl}>")


def get_members(parsed: Column) -> Column:
    """Return the members of a parsed payload. They are only valid if ``is_well_formed`` is true."""
    return F.get(parsed["items"], 0)


def is_well_formed(payload: Column, parsed: Column) -> Column:
    """Return whether the parsed payload is exactly one JSON object. Never null."""
    items = parsed["items"]
    has_end_marker = F.get(items, 1)[_END_MARKER].eqNullSafe(_digest(payload)) & (
        F.size(items) == 2
    )
    return parsed["error"].isNull() & get_members(parsed).isNotNull() & has_end_marker


def extract_member(
    payload: Column, parsed: Column, name: str, field_type: FieldType
) -> Column:
    """Return a member's string value, or its JSON text for other types; null if missing or null."""
    text = get_members(parsed)[name]
    if field_type is not FieldType.TEXT:
        return text
    return F.when(
        is_full_match(text, _MAYBE_REFORMATTED_PATTERN),
        _extract_raw_member(payload, name),
    ).otherwise(text)


def _extract_raw_member(payload: Column, name: str) -> Column:
    """Extract a member, preserving numeric literals that the parser would normalize (1.50, -0, 1e2).

    Numbers are converted to digest-prefixed strings before parsing and restored afterwards.
    """
    digest = _digest(payload)

    def unquote_numbers(text: Column) -> Column:
        # Serialized arrays and objects contain no raw control characters, so this sentinel is safe.
        with_sentinels = F.replace(text, F.concat(F.lit('"'), digest), F.lit("\x01"))
        return (
            F.when(text.startswith(digest), F.replace(text, digest))
            .when(
                text.contains(digest),
                F.regexp_replace(with_sentinels, r'\x01([^"]*+)"', "$1"),
            )
            .otherwise(text)
        )

    replacement = F.concat(F.lit('$1"'), digest, F.lit('$2"'))
    quoted_payload = F.regexp_replace(payload, F.lit(_UP_TO_NEXT_NUMBER), replacement)
    member = F.from_json(quoted_payload, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]
    # Wrap the member in an array so that it is parsed once rather than once per reference.
    return F.transform(F.array(member), unquote_numbers)[0]


def normalize_payload_shape(payload: Column) -> Column:
    """Normalize a payload by emptying its string values and truncating its numbers.

    Keys, value types and any syntax errors are preserved.
    """
    string_value = rf'("){_VALID_STRING_CONTENT}(")(?!\s*+:)'
    key_or_invalid_string = f'("{_STRING_CONTENT}"?)'
    trailing_digits = "(?<=[1-9])[0-9]++"
    pattern = f"{string_value}|{key_or_invalid_string}|{trailing_digits}"
    return F.regexp_replace(payload, pattern, "$1$2$3")


def parse_tagged(payload: Column) -> Column:
    """Parse a payload with an unknown schema for ``is_well_formed`` and ``decode_tagged_member``.

    Every string is prefixed with ``s`` so that a value's first character identifies its type.
    """
    tagged = F.regexp_replace(payload, f'"({_STRING_CONTENT}"?)', '"s$1')
    return _parse_with_end_marker(payload, tagged, "map<string, string>")


def decode_tagged_member(key: Column, value: Column) -> tuple[Column, Column]:
    """Return the name and JSON type of an entry in ``get_members(parse_tagged(payload))``."""
    first_char = F.substring(value, 1, 1)
    json_type = (
        F.when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return F.substr(key, F.lit(2)), json_type


def cast_to_field_type(text: Column, field_type: FieldType) -> Column:
    """Cast a member's text to its field type, returning null if it can't be parsed."""
    if field_type is FieldType.INTEGER:
        return parse_integer(text)
    return parse_time(text) if field_type is FieldType.TIME else text


def default_for_type(field_type: FieldType) -> Column:
    """Return the default for an unparseable value: 0, the epoch or an empty string."""
    if field_type is FieldType.TIME:
        return timestamp_ntz_literal(EPOCH)
    return F.lit(0 if field_type is FieldType.INTEGER else "")


def serialize_payload(fields: Fields) -> Column:
    """Serialize the columns in ``fields`` to a compact JSON object, omitting nulls."""
    members = [
        (
            format_timestamp(F.col(name)).alias(name)
            if field_type is FieldType.TIME
            else F.col(name)
        )
        for name, field_type in fields.items()
    ]
    return F.to_json(F.struct(*members))


def to_json_string_map(members: Mapping[str, Column]) -> Column:
    """Build a JSON object with values cast to strings, for audit rows and printed check results."""
    string_cols = [value.cast("string").alias(name) for name, value in members.items()]
    return F.to_json(F.struct(*string_cols), {"ignoreNullFields": "false"})
