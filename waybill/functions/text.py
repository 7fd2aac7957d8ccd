"""Strict conversions between strings and typed values.

Spark's casts tolerate spaces, signs and partial dates. Each parser here accepts a single format and
returns null for anything else. None of these functions depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(is_full_match(text, pattern), text.try_cast(sql_type))


def parse_integer(text: Column, allow_plus: bool = False) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus (or plus, if ``allow_plus``)."""
    return _cast_if_matches(
        text, "[+-]?[0-9]++" if allow_plus else "-?[0-9]++", "bigint"
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, _DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return _cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def format_date(timestamp: Column) -> Column:
    """Format the date part of a timestamp as ``YYYY-MM-DD``."""
    return timestamp.cast("date").cast("string")


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``. ``date_format`` would shift timestamps in a DST gap."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would apply the Python process's time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark always treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"
