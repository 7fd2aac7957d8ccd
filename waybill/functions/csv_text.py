"""Column expressions for splitting CSV lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes.

    ``from_csv`` pads or truncates a line to fit its schema, so it can't report the field count.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. Return null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, content).otherwise(field)
