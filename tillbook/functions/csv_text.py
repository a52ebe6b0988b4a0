"""Parse CSV stored in a string column into records and fields, and map fields to columns by header.

Double-quoted fields may contain commas, line breaks and escaped (doubled) quotes. All quantifiers
are possessive, so matching never backtracks and long fields cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?=[^\r\n]|\r(?!\n)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def records(content: Column) -> Column:
    """Split file content into records, including the header. Line endings and empty lines are dropped."""
    body = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(record: Column) -> Column:
    """Parse a header record into trimmed, lowercase column names."""
    return F.transform(parse_fields(record), lambda name: F.lower(F.trim(name)))


def column_positions(header: str, columns: Sequence[str]) -> str:
    """Return SQL for the zero-based index of each column's first occurrence in the header, or -1 if missing."""
    positions = ", ".join(
        f"CAST(array_position({header}, '{name}') AS int) - 1" for name in columns
    )
    return f"array({positions})"


def project_columns(values: str, positions: str, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that select ``columns`` from a record's values. Empty or missing fields become null."""
    return [
        f"nullif(get({values}, {positions}[{index}]), '') AS {name}"
        for index, name in enumerate(columns)
    ]
