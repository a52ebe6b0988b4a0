"""SQL expressions that parse strings into typed values. Invalid input yields null instead of an error.

Expressions are SQL strings so that cleansing rules can be declared as plain data, without a SparkSession.
Spark's casts accept values that are invalid in an export (``1e2``, ``+5``, ``2024``, a trailing tab),
so input is validated against a regex before casting.
"""

from __future__ import annotations

# Accepted boolean, numeric and datetime formats. ``\z`` is used because ``$`` allows a trailing line break.
TRUE_VALUES = ("TRUE", "1", "YES", "Y")
FALSE_VALUES = ("FALSE", "0", "NO", "N")
INTEGER_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
DAY_FIRST_DATE_PATTERN = r"(\d\d)-(\d\d)-((?!0000)\d{4})"


def trimmed(text: str) -> str:
    """Trim surrounding spaces and convert empty strings to null. Tabs and other whitespace are preserved."""
    return f"CASE WHEN trim({text}) <> '' THEN trim({text}) END"


def flag(text: str) -> str:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    return f"CASE WHEN upper({text}) IN {TRUE_VALUES} THEN true WHEN upper({text}) IN {FALSE_VALUES} THEN false END"


def integer(text: str) -> str:
    """Parse a 32-bit integer from ASCII digits with an optional minus sign."""
    return (
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS int) END"
    )


def price(text: str) -> str:
    """Parse a plain decimal number and round it to cents using HALF_UP rounding."""
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({text} AS decimal(10,2)) END"


def instant(text: str) -> str:
    """Parse an ISO date with optional time and offset as a timestamp, defaulting to midnight and UTC."""
    with_offset = rf"""CASE
        WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}{TIME_PATTERN}{UTC_OFFSET_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}{TIME_PATTERN}\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}\z' THEN concat({text}, 'T00:00:00Z') END"""
    return f"try_cast({with_offset} AS timestamp)"


def null_if_year_out_of_range(timestamp: str) -> str:
    """Replace ``timestamp`` with null if it falls outside the years 1 to 9999 after conversion to UTC."""
    min_timestamp = "TIMESTAMP '0001-01-01 00:00:00Z'"
    max_timestamp = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"
    return f"CASE WHEN {timestamp} >= {min_timestamp} AND {timestamp} <= {max_timestamp} THEN {timestamp} END"


def calendar_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` or ``dd-MM-yyyy`` format."""
    iso_date = rf"""CASE
        WHEN {text} RLIKE r'^{ISO_DATE_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{DAY_FIRST_DATE_PATTERN}\z' THEN regexp_replace({text}, r'{DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')
        END"""
    return f"try_cast({iso_date} AS date)"
