"""SQL expressions for UTC dates and hours, computed from epoch time to be independent of session settings."""

from __future__ import annotations

from datetime import date

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST({_floor_micros(timestamp, MICROS_PER_DAY)} DIV {MICROS_PER_DAY} AS int))"


def utc_hour(timestamp: str) -> str:
    """Return SQL for the UTC hour of ``timestamp`` (0 to 23)."""
    return f"CAST(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR} AS int)"


def utc_hour_start(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})"


def format_utc(timestamp: str, pattern: str) -> str:
    """Return SQL that formats ``timestamp`` in UTC using a Spark datetime pattern."""
    timestamp_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"to_csv(named_struct('clock', {timestamp_ntz}), map('timestampNTZFormat', '{pattern}'))"


def date_literal(day: date) -> str:
    """Return ``day`` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def month_index(day: str) -> str:
    """Return SQL for an index that increases by one per calendar month."""
    return f"(year({day}) * 12 + month({day}))"
