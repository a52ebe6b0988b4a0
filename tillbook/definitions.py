"""Reference implementations in plain DuckDB SQL, used to validate the Spark results.

Each ``sql/<name>.sql`` file defines one result in terms of the raw tables and other SQL files.
``delivered_<name>`` computes ``<name>`` from the deltas, and ``merged_<name>`` from the silver
tables after the deltas are merged. These variants have their own files only where the inputs differ.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_VARIANT_PATTERN = re.compile(r"^(delivered_|merged_)?(\w+)$")
_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _is_defined(name: str) -> bool:
    return _VARIANT_PATTERN.match(name)[2] in _load_sql_files()


def _render_sql(name: str) -> str:
    if name in _load_sql_files():
        return _load_sql_files()[name]
    prefix, base_name = _VARIANT_PATTERN.match(name).groups()
    return _RELATION_PATTERN.sub(
        lambda match: (
            f"{match[1]} {prefix}{match[2]}" if _is_defined(match[2]) else match[0]
        ),
        _load_sql_files()[base_name],
    )


def resolve_steps(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
    steps: dict[str, str] = {}
    for _, dependency in _RELATION_PATTERN.findall(_render_sql(name)):
        if _is_defined(dependency):
            steps |= resolve_steps(dependency)
    return steps | {name: _render_sql(name)}


def build_statement(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from views named after the raw tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
