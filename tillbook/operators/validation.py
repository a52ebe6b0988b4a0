"""Declarative rules for casting and validating raw rows of string columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillbook.functions.parsing import trimmed
from tillbook.operators.key_filter import BloomFilter
from tillbook.operators.rows import first_per_key, filter_without_pushdown
from tillbook.schemas import TableSchema
from tillbook.sources.scratch import is_small

REASON = "_reject_reason"
RAW_TEXT = "_raw"
REASON_SEPARATOR = "; "
# SQL for a rejected row's reasons as an array.
REASON_LIST = f"split({REASON}, '{REASON_SEPARATOR}')"


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    if not expressions:
        return df
    return df.selectExpr(
        *(f"{expressions.get(name, name)} AS {name}" for name in df.columns)
    )


@dataclass(frozen=True)
class TableRules:
    """Rules for transforming a ``raw`` table into its ``silver`` table.

    Every raw column is trimmed first. ``readers`` holds the SQL that casts or defaults a column, and
    ``finishers`` the SQL that completes it from other typed columns. ``checks`` maps each reject reason
    to its failure condition; a null condition passes. ``additions`` are derived columns for valid rows.
    Columns that ``raw`` does not declare, such as a delivery date, are passed through.
    """

    raw: TableSchema
    silver: TableSchema
    readers: Mapping[str, str]
    checks: Mapping[str, str]
    finishers: Mapping[str, str] = field(default_factory=dict)
    additions: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The table's name in the raw, silver and quarantine layers."""
        return self.raw.name

    @property
    def tie_break(self) -> list[str]:
        """The sort columns for rows with the same key; the first row in ascending order is kept."""
        return [name for name in self.raw.columns if name not in self.raw.key]

    @property
    def quarantine(self) -> TableSchema:
        """The schema for rejected rows: typed values, reject reasons and the original raw text."""
        typed_ddl = ", ".join(
            f"{name} {self.silver.types[name]}" for name in self.raw.columns
        )
        raw_ddl = ",".join(f"{name}:string" for name in self.raw.columns)
        return TableSchema(
            self.name, f"{typed_ddl}, {REASON} string, {RAW_TEXT} struct<{raw_ddl}>"
        )

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Cast and validate every row, adding its reject reasons (empty if valid) and, if rejected, its raw text."""
        df = raw_df.selectExpr(
            "*", f"struct({', '.join(self.raw.columns)}) AS {RAW_TEXT}"
        )
        for expressions in (
            {name: trimmed(name) for name in self.raw.columns},
            self.readers,
            self.finishers,
        ):
            df = _replace_columns(df, expressions)
        reasons = ", ".join(
            f"CASE WHEN {condition} THEN '{reason}' END"
            for reason, condition in self.checks.items()
        )
        df = df.selectExpr(
            "*", f"concat_ws('{REASON_SEPARATOR}', {reasons}) AS {REASON}"
        )
        return _replace_columns(
            df, {RAW_TEXT: f"CASE WHEN {REASON} <> '' THEN {RAW_TEXT} END"}
        )

    def valid(self, checked_df: DataFrame) -> DataFrame:
        """Return the rows that passed validation, including those with duplicate keys."""
        derived = (f"{sql} AS {name}" for name, sql in self.additions.items())
        return filter_without_pushdown(checked_df, f"{REASON} = ''").selectExpr(
            f"* EXCEPT ({REASON}, {RAW_TEXT})", *derived
        )

    def rejected(self, checked_df: DataFrame) -> DataFrame:
        """Return the rows that failed validation, with their reject reasons and raw text."""
        return filter_without_pushdown(checked_df, f"{REASON} <> ''")

    def deduplicate(self, valid_df: DataFrame, *extra_keys: str) -> DataFrame:
        """Keep the first row in ``tie_break`` order for each combination of the table key and ``extra_keys``."""
        return first_per_key(valid_df, [*self.raw.key, *extra_keys], self.tie_break)

    def winners(self, checked_df: DataFrame) -> DataFrame:
        """Deduplicate the valid rows. Large inputs are eagerly scanned for duplicate keys, to shuffle only those."""
        valid_df = self.valid(checked_df)
        if is_small(checked_df):
            return self.deduplicate(valid_df)
        duplicate_filter = BloomFilter.of_repeats(checked_df, self.raw.key)
        deduplicated_df = self.deduplicate(duplicate_filter.candidates(valid_df))
        return duplicate_filter.others(valid_df).unionByName(deduplicated_df)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Cast, validate and deduplicate raw rows into silver rows. The result is independent of input order."""
        return self.deduplicate(self.valid(self.check(raw_df)))
