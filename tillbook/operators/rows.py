"""Row-level DataFrame helpers shared by most plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    grouped = df.groupBy(*map(F.expr, keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns, evaluating them only once.

    Predicate pushdown moves an ordinary filter below the projection and duplicates every expression
    it references. A generator is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(CASE WHEN {condition} THEN array(true) END) AS _kept"
    ).drop("_kept")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the SQL sort expressions in ``order_by``.

    Spark applies the one-row limit both before and after the shuffle, so each input partition sends
    only one row per key, regardless of the number of duplicates.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
