"""Materialized intermediate tables with size statistics, and a size-aware lookup join."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tillbook.sources.files import join_path
from tillbook.sources.scratch import materialize_with_metrics, temporary_path

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32
SALT_BUCKETS = 1024


@dataclass(frozen=True)
class MaterializedTable:
    """A table written to shared storage, with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.bytes <= BROADCAST_BYTES


Materializer = Callable[[DataFrame], MaterializedTable]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        return f"16 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 0)"
    return (
        f"8 + coalesce(octet_length({expr}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )


def materialize(df: DataFrame, path: str | None = None) -> MaterializedTable:
    """Eagerly write ``df`` to ``path`` (the scratch directory by default), measuring its size in the same pass."""
    row_size_sql = " + ".join(
        _byte_size_sql(field.name, field.dataType) for field in df.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        df,
        path,
        compression=None,
        n="count(*)",
        size=f"sum({ROW_OVERHEAD_BYTES} + {row_size_sql})",
    )
    return MaterializedTable(materialized_df, metrics["n"], metrics["size"] or 0)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_path(spark) as temp_dir:
        yield lambda df: materialize(df, join_path(temp_dir, str(next(table_ids))))


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    Lookup tables of up to ``BROADCAST_BYTES`` are broadcast; larger ones use a shuffle join. For
    skewed keys, set ``spread_by`` to an expression that varies among rows with the same key. It is
    used to salt ``df``, and each lookup row is replicated only for the salt values that occur.
    """
    if lookup.is_small:
        return _join_null_safe(df, F.broadcast(lookup.frame), keys, how)
    if spread_by is None:
        return _join_null_safe(df, lookup.frame, keys, how)
    salted_df = df.withColumn(
        "salt", F.expr(f"pmod(xxhash64({spread_by}), {SALT_BUCKETS})")
    )
    salted_lookup_df = _join_null_safe(
        salted_df.select(*keys, "salt").distinct(), lookup.frame, keys, "inner"
    )
    return _join_null_safe(salted_df, salted_lookup_df, [*keys, "salt"], how).drop(
        "salt"
    )
