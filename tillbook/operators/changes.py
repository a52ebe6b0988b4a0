"""Change sets: the rows removed from and added to a keyed table. An update is a removal plus an addition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.key_filter import (
    MAX_USEFUL_KEYS,
    BloomFilter,
    bloom_filter_bytes,
    key_hash,
)
from tillbook.operators.rows import first_per_key, summarize, union_all
from tillbook.sources.scratch import is_small, materialize

CHANGE = "change"
ADDED = "added"
REMOVED = "removed"
SIGN = f"IF({CHANGE} = '{ADDED}', 1, -1)"

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64


class KeySet:
    """The keys affected by a batch, used to filter much larger tables.

    The size of the distinct keys is estimated once. Up to ``MAX_BROADCAST_BYTES`` they are broadcast and
    the table is only scanned. Above that, the join shuffles the rows that pass a Bloom filter on the keys.
    Because the join is null-safe, it does not share its partitioning with an adjacent aggregation, so
    adaptive query execution can still split a skewed key.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        self._given = rows.select(*columns)
        self.rows = self._given.distinct()
        self._matches = " AND ".join(f"{name} <=> _wanted_{name}" for name in columns)

    @cached_property
    def _count_and_width(self) -> tuple[int, float | None]:
        columns = self.rows.columns
        string_casts = ", ".join(f"CAST({name} AS string)" for name in columns)
        width = (
            f"avg({ROW_OVERHEAD_BYTES} + octet_length(concat_ws('', {string_casts})))"
        )
        return tuple(
            self._given.selectExpr(
                f"approx_count_distinct(xxhash64({', '.join(columns)}))", width
            ).first()
        )

    @property
    def _is_small(self) -> bool:
        count, width = self._count_and_width
        return count * (width or 0) <= MAX_BROADCAST_BYTES

    @cached_property
    def _filter(self) -> BloomFilter | None:
        (count, _), key_types = self._count_and_width, dict(self._given.dtypes)
        if (
            self._is_small
            or count > MAX_USEFUL_KEYS
            or bloom_filter_bytes(count) > MAX_BROADCAST_BYTES
        ):
            return None
        return BloomFilter(
            self._given.selectExpr(key_hash(key_types)), count, key_types
        )

    @property
    def _keys(self) -> DataFrame:
        keys = self.rows.selectExpr(
            *(f"{name} AS _wanted_{name}" for name in self.rows.columns)
        )
        return F.broadcast(keys) if self._is_small else keys

    def pick_few(self, rows: DataFrame) -> DataFrame:
        """Like ``pick``, optimized for mostly new keys. A large key set is first joined to only the key columns."""
        if self._is_small:
            return self.pick(rows)
        columns = self.rows.columns
        return KeySet(materialize(self.pick(rows.select(*columns))), *columns).pick(
            rows
        )

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the set (left semi join)."""
        candidates = self._filter.candidates(rows) if self._filter else rows
        return candidates.join(self._keys, F.expr(self._matches), "left_semi")

    def pick_at_least(self, rows: DataFrame) -> DataFrame:
        """Like ``pick``, without a shuffle. A large key set allows false positives, the same ones in every table."""
        if self._is_small:
            return self.pick(rows)
        return self._filter.candidates(rows) if self._filter else rows

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the set (left anti join)."""
        candidates = self._filter.candidates(rows) if self._filter else rows
        unmatched = candidates.join(self._keys, F.expr(self._matches), "left_anti")
        return (
            self._filter.others(rows).unionByName(unmatched)
            if self._filter
            else unmatched
        )


def compact_changes(change_sets: Iterable[DataFrame]) -> DataFrame:
    """Merge a table's successive change sets into one, dropping additions and removals that cancel out."""
    changes = union_all(change_sets)
    columns = [name for name in changes.columns if name != CHANGE]
    net_changes = summarize(changes, columns, _balance=f"sum({SIGN})").filter(
        "_balance <> 0"
    )
    return net_changes.selectExpr(
        *columns, f"IF(_balance > 0, '{ADDED}', '{REMOVED}') AS {CHANGE}"
    )


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the change set that turns ``old`` into ``new``, excluding rows present in both."""
    return compact_changes(
        [old.withColumn(CHANGE, F.lit(REMOVED)), new.withColumn(CHANGE, F.lit(ADDED))]
    )


def compute_upsert_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the change set of an upsert that keeps the first row per non-null key by the ``order_by`` SQL expressions.

    Ties keep the ``target`` row, so the upsert is idempotent. When ``source`` is large, rows whose key
    is unique across both inputs are inserted without being shuffled.
    """
    if is_small(source):
        return _find_upsert_rows(target, source, key, order_by)
    target = materialize(target)
    duplicate_filter = BloomFilter.of_repeats(
        union_all(df.select(*key) for df in (source, target)), key
    )
    inserts = duplicate_filter.others(source).selectExpr(
        *target.columns, f"'{ADDED}' AS {CHANGE}"
    )
    return inserts.unionByName(
        _find_upsert_rows(target, duplicate_filter.candidates(source), key, order_by)
    )


def _find_upsert_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    def prepare_join_side(rows: DataFrame, prefix: str) -> DataFrame:
        row_struct, rank_struct = (
            f"struct({', '.join(fields)})" for fields in (target.columns, order_by)
        )
        return rows.selectExpr(
            *key, f"{row_struct} AS {prefix}_row", f"{rank_struct} AS {prefix}_rank"
        )

    return (
        prepare_join_side(first_per_key(source, key, order_by), "new")
        .join(prepare_join_side(target, "old"), list(key), "left")
        .filter("old_row IS NULL OR new_rank < old_rank")
        .selectExpr(
            f"explode(map('{ADDED}', new_row, '{REMOVED}', old_row)) AS ({CHANGE}, row)"
        )
        .filter("row IS NOT NULL")
        .select("row.*", CHANGE)
    )


def apply_removals(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop the ``rows`` removed by a change set that was computed against them."""
    return KeySet(removed_rows(changes), *key).drop(rows)


def removed_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that a change set removes."""
    return changes.filter(f"{CHANGE} = '{REMOVED}'").drop(CHANGE)


def added_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that a change set adds."""
    return changes.filter(f"{CHANGE} = '{ADDED}'").drop(CHANGE)


def with_change_type(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label the current ``rows`` as inserted, updated or unchanged, based on an already applied change set."""
    change_types = summarize(
        changes, key, change_type="IF(count(*) = 1, 'inserted', 'updated')"
    )
    changed_keys = KeySet(changes, *key)
    changed_rows = changed_keys.pick(rows).join(change_types, list(key), "left")
    labelled = changed_keys.drop(rows).unionByName(
        changed_rows, allowMissingColumns=True
    )
    return labelled.selectExpr(
        *rows.columns, "coalesce(change_type, 'unchanged') AS change_type"
    )
