"""Bloom filters that select the few rows a join or window needs, so that the rest can skip the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.rows import summarize
from tillbook.sources.scratch import materialize, materialize_with_metrics

MAX_WORDS = 1 << 20
KEYS_PER_WORD = 4
# Above this many keys, the false positive rate is too high for the filter to be worth building.
MAX_USEFUL_KEYS = 16 * MAX_WORDS
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def key_hash(key_types: Mapping[str, str]) -> str:
    """Return SQL for a ``_hash`` of the key columns, cast to ``key_types`` so that it is consistent across tables."""
    return f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in key_types.items())}) AS _hash"


def _word_count(num_keys: int) -> int:
    return min(num_keys // KEYS_PER_WORD + 1, MAX_WORDS)


def bloom_filter_bytes(num_keys: int) -> int:
    """Return the size in bytes of a filter for ``num_keys`` keys, at two longs per row."""
    return 16 * _word_count(num_keys)


class BloomFilter:
    """A Bloom filter of about ``num_keys`` key ``hashes``, stored as a broadcast table of at most ``MAX_WORDS`` rows.

    It splits rows into ``candidates`` and ``others``. Rows with the same key always fall on the same side.
    """

    def __init__(self, hashes: DataFrame, num_keys: int, key_types: Mapping[str, str]):
        self._hash = key_hash(key_types)
        self._word = f"pmod(_hash, {_word_count(num_keys)})"
        self._words = materialize(
            summarize(
                hashes, [f"{self._word} AS _word"], _bits=f"bit_or({_BIT_MASK_SQL})"
            )
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter of the duplicate keys in ``df``. Only key hashes are shuffled to find them."""
        key_types = dict(df.select(*key).dtypes)
        duplicates = summarize(df, [key_hash(key_types)], copies="count(*)").filter(
            "copies > 1"
        )
        hashes, metrics = materialize_with_metrics(
            duplicates.select("_hash"), hashes="count(*)"
        )
        return cls(hashes, metrics["hashes"], key_types)

    def _side(self, df: DataFrame, comparison: str) -> DataFrame:
        hashed = df.selectExpr("*", self._hash)
        joined = hashed.join(
            F.broadcast(self._words), F.expr(f"{self._word} = _word"), "left"
        )
        return joined.filter(
            f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0)) {comparison} 0"
        ).selectExpr(*df.columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter: all true matches plus some false positives."""
        return self._side(df, "=")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._side(df, "<>")
