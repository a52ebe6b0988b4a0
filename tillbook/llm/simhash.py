"""Near-duplicate detection using SimHash and exact, tiled fingerprint comparison.

Two fingerprints whose popcounts differ by more than the Hamming distance threshold cannot match.
Distinct fingerprints are therefore tiled by popcount, and only tiles with close popcounts are
compared, using XOR and popcount. This pruning produces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import row_sums
from tillbook.llm.components import find_component_minimums
from tillbook.llm.hashing import xxh64
from tillbook.llm.stored import join_lookup, materialize, workspace
from tillbook.llm.tasks import Columns, add_text_columns, unnest_columns, nest_columns
from tillbook.llm.tiles import link_in_tiles, iter_row_slices
from tillbook.llm.words import WordOffsets, shingle_ranges
from tillbook.operators.rows import summarize

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints match at a Hamming distance of at most ``max_distance``. Lane and tile sizes only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    lane_size: int = 16_384
    tile_size: int = 16_384


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = WordOffsets(texts, lower=True)
    data, offsets = words.spaced
    starts, stops, shingle_offsets = shingle_ranges(
        words.bounds[:-1], words.bounds[1:], shingle_words
    )
    hashes = xxh64(data, offsets[starts], offsets[stops] - 1, SHINGLE_SEED)
    fingerprint_halves = np.zeros((len(texts), 2), np.uint32)
    for bit in range(32):
        # Count this bit in both 32-bit halves of the hashes with a single sum.
        bit_counts = (
            row_sums((hashes >> bit) & 0x1_0000_0001, shingle_offsets, np.uint64)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        fingerprint_halves |= (
            bit_counts > np.diff(shingle_offsets)[:, None] // 2
        ).astype(np.uint32) << bit
    return {"fingerprint": fingerprint_halves.view(np.int64).ravel()}


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` for each ``text``: the bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts with no words get fingerprint zero.
    """
    return add_text_columns(
        documents,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def _lsh_bands_sql(n_fingerprints: int, settings: SimHashSettings) -> str:
    """Build the SQL expression for a fingerprint's LSH bucket keys.

    Matching fingerprints agree on at least one of ``max_distance + 1`` bands, so they share a bucket
    and buckets can be tiled independently. Work within a bucket is quadratic, so more bits are taken
    from each band as the corpus grows to keep bucket sizes near ``lane_size``.
    """
    n_bands = settings.max_distance + 1
    key_bits = min(
        64 // n_bands, math.ceil(math.log2(max(n_fingerprints / settings.lane_size, 1)))
    )
    if 2**key_bits <= n_bands:
        return "array(0L)"
    keys = (
        f"(shiftright(member, {64 // n_bands * i}) & {2**key_bits - 1}) * {n_bands} + {i}"
        for i in range(n_bands)
    )
    return f"array({', '.join(keys)})"


def _within_hamming_distance(
    left: pa.StructArray, right: pa.StructArray, distance: int
) -> Iterator[np.ndarray]:
    left_fingerprints, right_fingerprints = (
        tile.field("member").to_numpy().view(np.uint64) for tile in (left, right)
    )
    for row_slice in iter_row_slices(left, right):
        yield np.bitwise_count(
            left_fingerprints[row_slice, None] ^ right_fingerprints
        ) <= distance


def group_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id``, the connected component's minimum ``doc_id``, to materialized rows with a ``fingerprint``."""
    with workspace(fingerprints_df.sparkSession) as materialize_temp:
        distinct = materialize_temp(
            summarize(
                fingerprints_df,
                ["fingerprint AS member"],
                place="min(doc_id)",
                copies="count(*)",
            )
        )
        members_df = distinct.frame.selectExpr(
            f"explode({_lsh_bands_sql(distinct.rows, settings)}) AS bucket",
            "bit_count(member) AS level",
            "struct(member) AS item",
        )
        edges_df = link_in_tiles(
            members_df,
            partial(_within_hamming_distance, distance=settings.max_distance),
            materialize_temp,
            tile_size=settings.tile_size,
            partner_levels=f"sequence(level, level + {settings.max_distance})",
        )
        components = materialize(
            find_component_minimums(distinct.frame, edges_df, materialize_temp)
        )
    nested_df = nest_columns(
        fingerprints_df, "doc_id", F.col("fingerprint").alias("member")
    )
    joined_df = join_lookup(
        nested_df, components, ["member"], "left", spread_by="doc_id"
    )
    return unnest_columns(
        joined_df, F.coalesce("place", "doc_id").alias("component_id")
    )


def _group_document_versions(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    versions_df = documents.selectExpr("doc_id", "xxhash64(text) AS version", "text")
    return group_fingerprints(
        materialize(
            add_fingerprints(versions_df, settings.shingle_words).drop("text")
        ).frame,
        settings,
    )


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each input row.

    Texts are never truncated. Null and empty texts get fingerprint zero and are matched normally.
    Duplicate rows are preserved. Rows with a null id are matched but never represent a group, so a
    group containing only null ids has a null ``component_id``. Other columns are ignored, and empty
    input produces an empty result.
    """
    return _group_document_versions(documents, settings).drop("version")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep rows whose ``doc_id`` equals their ``component_id`` in ``near_duplicate_groups``, preserving all columns."""
    components_df = _group_document_versions(documents, settings)
    duplicates = materialize(
        components_df.filter("NOT doc_id <=> component_id")
        .select("doc_id", "version")
        .distinct()
    )
    nested_df = nest_columns(documents, "doc_id", F.xxhash64("text").alias("version"))
    return unnest_columns(
        join_lookup(nested_df, duplicates, ["doc_id", "version"], "anti")
    )
