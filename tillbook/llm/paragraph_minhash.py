"""Find near-duplicate paragraphs with MinHash LSH. A paragraph is a line with at least one word.

Exact duplicates are collapsed first. Distinct paragraphs that collide in a band are verified by the exact
Jaccard similarity of their shingles, and the verified pairs form connected components. A bucket's members
are compared with its representative (the most frequent member), which resolves a large near-duplicate cluster
in linear time. Unmatched members are then compared with the whole bucket, in tiles, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_bytes, factorize, to_lists
from tillbook.llm.components import find_component_minimums
from tillbook.llm.corpus import DOCUMENT_KEY, Corpus
from tillbook.llm.stored import Materializer, join_lookup
from tillbook.llm.tasks import Columns, map_slices
from tillbook.llm.tiles import link_in_tiles
from tillbook.llm.words import WordOffsets, shingle_ranges
from tillbook.operators.rows import summarize

SHINGLES_PER_BATCH = 2048
_PARAGRAPHS_SCHEMA = "doc_id long, version long, first_word int, n_words int, member binary, bands array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH options. A pair at exactly ``min_similarity`` collides with probability at least ``min_recall``."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_recall: float = 0.99
    max_hashes: int = 48
    tile_shingles: int = 1 << 17

    @property
    def banding(self) -> tuple[int, int]:
        """The number of bands and hashes per band, preferring the longest bands to minimise false positives."""
        for hashes_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // hashes_per_band + 1):
                if (
                    1 - (1 - self.min_similarity**hashes_per_band) ** num_bands
                    >= self.min_recall
                ):
                    return num_bands, hashes_per_band
        raise ValueError("max_hashes is too small for this similarity and recall")


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, hashes_per_band: int
) -> np.ndarray:
    """Return one 64-bit key per MinHash signature band for each set of shingle hashes."""
    multipliers = np.random.PCG64(1).random_raw(
        (num_bands, hashes_per_band)
    ) | np.uint64(1)
    keys = np.zeros((num_bands, len(offsets) - 1), np.uint64)
    for key, band in zip(keys, multipliers):
        for multiplier in band:
            key[:] = (key ^ (key >> 29)) * multiplier + np.minimum.reduceat(
                shingles * multiplier, offsets[:-1]
            )
    return keys.T.view(np.int64)


def _compute_signatures(rows: pa.RecordBatch, settings: MinHashSettings) -> Columns:
    words = WordOffsets(rows["text"], lower=True)
    paragraph_offsets = np.unique(words.lines[1])
    starts = paragraph_offsets[:-1]
    stops = paragraph_offsets[1:]
    text_indices = words.text_of[paragraph_offsets[:-1]]
    shingle_starts, shingle_stops, shingle_offsets = shingle_ranges(
        starts, stops, settings.shingle_words
    )
    data, offsets = words.spaced
    return {name: rows[name].take(text_indices) for name in DOCUMENT_KEY} | {
        "first_word": starts - words.bounds[text_indices],
        "n_words": stops - starts,
        "member": list(
            map(
                xxhash.xxh3_128_digest,
                slice_bytes(data, offsets[starts], offsets[stops]),
            )
        ),
        "bands": to_lists(
            compute_band_keys(
                words.hash_ranges(shingle_starts, shingle_stops),
                shingle_offsets,
                *settings.banding,
            )
        ),
    }


def _compute_shingles(rows: pa.RecordBatch, shingle_words: int) -> Columns:
    words = WordOffsets(rows["text"], lower=True)
    paragraphs = rows["wanted"].flatten()
    starts = (
        words.bounds[pc.list_parent_indices(rows["wanted"])]
        + paragraphs.field("first_word").to_numpy()
    )
    shingle_starts, shingle_stops, shingle_offsets = shingle_ranges(
        starts, starts + paragraphs.field("n_words").to_numpy(), shingle_words
    )
    shingles = words.hash_ranges(shingle_starts, shingle_stops).view(np.int64)
    return {
        "member": paragraphs.field("member"),
        "shingles": to_lists(shingles, shingle_offsets),
    }


def _build_candidate_shingles(
    corpus: Corpus,
    candidates: DataFrame,
    shingle_words: int,
    materializer: Materializer,
) -> DataFrame:
    """Build shingle sets for candidate paragraphs only, because the sets are larger than the text."""
    locations = candidates.select("member", "place.*")
    candidates_by_doc = materializer(
        summarize(
            locations,
            DOCUMENT_KEY,
            wanted="collect_set(struct(member, first_word, n_words))",
        )
    )
    shingle_fn = partial(_compute_shingles, shingle_words=shingle_words)
    shingles = map_slices(
        corpus.texts_with(candidates_by_doc),
        shingle_fn,
        "member binary, shingles array<long>",
    )
    return materializer(
        shingles.withColumn("shingles", F.array_distinct("shingles"))
    ).frame


def _compare_shingle_sets(
    left: pa.StructArray, right: pa.StructArray, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield a mask of the pairs across two tiles whose Jaccard similarity is at least ``min_similarity``.

    Intersection sizes are computed as a product of incidence matrices over the shingles that both tiles share.
    """
    sets = pa.concat_arrays([left.field("shingles"), right.field("shingles")])
    sizes, rows = (
        pc.list_value_length(sets).to_numpy(),
        pc.list_parent_indices(sets).to_numpy(),
    )
    codes, unique_shingles = factorize(sets.flatten())
    left_counts, right_counts = (
        np.bincount(codes, side_mask, len(unique_shingles))
        for side_mask in (rows < len(left), rows >= len(left))
    )
    is_shared = np.minimum(left_counts, right_counts) > (1 if left is right else 0)
    rows, columns = (
        rows[is_shared[codes]],
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]],
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(SHINGLES_PER_BATCH, is_shared.sum() - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    yield intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    ) >= min_similarity


def _verify_candidate_pairs(
    candidates: DataFrame,
    shingles: DataFrame,
    settings: MinHashSettings,
    materializer: Materializer,
) -> DataFrame:
    representatives = materializer(
        summarize(candidates, ["bucket"], other="max(struct(copies, member)).member")
    )
    with_representative = join_lookup(
        candidates.select("bucket", "members", "member"),
        representatives,
        ["bucket"],
        spread_by="member",
    )
    pairs = (
        with_representative.filter("member != other")
        .select("member", "other")
        .distinct()
    )
    # A representative's shingles are joined to every other member. Adaptive query execution handles the skew.
    pairs = pairs.join(shingles.toDF("other", "theirs"), "other")
    overlaps = pairs.join(shingles, "member").selectExpr(
        "member",
        "other",
        "size(array_intersect(shingles, theirs)) AS common",
        "size(shingles) + size(theirs) AS both",
    )
    verified_pairs = materializer(
        overlaps.selectExpr("member", "other", "common / (both - common) AS similarity")
    ).frame
    verified_pairs = verified_pairs.filter(
        F.col("similarity") >= settings.min_similarity
    )

    # Level 1 is a representative and its matches, which are already connected and need no pairwise comparison.
    large_bucket_members = with_representative.filter("members > 2").join(
        verified_pairs, ["member", "other"], "left"
    )
    levels = materializer(
        large_bucket_members.selectExpr(
            "bucket", "member", "int(member = other OR similarity IS NOT NULL) AS level"
        )
    )
    unresolved_buckets = materializer(
        levels.frame.filter("level = 0").select("bucket").distinct()
    )
    members = join_lookup(
        levels.frame, unresolved_buckets, ["bucket"], spread_by="member"
    ).join(shingles, "member")
    fallback_pairs = link_in_tiles(
        materializer(
            members.selectExpr("bucket", "level", "struct(member, shingles) AS item")
        ).frame,
        partial(_compare_shingle_sets, min_similarity=settings.min_similarity),
        materializer,
        tile_size=settings.tile_shingles,
        item_size="greatest(size(item.shingles), 128)",
        partner_levels="if(level = 0, array(0, 1), array())",
    )
    return verified_pairs.select("member", "other").union(
        fallback_pairs.select("member", "other").distinct()
    )


def find_duplicate_paragraphs(
    corpus: Corpus, settings: MinHashSettings, materializer: Materializer
) -> DataFrame:
    """Return every paragraph in the corpus except the first occurrence in each connected component.

    A paragraph is identified by its document, ``first_word`` and ``n_words``. ``kept_in`` is the document
    containing the first occurrence.
    """
    paragraphs = materializer(
        map_slices(
            corpus.texts(),
            partial(_compute_signatures, settings=settings),
            _PARAGRAPHS_SCHEMA,
        )
    ).frame
    first_location_expr = "min(struct(doc_id, first_word, version, n_words))"
    unique_paragraphs = materializer(
        summarize(
            paragraphs,
            ["member"],
            place=first_location_expr,
            copies="count(*)",
            bands="first(bands)",
        )
    ).frame
    bucket_members = unique_paragraphs.selectExpr(
        "explode(bands) AS bucket", "member", "copies", "place"
    )
    buckets = materializer(
        summarize(bucket_members, ["bucket"], members="count(*)").filter("members > 1")
    )
    candidates = materializer(
        join_lookup(bucket_members, buckets, ["bucket"], spread_by="member")
    ).frame

    edges = _verify_candidate_pairs(
        candidates,
        _build_candidate_shingles(
            corpus, candidates, settings.shingle_words, materializer
        ),
        settings,
        materializer,
    )
    first_occurrences = materializer(
        find_component_minimums(unique_paragraphs, edges, materializer)
    )
    return (
        join_lookup(
            paragraphs, first_occurrences, ["member"], spread_by="doc_id, first_word"
        )
        .filter("doc_id != place.doc_id OR first_word != place.first_word")
        .selectExpr(*DOCUMENT_KEY, "first_word", "n_words", "place.doc_id AS kept_in")
    )
