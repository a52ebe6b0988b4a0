"""Near-duplicate vector detection using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the
inverted lists of the first few. Two vectors in the same list are candidates if their signatures share
enough pivots, and match if their exact cosine similarity meets the threshold. See Amato, Gennaro and
Savino, "MI-File: using inverted files for scalable approximate similarity search" (2014).

The number of pivots grows with the square root of the number of vectors, so the cost is O(n^1.5)
until ``max_pivots`` is reached, and O(n^2) beyond that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    offsets_to_row_indices,
    to_lists,
    to_matrix,
)
from tillbook.llm.components import find_component_minimums
from tillbook.llm.stored import MaterializedTable, join_lookup, materialize, workspace
from tillbook.llm.tasks import Columns, batch_udf_column
from tillbook.llm.tiles import link_in_tiles, iter_row_slices
from tillbook.operators.rows import summarize

# Maximum total number of elements in the pivot sample, regardless of vector dimension.
MAX_PIVOT_ELEMENTS = 1 << 24
SCORES_PER_BATCH = 1 << 21

_IS_VALID_EMBEDDING_SQL = "coalesce(forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false)"
_DIGEST_SQL = "concat(hex(xxhash64(1, embedding)), '-', hex(xxhash64(2, embedding)))"


@dataclass(frozen=True)
class PivotSettings:
    """Settings for the pivot-permutation index.

    At a cosine similarity of 0.95, the defaults give 99% recall with 1,000 pivots and 94% with ``max_pivots``.
    For a lower ``min_cosine``, increase ``listed`` or decrease ``min_shared``.
    """

    min_cosine: float = 0.95
    described: int = 16
    listed: int = 4
    min_shared: int = 5
    pivots_per_root: float = 4.0
    max_pivots: int = 65_536
    tile_cells: int = 1 << 20


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return float64 unit vectors, truncated or zero-padded to ``dim``. Prescaling avoids overflow and underflow."""
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    rows = offsets_to_row_indices(offsets)
    columns = np.arange(offsets[-1]) - offsets[rows]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _choose_pivots(distinct: MaterializedTable, settings: PivotSettings) -> np.ndarray:
    """Select pivots from a bounded random sample, pruned so that no vector can match two of them.

    Without pruning, a large cluster of near duplicates would supply many pivots that its members rank arbitrarily.
    """
    dim = distinct.frame.selectExpr("mode(size(embedding), true)").first()[0] or 1
    sample_size = math.ceil(
        min(
            settings.pivots_per_root * distinct.rows**0.5,
            settings.max_pivots,
            MAX_PIVOT_ELEMENTS / dim,
        )
    )
    sample_key = F.pmod(F.xxhash64("member"), F.lit(max(distinct.rows, 1)))
    sample = (
        distinct.frame.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "member")
        .limit(sample_size)
    )
    vectors = sample.select(F.slice("embedding", 1, dim)).toArrow()[0].combine_chunks()
    candidates = _normalize_vectors(vectors, dim).astype(np.float32)
    pivots, n_pivots = np.empty_like(candidates), 0
    for candidate in candidates:
        if not (pivots[:n_pivots] @ candidate >= 2 * settings.min_cosine**2 - 1).any():
            pivots[n_pivots] = candidate
            n_pivots += 1
    return pivots[:n_pivots]


def _rank_nearest_pivots(vectors: pa.Array, pivots: np.ndarray, top_k: int) -> Columns:
    top_k = min(top_k, len(pivots))
    batch_size = max(1, SCORES_PER_BATCH // len(pivots))
    rankings = []
    for start in range(0, len(vectors), batch_size):
        distances = (
            -_normalize_vectors(
                vectors[start : start + batch_size], pivots.shape[1]
            ).astype(np.float32)
            @ pivots.T
        )
        nearest = np.argpartition(distances, top_k - 1)[:, :top_k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        rankings.append(np.take_along_axis(nearest, order, axis=1))
    return {"pivots": to_lists(np.concatenate(rankings))}


def _find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, settings: PivotSettings
) -> Iterator[np.ndarray]:
    """Yield boolean masks of the verified matches between two tiles of the same inverted list.

    A pair that appears in several lists is counted only in the one with the lowest pivot id.
    """
    pivots = np.concatenate([to_matrix(tile.field("pivots")) for tile in (left, right)])
    pivot_codes, unique_pivots = factorize(pivots.ravel())
    pivot_codes = pivot_codes.reshape(pivots.shape)
    in_signature, in_earlier_list = np.zeros(
        (2, len(unique_pivots), len(right)), np.uint8
    )
    in_signature[pivot_codes[len(left) :].T, np.arange(len(right))] = 1
    in_earlier_list[
        pivot_codes[len(left) :, : settings.listed].T, np.arange(len(right))
    ] = 1
    in_earlier_list[unique_pivots >= left.field("pivot")[0].as_py()] = 0

    dim = len(left.field("embedding")[0])
    left_vectors, right_vectors = (
        _normalize_vectors(tile.field("embedding"), dim) for tile in (left, right)
    )
    for row_slice in iter_row_slices(left, right):
        left_codes = pivot_codes[: len(left)][row_slice]
        candidates = in_signature[left_codes].sum(axis=1, dtype=np.uint16) >= min(
            settings.min_shared, left_codes.shape[1]
        )
        candidates &= ~in_earlier_list[left_codes[:, : settings.listed]].any(axis=1)
        right_indices = np.flatnonzero(candidates.any(axis=0))
        candidates[:, right_indices] &= (
            left_vectors[row_slice] @ right_vectors[right_indices].T
            >= settings.min_cosine
        )
        yield candidates


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows found whose ``embedding`` has a cosine similarity of at least
    ``min_cosine``, computed in double precision; there are no false positives. ``component_id`` is the
    minimum id in the connected component, and ``kept`` flags the row with that id. Pivots come from a sample
    of at most ``max_pivots`` vectors, but every vector is indexed. Exact duplicates are indexed once.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, match nothing,
    and vectors of different dimensions never match. Duplicate rows match each other and get the same
    result. A null id never identifies a component and is not kept. Other columns are ignored, and
    empty input gives an empty result.
    """
    spark = embeddings.sparkSession
    keyed = embeddings.selectExpr(
        "vec_id",
        f"if({_IS_VALID_EMBEDDING_SQL}, {_DIGEST_SQL}, NULL) AS member",
        "embedding",
    )
    with workspace(spark) as materializer:
        distinct = materializer(
            summarize(
                keyed.filter("member IS NOT NULL"),
                ["member"],
                place="min(vec_id)",
                copies="count(*)",
                embedding="first(embedding)",
            )
        )
        pivots = spark.sparkContext.broadcast(_choose_pivots(distinct, settings))
        nearest = batch_udf_column(
            spark,
            lambda batch: _rank_nearest_pivots(
                batch["vector"], pivots.value, settings.described
            ),
            "pivots array<int>",
            vector=F.col("embedding"),
        )
        index = materializer(
            distinct.frame.withColumn("pivots", nearest["pivots"])
        ).frame
        postings = index.selectExpr(
            "*", f"explode(slice(pivots, 1, {settings.listed})) AS pivot"
        ).selectExpr(
            "shiftleft(bigint(size(embedding)), 32) + pivot AS bucket",
            "0 AS level",
            "struct(member, copies, pivot, pivots, embedding) AS item",
        )
        compare = partial(_find_similar_pairs, settings=settings)
        size_expr = "greatest(size(item.embedding), 256)"
        links = materializer(
            link_in_tiles(
                postings,
                compare,
                materializer,
                tile_size=settings.tile_cells,
                item_size=size_expr,
            )
        ).frame
        link_counts = links.select("member", "n_links").union(
            distinct.frame.selectExpr("member", "copies - 1")
        )
        degrees = summarize(
            link_counts.filter("n_links > 0"), ["member"], n_links="sum(n_links)"
        )
        components = materialize(
            find_component_minimums(distinct.frame, links, materializer).join(
                degrees, "member"
            )
        )
    return join_lookup(
        keyed.drop("embedding"), components, ["member"], "left", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(place, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(place, vec_id), false) AS kept",
    )
