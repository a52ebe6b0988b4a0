"""Tests for pivot-index embedding deduplication, with brute-force cosine similarity as the reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import components, with_conflicting_columns
from tests.rows import values
from tillbook.llm.embedding_dedup import PivotSettings, find_near_duplicate_vectors


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_high_recall_at_threshold_and_in_large_cluster_without_false_positives(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(1000, 64)))
    large_cluster = rotate_to_cosine(np.repeat(base[-1:], 800, axis=0), 0.985, rng)
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:400], 0.9501, rng),
            rotate_to_cosine(base[400:600], 0.9499, rng),
            large_cluster,
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)

    scaled_df = make_embeddings_df(
        spark, enumerate(vectors * rng.uniform(0.1, 9, (len(vectors), 1)))
    )
    _, n_links, component_ids, is_kept = np.array(
        values(
            find_near_duplicate_vectors(scaled_df, PivotSettings(tile_cells=1 << 16))
        )
    ).T
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[:400].mean() >= 0.95
    assert n_links[-800:].sum() >= 0.98 * adjacency[-800:].sum()
    assert (components(adjacency)[component_ids] == components(adjacency)).all()
    assert set(component_ids[-800:]) == {999}
    assert (is_kept == (component_ids == np.arange(len(vectors)))).all()


def test_invalid_vectors_are_unmatched_and_duplicates_are_clustered(
    spark, without_broadcasts
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ] * 2
    chain_vectors = [[np.cos(angle), np.sin(angle)] for angle in (2, 2.3, 2.6)]
    parallel_rows = [
        (20, [3, 4]),
        (21, [3, 4]),
        (21, [3, 4]),
        (22, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors + chain_vectors),
        *parallel_rows,
        (23, [3, 4, 0]),
        (24, [6, 8, 0.1]),
        (25, [-3, -4]),
    ]
    assert values(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_embeddings_df(spark, rows))
        )
    ) == [
        (None, 4, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(12, 1, 12, True), (13, 2, 12, False), (14, 1, 12, False)],
        *[
            (20, 4, 20, True),
            (21, 4, 20, False),
            (21, 4, 20, False),
            (22, 4, 20, False),
        ],
        *[(23, 1, 23, True), (24, 1, 23, False), (25, 0, 25, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(find_near_duplicate_vectors(make_embeddings_df(spark, []))) == []
