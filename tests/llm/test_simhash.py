"""Tests for SimHash against reference fingerprints and all-pairs Hamming distances."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    components,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    replace_word,
    split_words,
)
from tests.rows import values
from tillbook.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tillbook.sources.tables import create_literal_df


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def compute_expected_components(fingerprints: np.ndarray) -> np.ndarray:
    return components(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)


def test_edge_case_fingerprints_and_groups_match_brute_force(odd):
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    groups = compute_expected_components(fingerprints)
    min_doc_ids = [
        min(
            (i for i, g in zip(doc_ids, groups) if g == group and i is not None),
            default=None,
        )
        for group in groups
    ]
    assert values(near_duplicate_groups(odd)) == sort_nulls_first(
        zip(doc_ids, fingerprints.view(np.int64).tolist(), min_doc_ids)
    )


@pytest.mark.parametrize(
    "settings", [SimHashSettings(), SimHashSettings(lane_size=40, tile_size=10)]
)
def test_components_stay_connected_across_tiles_and_lanes(spark, settings):
    rng = Random(2)
    fingerprints = [0, 7, 15, 2**64 - 1, 2**64 - 16]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 1, 3, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = np.array(fingerprints, np.uint64)
    fingerprints_df = create_literal_df(
        spark,
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "doc_id bigint, fingerprint bigint",
    )
    assert values(
        group_fingerprints(fingerprints_df, settings), "doc_id", "component_id"
    ) == list(enumerate(compute_expected_components(fingerprints)))


def test_keeps_one_document_per_group_and_preserves_schema(spark, without_broadcasts):
    text = generate_prose("original", 3000)
    rows = [
        (5, text),
        (3, replace_word(text, 40, "other")),
        (9, text.upper()),
        (9, generate_prose(9, 50)),
        (1, None),
        (2, " "),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [*rows, (None, text), (None, generate_prose("alone", 50))])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.schema == corpus_df.schema
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, generate_prose("alone", 50)),
        rows[4],
        rows[1],
        rows[3],
    ]


def test_empty_corpus_returns_no_groups(nothing):
    assert values(near_duplicate_groups(nothing)) == []
