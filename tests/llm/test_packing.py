"""Tests for sequence packing: split points are optimal and the pieces reconstruct the documents."""

from __future__ import annotations

from itertools import accumulate, combinations, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    library_ids,
    sort_nulls_first,
    make_edge_case_rows,
    ids_to_bytes,
)
from tests.rows import values
from tillbook.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.sources.scratch import materialize


def pack(docs, **overrides):
    return pack_documents(
        docs,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=0,
        settings=PackingSettings(**overrides),
    )


@pytest.fixture(scope="module")
def pieces(odd):
    return materialize(pack(odd, shard_bytes=15_000))


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_match_brute_force_minimum_cost(candidates):
    penalties = dict(
        zip(
            accumulate(gap for gap, _ in candidates),
            (penalty for _, penalty in candidates),
        )
    )
    *inner_offsets, end_offset = penalties

    def compute_cost(splits) -> float:
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else float("inf")
            for a, b in pairwise(splits)
        )

    actual = find_optimal_splits(list(penalties), list(penalties.values()), 8)
    assert (actual[0], actual[-1]) == (0, end_offset)
    assert compute_cost(actual) == min(
        compute_cost([0, *splits, end_offset])
        for n in range(len(candidates))
        for splits in combinations(inner_offsets, n)
    )


def test_pieces_reconstruct_edge_case_documents_in_order(pieces):
    reconstructed = []
    for *_, doc_id, start, length, doc_tokens, ids in values(
        pieces,
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    ):
        if start == 0:
            reconstructed.append([doc_id, doc_tokens, b""])
        assert (*reconstructed[-1][:2], len(reconstructed[-1][2]), len(ids)) == (
            doc_id,
            doc_tokens,
            4 * start,
            4 * length,
        )
        reconstructed[-1][2] += ids
    expected_docs = (
        (doc_id, [*library_ids(BYTE_TOKENIZER, text), 0])
        for doc_id, text, *_ in sort_nulls_first(make_edge_case_rows())
    )
    assert reconstructed == [
        [doc_id, len(ids), ids_to_bytes(ids)] for doc_id, ids in expected_docs
    ]


def test_sequences_have_no_gaps_and_little_padding(pieces):
    expected = []
    for sequence_id, sequence_pieces in groupby(
        values(pieces, "sequence_id", "offset", "length", "ids"), lambda piece: piece[0]
    ):
        _, offsets, lengths, ids = zip(*sequence_pieces)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        expected.append(
            (
                sequence_id,
                sum(lengths),
                list(offsets),
                b"".join(ids) + ids_to_bytes([7] * (1024 - sum(lengths))),
            )
        )
    assert values(assemble_sequences(pieces, pad_id=7)) == expected
    assert max(row[1] for row in expected) <= 1024
    assert sum(row[1] for row in expected) >= 0.96 * 1024 * len(expected)


def test_packing_is_independent_of_partitioning(odd, pieces):
    assert values(pack(odd.repartition(7, "text"), shard_bytes=15_000)) == values(
        pieces
    )


def test_packing_shuffles_texts_once(odd, capsys):
    pack(odd.sparkSession.createDataFrame(odd.toArrow())).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_splits_prefer_document_then_sentence_boundaries(spark):
    docs = documents(
        spark, enumerate(["a b c d.", "a b. c d.", "a b c d e f. g h i j k l."])
    )
    actual = values(
        pack(docs, sequence_length=10), "sequence_id", "doc_id", "start", "length"
    )
    assert actual == [(0, 0, 0, 6), (1, 1, 0, 7), (2, 2, 0, 7), (3, 2, 7, 8)]


def test_empty_input_returns_no_pieces(nothing):
    assert values(pack(nothing)) == []
