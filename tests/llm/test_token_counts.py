"""Tests for the token length histogram against per-document token counts."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import library_ids, make_edge_case_rows
from tests.rows import values
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tillbook.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="module")
def lengths() -> np.ndarray:
    return np.array(
        [len(library_ids(BYTE_TOKENIZER, row[1])) for row in make_edge_case_rows()]
    )


@pytest.fixture(scope="module")
def histogram(odd):
    return length_histogram(odd, tokenizer_file(BYTE_TOKENIZER))


def test_histogram_has_suffix_sums_for_each_length(histogram, lengths):
    def compute_expected_row(n: int) -> tuple:
        suffix_sums = [(lengths > n).sum(), lengths[lengths > n].sum()]
        totals = [len(lengths), lengths.sum()]
        return (
            n,
            (lengths == n).sum(),
            *suffix_sums,
            *totals,
            (lengths <= n).mean(),
            lengths.clip(max=n).sum(),
        )

    assert values(histogram) == list(map(compute_expected_row, np.unique(lengths)))


def test_quantiles_are_exact(histogram, lengths):
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert values(length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, expected)
    )


def test_truncated_totals_support_arbitrary_context_limits(histogram, lengths):
    limits = [*range(0, 400), 4096, 10**9]
    assert values(truncated_totals(histogram, limits)) == [
        (
            n,
            (lengths > n).sum(),
            lengths.clip(max=n).sum(),
            (lengths - n).clip(min=0).sum(),
        )
        for n in limits
    ]


def test_empty_corpus_returns_empty_histogram(nothing):
    assert values(length_histogram(nothing, tokenizer_file(BYTE_TOKENIZER))) == []
