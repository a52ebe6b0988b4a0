"""Tests for language model scoring, with a sequential bitwise context tree and unigram counts as references."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.rows import values
from tillbook.llm.lm_scoring import score_documents


def iter_bit_contexts(
    text: str | None, depth: int
) -> Iterator[tuple[list[tuple], int]]:
    """Yield ``(path, bit)`` for each bit of the text, with nodes ordered from the deepest context to the root."""
    data = b"\n" * depth + " ".join(split_words(text, lower=True)).encode() + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield [
                (bits[:bit_index], data[pos - context_len : pos])
                for context_len in range(depth, -1, -1)
            ], int(bits[bit_index])


class ReferenceContextTree:
    """Textbook context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability after and before observing it.
    """

    def __init__(self):
        self.nodes = defaultdict(
            lambda: {0: 0, 1: 0, "own": 0.0, "children": 0.0, "weighted": 0.0}
        )

    def step(self, path: list[tuple], bit: int, learn: bool) -> float:
        log_ratio = None
        for key in path:
            node = self.nodes[key] if learn else dict(self.nodes[key])
            node["own"] += math.log((node[bit] + 0.5) / (node[0] + node[1] + 1))
            node[bit] += 1
            node["children"] += log_ratio or 0
            weighted = (
                node["own"]
                if log_ratio is None
                else np.logaddexp(node["own"], node["children"]) - math.log(2)
            )
            log_ratio, node["weighted"] = weighted - node["weighted"], weighted
        return log_ratio / math.log(10)


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_sequential_reference(spark, monkeypatch, depth):
    monkeypatch.setattr("tillbook.llm.context_tree.GRAMS_PER_GROUP", 200)
    texts = [*EDGE_CASE_TEXTS[:-2], *(generate_prose(seed, 60) for seed in range(12))]
    tree = ReferenceContextTree()
    for doc_id, text in enumerate(texts):
        for path, bit in iter_bit_contexts(text, depth) if doc_id % 3 else ():
            tree.step(path, bit, learn=True)
    expected = [
        sum(
            tree.step(path, bit, learn=False)
            for path, bit in iter_bit_contexts(text, depth)
        )
        for text in texts
    ]
    scored_df = score_documents(
        documents(spark, enumerate(texts)),
        F.expr("doc_id % 3 = 0"),
        depth=depth,
        block_bytes=900,
    )
    assert [
        score for _, score in values(scored_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-7)


def test_edge_case_unigram_stats_match_and_in_domain_text_has_low_bits_per_byte(odd):
    rows = [
        (doc_id, (doc_id or 1) % 4 == 0, [*split_words(text, True), None])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()

    def compute_unigram_stats(tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    actual = values(score_documents(odd, F.expr("doc_id % 4 = 0"), block_bytes=100_000))
    expected = sort_nulls_first(
        (doc_id, held_out, *compute_unigram_stats(tokens))
        for doc_id, held_out, tokens in rows
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert max(row[-1] for row in actual if row[1] and row[2] > 50) < 2.2


def test_untrained_model_scores_eight_bits_per_byte(spark, nothing):
    scored_df = score_documents(documents(spark, [(1, " Two  words ")]), F.lit(True))
    assert values(
        scored_df, "n_bytes", "round(bits_per_byte, 9)", "n_known", "base_score"
    ) == [(10, 8, 0, 0)]
    assert values(score_documents(nothing, F.lit(True))) == []
