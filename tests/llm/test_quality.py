"""Tests for quality metrics against a brute-force reference, and for the filter thresholds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.rows import values
from tillbook.llm import quality, queries


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_prose_with_symbols(seed: object, interval: int) -> str:
    return " ".join(
        word + "#" * (i % interval == 0)
        for i, word in enumerate(generate_prose(seed, 120).split())
    )


def test_edge_case_metrics_match_brute_force_and_only_base_failures_are_dropped(odd):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert values(quality.evaluate_document_quality(odd), *columns) == sort_nulls_first(
        expected
    )
    filtered_df = quality.drop_low_quality(odd)
    assert filtered_df.schema == odd.schema
    assert values(filtered_df, "doc_id") == sort_nulls_first(
        row[:1] for row in expected if row[-1]
    )


def test_outlier_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 120), "en", "news") for doc_id in range(900)
    ]
    rows += [
        (doc_id, generate_prose_with_symbols(doc_id, 3 + doc_id % 2), "en", "forum")
        for doc_id in range(900, 1100)
    ]
    rows += [
        (-1 - i, generate_prose_with_symbols("same", 3), "en", source)
        for i, source in enumerate(["news", "tiny", "forum"])
    ]
    rejected_df = quality.evaluate_document_quality(documents(spark, rows)).filter(
        "NOT kept"
    )
    assert values(rejected_df, "doc_id", "source", "outliers") == [
        (-2, "tiny", ["symbols"]),
        (-1, "news", ["symbols"]),
    ]


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    texts = [generate_prose(seed, 60) for seed in range(400)]
    counts_df = quality.add_text_counts(documents(spark, enumerate(texts)))
    sketch_dfs = [
        quality.sketch_signals(counts_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    quartiles_df = quality.estimate_quartiles(
        sketch_dfs[0].union(sketch_dfs[1]), ["lang"]
    ).filter("signal = 'word_length'")
    exact_quartiles = np.quantile(
        [np.mean(list(map(len, text.split()))) for text in texts], [0.25, 0.75]
    )
    assert values(quartiles_df, "documents", "q1", "q3") == [
        pytest.approx((400, *exact_quartiles), rel=0.012)
    ]


def test_filter_results_match_sample_labels(spark, test_data):
    labels_df = spark.read.parquet(str(test_data / "sf0.01" / "labels.parquet"))
    evaluated_df = (
        queries.quality_filter_results(spark, str(test_data / "sf0.01"))
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        values(
            evaluated_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rate_by_label[0] <= 0.02
    assert pass_rate_by_label[1] >= 0.98


def test_empty_corpus_returns_no_quality_results(nothing):
    assert values(quality.evaluate_document_quality(nothing)) == []
