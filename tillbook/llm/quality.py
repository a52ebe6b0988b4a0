"""Quality filters with adaptive thresholds per language and source.

Each signal is summarised per language and source in a quantile sketch with logarithmic buckets, following
Masson, Rim and Lee, "DDSketch" (VLDB 2019). Sketches merge by adding counts, so two crawls can be combined
without rereading their texts, and the result does not depend on partitioning. A document is rejected when a
signal lies far outside its group's quartiles. Unlike a fixed percentile cutoff, this drops nothing from
a clean source.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    ranges_to_mask,
    factorize,
    offsets_to_row_indices,
    row_sums,
    to_binary,
)
from tillbook.llm.stored import join_lookup, materialize, workspace
from tillbook.llm.tasks import Columns, add_text_columns, unnest_columns, nest_columns
from tillbook.llm.words import WordOffsets
from tillbook.operators.rows import summarize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

# Quantile estimates are accurate to about 1% of the value plus 1% of SKETCH_UNIT.
SKETCH_STEP, SKETCH_UNIT = 0.02, 0.01


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of counts. ``least_spread`` is a floor on the interquartile range for low-variance groups."""

    name: str
    sql: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.12),
    QualitySignal("capitals", "n_capitals / word_chars", 0.06),
    QualitySignal("punctuation", "n_punctuation / word_chars", 0.03),
)


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter options. Thresholds lie ``tolerance`` interquartile ranges beyond the quartiles.

    A group's quartiles are shrunk towards a language-level prior weighted as ``prior_documents``
    documents, so a small source's thresholds come mostly from its language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerance: float = 3.0
    prior_documents: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS

    @property
    def base_failed(self) -> str:
        """SQL predicate matching documents that are too short or too repetitive for ratio-based checks."""
        return f"(n_words < {max(self.min_words, 1)} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words)"


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return factorize(first.astype(np.int64) << 32 | second)[0]


def _repeated_ngram_mask(words: WordOffsets) -> np.ndarray:
    starts = words.windows(REPEAT_WINDOW)
    ngram_codes = words.text_of[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_codes = _factorize_pairs(
            ngram_codes, words.vocabulary[0][starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    return ranges_to_mask(len(words), repeated_starts, repeated_starts + REPEAT_WINDOW)


def _compute_text_counts(texts: pa.Array) -> Columns:
    words = WordOffsets(texts)
    byte_counts = np.bincount(
        offsets_to_row_indices(words.byte_bounds) << 8 | words.data,
        minlength=256 * len(texts),
    )
    byte_counts = byte_counts.reshape(-1, 256)

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    line_byte_offsets, line_word_offsets = words.lines
    has_words = np.diff(line_word_offsets) > 0
    text_indices = words.text_of[line_word_offsets[:-1][has_words]]
    line_codes = _factorize_pairs(
        text_indices, factorize(to_binary(words.data, line_byte_offsets))[0][has_words]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct_lines = np.bincount(
        text_indices[np.unique(line_codes, return_index=True)[1]], minlength=len(texts)
    )
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(words.byte_bounds)
        - continuation_bytes
        - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(_repeated_ngram_mask(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_punctuation": count_chars(string.punctuation),
    }


def add_text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over the full ``text``. All are zero for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once. Only ASCII capitals and punctuation are counted.
    """
    return add_text_columns(
        documents, _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def sketch_signals(
    text_counts: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Count the ``documents`` that pass the base rules per ``lang``, ``source``, ``signal`` and ``bucket``.

    Sketches are mergeable: the union of two results is the sketch of the combined inputs.
    """
    stack_args = ", ".join(
        f"'{signal.name}', {signal.sql}" for signal in settings.signals
    )
    signals = text_counts.filter(f"NOT {settings.base_failed}").selectExpr(
        "lang",
        "source",
        f"stack({len(settings.signals)}, {stack_args}) AS (signal, value)",
    )
    bucket_expr = f"int(rint(log1p(value / {SKETCH_UNIT}) / {SKETCH_STEP})) AS bucket"
    return summarize(
        signals, ["lang", "source", "signal", bucket_expr], documents="count(*)"
    )


def estimate_quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches by ``keys`` and return each signal's ``documents`` count and quartiles ``q1`` and ``q3``."""
    partition_cols = ", ".join([*keys, "signal"])
    cdf = summarize(
        sketches, [*keys, "signal", "bucket"], n="sum(documents)"
    ).selectExpr(
        "*",
        f"{SKETCH_UNIT} * expm1(bucket * {SKETCH_STEP}) AS value",
        f"sum(n) OVER (PARTITION BY {partition_cols} ORDER BY bucket) / sum(n) OVER (PARTITION BY {partition_cols}) AS share",
    )
    return summarize(
        cdf,
        [*keys, "signal"],
        documents="sum(n)",
        q1="min(value) FILTER (WHERE share >= 0.25)",
        q3="min(value) FILTER (WHERE share >= 0.75)",
    )


def fit_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return one row per ``lang`` and ``source`` with ``<signal>_max`` and, for two-sided signals, ``<signal>_min``."""
    sketches = materialize(sketches).frame
    language_priors = materialize(
        estimate_quartiles(sketches, ["lang"]).selectExpr(
            "lang", "signal", "q1 AS p1", "q3 AS p3"
        )
    )
    group_quartiles = join_lookup(
        estimate_quartiles(sketches, ["lang", "source"]),
        language_priors,
        ["lang", "signal"],
        spread_by="source",
    )
    group_weight = f"documents / (documents + {settings.prior_documents})"
    smoothed_quartiles = group_quartiles.selectExpr(
        "lang",
        "source",
        "signal",
        f"p1 + {group_weight} * (q1 - p1) AS q1",
        f"p3 + {group_weight} * (q3 - p3) AS q3",
    )
    threshold_exprs = {}
    for signal in settings.signals:
        margin = f"{settings.tolerance} * greatest(q3 - q1, {signal.least_spread})"
        threshold_exprs[f"{signal.name}_max"] = (
            f"max(q3 + {margin}) FILTER (WHERE signal = '{signal.name}')"
        )
        if signal.two_sided:
            threshold_exprs[f"{signal.name}_min"] = (
                f"max(q1 - {margin}) FILTER (WHERE signal = '{signal.name}')"
            )
    return summarize(smoothed_quartiles, ["lang", "source"], **threshold_exprs)


def apply_thresholds(
    text_counts: DataFrame,
    thresholds: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Add the columns ``base_failed``, ``outliers`` (the signals outside their thresholds) and ``kept``.

    A group without thresholds has no outliers.
    """
    outlier_exprs = []
    for signal in settings.signals:
        below_min = f" OR {signal.sql} < {signal.name}_min" if signal.two_sided else ""
        is_outlier = f"{signal.sql} > {signal.name}_max{below_min}"
        outlier_exprs.append(
            f"CASE WHEN base_failed THEN NULL WHEN {is_outlier} THEN '{signal.name}' END"
        )
    nested = nest_columns(
        text_counts,
        "doc_id",
        "lang",
        "source",
        *COUNTS,
        F.expr(f"{settings.base_failed} AS base_failed"),
    )
    joined = join_lookup(
        nested, materialize(thresholds), ["lang", "source"], "left", spread_by="doc_id"
    )
    evaluated = joined.withColumn(
        "outliers", F.expr(f"array_compact(array({', '.join(outlier_exprs)}))")
    )
    return unnest_columns(
        evaluated,
        "base_failed",
        F.expr("NOT base_failed AND size(outliers) = 0 AS kept"),
        "outliers",
    )


def evaluate_document_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts, ``base_failed``, ``kept`` and ``outliers`` per input row.

    Thresholds are fitted on all of ``documents``. Null or empty texts have no words and fail the
    base rules; long texts are not truncated. A null language or source forms its own group.
    Duplicate rows are each counted and get the same result, a signal exactly at its threshold passes, and
    null ids are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    text_counts = materialize(
        add_text_counts(documents.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    ).frame
    return apply_thresholds(
        text_counts,
        fit_thresholds(sketch_signals(text_counts, settings), settings),
        settings,
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_document_quality``, preserving all columns."""
    version = F.xxhash64("text", F.to_json(F.struct("lang", "source"))).alias("version")
    with workspace(documents.sparkSession) as materializer:
        versioned = documents.select("doc_id", version, "lang", "source", "text")
        text_counts = materializer(add_text_counts(versioned).drop("text")).frame
        evaluated = apply_thresholds(
            text_counts,
            fit_thresholds(sketch_signals(text_counts, settings), settings),
            settings,
        )
        rejected = materialize(
            evaluated.filter("NOT kept").select("doc_id", "version").distinct()
        )
    return unnest_columns(
        join_lookup(
            nest_columns(documents, "doc_id", version),
            rejected,
            ["doc_id", "version"],
            "anti",
        )
    )
