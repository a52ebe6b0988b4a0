"""Language identification using multinomial naive Bayes over hashed character n-grams.

Spark aggregates n-gram counts across all labelled texts. The resulting fixed-size log-probability
matrix is broadcast and multiplied by the sparse count matrix of each batch of texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    flatten,
    offsets_to_row_indices,
    row_sums,
)
from tillbook.llm.stored import workspace
from tillbook.llm.tasks import (
    SLICE_ROWS,
    Columns,
    add_text_columns,
    map_batches,
    split_batch,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from tillbook.llm.words import SPACE
from tillbook.operators.rows import summarize

UNDETERMINED = "und"
MAX_MATRIX_CELLS = 1 << 25
_LETTER, _MARK = b"LM"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramSettings:
    """Settings for hashing n-grams of 1 to ``longest`` characters into ``2 ** bucket_bits`` buckets."""

    longest: int = 3
    bucket_bits: int = 17
    smoothing: float = 0.1

    def __post_init__(self):
        if SLICE_ROWS << self.bucket_bits > 1 << 32:
            raise ValueError("bucket_bits is too large")


@cache
def _get_unicode_categories() -> np.ndarray:
    """Return the first letter of the Unicode general category of every code point."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories.encode(), np.uint8)


class _NgramCounts:
    """Sparse n-gram count matrix in CSR format: the ``buckets`` and ``counts`` of text ``i`` start at ``bounds[i]``.

    Texts are lowercased and space-padded, and each run of characters other than letters and marks becomes one space.
    """

    def __init__(self, texts: pa.Array, settings: NgramSettings):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        code_points = np.frombuffer(
            flatten(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        categories = _get_unicode_categories().take(code_points)
        self.has_letter = np.logical_or.reduceat(
            categories == _LETTER, text_offsets[:-1]
        )

        in_word = (categories == _LETTER) | (categories == _MARK)
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[text_offsets[:-1]] = True
        code_points = np.where(in_word, code_points, SPACE)[keep_mask]
        row_keys = (
            offsets_to_row_indices(text_offsets, np.uint32)[keep_mask]
            << settings.bucket_bits
        )

        cell_keys = []
        hashes = np.ones(len(code_points), np.uint32)
        for shift in range(min(settings.longest, len(code_points))):
            hashes = hashes[: len(code_points) - shift]
            hashes = (hashes ^ (hashes >> 15) ^ code_points[shift:]) * _HASH_MULTIPLIER
            in_same_text = row_keys[shift:] == row_keys[: len(hashes)]
            cell_keys.append(
                (row_keys[shift:] | hashes >> (32 - settings.bucket_bits))[in_same_text]
            )
        cell_keys, self.counts = np.unique(
            np.concatenate(cell_keys), return_counts=True
        )
        self.buckets = cell_keys & ((1 << settings.bucket_bits) - 1)
        self.bounds = np.searchsorted(
            cell_keys >> settings.bucket_bits, np.arange(len(texts) + 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram log-probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    settings: NgramSettings

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language and its probability for each text in a batch slice."""
        ngrams = _NgramCounts(texts, self.settings)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            products = (
                row.take(ngrams.buckets) * ngrams.counts
                for row in self.log_probabilities
            )
            log_joint = (
                np.array(
                    [row_sums(product, ngrams.bounds, float) for product in products]
                ).T
                + self.log_priors
            )
            log_joint = log_joint[ngrams.has_letter]
            predictions[ngrams.has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            # Each character is counted once per n-gram length, so scale down to avoid overconfident scores.
            odds = np.exp(
                (log_joint - log_joint.max(axis=1, keepdims=True))
                / self.settings.longest
            )
            scores[ngrams.has_letter] = 1 / odds.sum(axis=1)
        return {"lang_pred": predictions, "score": scores}


def _count_by_language(
    batch: pa.RecordBatch, settings: NgramSettings
) -> Iterator[Columns]:
    """Yield n-gram counts per language. An extra trailing bucket holds the language's document count."""
    for language in batch["lang"].unique():
        totals = np.zeros((1 << settings.bucket_bits) + 1, np.int64)
        for batch_slice in split_batch(batch.filter(pc.equal(batch["lang"], language))):
            ngrams = _NgramCounts(batch_slice["text"], settings)
            np.add.at(
                totals,
                ngrams.buckets,
                ngrams.counts * np.repeat(ngrams.has_letter, np.diff(ngrams.bounds)),
            )
            totals[-1] += ngrams.has_letter.sum()
        buckets = np.flatnonzero(totals)
        yield {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": totals[buckets],
        }


def train_language_model(
    documents: DataFrame, settings: NgramSettings = NgramSettings()
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    If there are no such rows, the model has no languages. If there are so many languages that the matrix
    would exceed ``MAX_MATRIX_CELLS``, this raises ``ValueError`` before collecting the n-gram counts.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    batch_counts = map_batches(
        labelled,
        partial(_count_by_language, settings=settings),
        "lang string, bucket int, n long",
    )
    with workspace(documents.sparkSession) as materializer:
        totals = materializer(
            summarize(batch_counts, ["lang", "bucket"], n="sum(n)")
        ).frame
        max_languages = MAX_MATRIX_CELLS >> settings.bucket_bits
        language_rows = totals.filter(
            F.col("bucket") == 1 << settings.bucket_bits
        ).limit(max_languages + 1)
        languages = sorted(row.lang for row in language_rows.collect())
        if len(languages) > max_languages:
            raise ValueError(f"more than {max_languages} languages; lower bucket_bits")
        language_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        cells = totals.select(
            language_index.cast("int").alias("row"), "bucket", "n"
        ).toArrow()
    counts = np.zeros((len(languages), (1 << settings.bucket_bits) + 1))
    counts[cells["row"].to_numpy(), cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    doc_counts = counts[:, -1]
    ngram_counts = counts[:, :-1] + settings.smoothing
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, settings
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    Text that is null or has no letters is labelled ``und`` with score zero, as is all text if the model
    has no languages. Ties are broken by language name. Duplicate rows, null ids and empty DataFrames
    pass through. Other columns are preserved unless they share a name with an output column.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        documents,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a probability of at least ``min_score``.

    If the model has no languages, it cannot score the text, so only rows without any letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(nest_columns(documents, "text"), model)
    return unnest_columns(
        predictions.filter((F.col("score") > 0) & (F.col("score") >= min_score))
    )
