"""Substring deduplication that keeps only the first occurrence of each repeated passage.

Whole paragraphs are matched approximately with MinHash banding. This misses passages embedded in
another paragraph, because the overlap is too small. To find those, a sliding window of words scans
the remaining text, and windows with the same minimum shingle hash (the anchor) are compared exactly.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, ranges_to_mask, mask_to_ranges
from tillbook.llm.corpus import DOCUMENT_KEY, Corpus
from tillbook.llm.paragraph_minhash import MinHashSettings, find_duplicate_paragraphs
from tillbook.llm.stored import Materializer, join_lookup, materialize, workspace
from tillbook.llm.tasks import (
    Columns,
    map_slices,
    batch_udf_column,
    unnest_columns,
    sanitize_text,
)
from tillbook.llm.words import WORD_PATTERN, WordOffsets
from tillbook.operators.rows import summarize

_COLLECT_RANGES_SQL = "collect_list(struct(first_word, n_words, kept_in))"
_EDIT_SCHEMA = "text string, n_removed_words long, removed array<struct<start:long,stop:long,kept_in:long>>"
_WORD = re.compile(WORD_PATTERN)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _find_candidate_windows(
    rows: pa.RecordBatch, length: int
) -> tuple[WordOffsets, np.ndarray, np.ndarray]:
    """Return the word offsets, plus the start and anchor of each window not fully covered by duplicate paragraphs."""
    words = WordOffsets(rows["text"], lower=True)
    ranges = rows["ranges"].flatten()
    range_starts = (
        words.bounds[pc.list_parent_indices(rows["ranges"]).to_numpy()]
        + ranges.field("first_word").to_numpy()
    )
    retained_cumsum = lengths_to_offsets(
        ~ranges_to_mask(
            len(words), range_starts, range_starts + ranges.field("n_words").to_numpy()
        )
    )
    starts = words.windows(length)
    starts = starts[retained_cumsum[starts + length] > retained_cumsum[starts]]
    # Shingles a third of the window long rarely repeat by chance, and many consecutive windows share a minimum.
    shingle_words = max(length // 3, 1)
    shingle_starts = np.arange(len(words) - shingle_words + 1)
    min_hashes = _sliding_minimum(
        words.hash_ranges(shingle_starts, shingle_starts + shingle_words),
        length - shingle_words + 1,
    )
    return words, starts, min_hashes[starts].view(np.int64)


def _compute_anchors(rows: pa.RecordBatch, length: int) -> Columns:
    words, starts, anchors = _find_candidate_windows(rows, length)
    row_indices = words.text_of[starts]
    is_run_start = (np.diff(row_indices, prepend=-1) != 0) | (
        anchors != np.roll(anchors, 1)
    )
    return {
        name: rows[name].take(row_indices[is_run_start]) for name in DOCUMENT_KEY
    } | {"anchor": anchors[is_run_start]}


def _hash_colliding_windows(rows: pa.RecordBatch, length: int) -> Columns:
    words, starts, anchors = _find_candidate_windows(rows, length)
    starts = starts[
        pc.is_in(anchors, rows["anchors"].flatten()).to_numpy(zero_copy_only=False)
    ]
    row_indices = words.text_of[starts]
    return {name: rows[name].take(row_indices) for name in DOCUMENT_KEY} | {
        "first_word": starts - words.bounds[row_indices],
        "content": words.hash_ranges(starts, starts + length).view(np.int64),
    }


def _find_duplicate_windows(
    corpus: Corpus,
    paragraphs_df: DataFrame,
    length: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Find runs of candidate windows that also occur in an earlier document.

    Identical windows share an anchor, so there are no false negatives.
    """

    def filter_shared_across_documents(df: DataFrame, key: str) -> DataFrame:
        shared_keys_df = summarize(
            df, [key], kept_in="min(doc_id)", latest="max(doc_id)"
        ).filter("kept_in < latest")
        # Both sides are materialized and scale with the corpus. AQE handles skew from very common passages.
        return df.join(materialize_temp(shared_keys_df.drop("latest")).frame, key)

    ranges = materialize_temp(
        summarize(paragraphs_df, DOCUMENT_KEY, ranges=_COLLECT_RANGES_SQL)
    )
    annotated_df = corpus.texts_with(ranges, "left")
    anchors = materialize_temp(
        map_slices(
            annotated_df,
            partial(_compute_anchors, length=length),
            "doc_id long, version long, anchor long",
        )
    )
    shared_anchors_df = summarize(
        filter_shared_across_documents(anchors.frame, "anchor"),
        DOCUMENT_KEY,
        anchors="collect_set(anchor)",
    )
    windows_df = map_slices(
        corpus.texts_with(
            materialize_temp(
                join_lookup(shared_anchors_df, ranges, DOCUMENT_KEY, "left")
            )
        ),
        partial(_hash_colliding_windows, length=length),
        "doc_id long, version long, first_word int, content long",
    )
    duplicates_df = filter_shared_across_documents(
        materialize_temp(windows_df).frame, "content"
    ).filter("doc_id > kept_in")
    run_id_sql = f"first_word - dense_rank() OVER (PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY first_word) AS run"
    return summarize(
        duplicates_df.selectExpr("*", run_id_sql),
        [*DOCUMENT_KEY, "run"],
        first_word="min(first_word)",
        n_words=f"max(first_word) - min(first_word) + {length}",
        kept_in="min(kept_in)",
    ).drop("run")


def _remove_word_ranges(
    text: str, ranges: pa.StructArray, min_words: int
) -> tuple[str, int, list[dict]]:
    """Remove each run of at least ``min_words`` words, plus the whitespace on the side with fewer line breaks."""
    spans = [word.span() for word in _WORD.finditer(text)]
    range_starts, n_words, kept_in = (field.to_numpy() for field in ranges.flatten())
    parts = []
    removed = []
    cursor = 0
    n_removed_words = 0
    for run_start, run_stop in zip(
        *mask_to_ranges(
            ranges_to_mask(len(spans), range_starts, range_starts + n_words)
        )
    ):
        if run_stop - run_start < min_words:
            continue
        start = spans[run_start][0]
        stop = spans[run_stop - 1][1]
        prev_stop = spans[run_start - 1][1] if run_start else 0
        next_start = spans[run_stop][0] if run_stop < len(spans) else len(text)
        if run_start == 0 or run_stop == len(spans):
            start, stop = prev_stop, next_start
        elif text.count("\n", prev_stop, start) < text.count("\n", stop, next_start):
            start = prev_stop
        else:
            stop = next_start
        parts.append(text[cursor:start])
        removed.append(
            {
                "start": start,
                "stop": stop,
                "kept_in": kept_in[
                    (range_starts >= run_start) & (range_starts < run_stop)
                ].min(),
            }
        )
        cursor = stop
        n_removed_words = n_removed_words + run_stop - run_start
    return "".join([*parts, text[cursor:]]), n_removed_words, removed


def _remove_word_ranges_batch(rows: pa.RecordBatch, min_words: int) -> Columns:
    edits = [
        (
            _remove_word_ranges(text.as_py(), ranges.values, min_words)
            if ranges.is_valid
            else (None, 0, [])
        )
        for text, ranges in zip(rows["text"], rows["ranges"])
    ]
    return dict(zip(("text", "n_removed_words", "removed"), zip(*edits)))


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add the ``n_removed_words`` and ``removed`` columns.

    A word is a duplicate if its paragraph is in the same near-duplicate component as an earlier one,
    or if it is part of ``min_words`` consecutive words that also occur in a document with a lower
    ``doc_id``. Only runs of at least ``min_words`` duplicate words are removed, so short boilerplate
    phrases are kept. Comparisons use hashes of at least 64 bits and ignore whitespace and ASCII case.
    ``removed`` lists spans as code point offsets into the original text, with ``kept_in`` identifying
    a document that retains the passage.

    Null and empty texts are unchanged, long texts are searched in full, and fully duplicated texts
    become empty. Rows with the same id and text are treated as one document and get the same edits.
    Rows with a null id cannot be ordered, so they are never edited and never cause edits to other rows.
    Other columns pass through unless they share a name with an output column. Empty input produces
    an empty result.
    """
    spark = documents.sparkSession
    corpus = Corpus(documents)
    with workspace(spark) as materialize_temp:
        with workspace(spark) as materialize_signatures:
            paragraphs_df = materialize_temp(
                find_duplicate_paragraphs(
                    corpus, settings, materialize_signatures
                ).distinct()
            ).frame
        ranges_df = paragraphs_df.union(
            _find_duplicate_windows(corpus, paragraphs_df, min_words, materialize_temp)
        )
        duplicate_ranges = materialize(
            summarize(ranges_df, DOCUMENT_KEY, ranges=_COLLECT_RANGES_SQL)
        )

    annotated_df = corpus.rows_with(duplicate_ranges)
    text = F.when(F.col("ranges").isNotNull(), sanitize_text("row.text"))
    edits = batch_udf_column(
        spark,
        partial(_remove_word_ranges_batch, min_words=min_words),
        _EDIT_SCHEMA,
        text=text,
        ranges=F.col("ranges"),
    )
    new_text = F.expr("if(edit.n_removed_words > 0, edit.text, row.text) AS text")
    return unnest_columns(
        annotated_df.select("row", edits.alias("edit")),
        new_text,
        "edit.n_removed_words",
        "edit.removed",
    )
