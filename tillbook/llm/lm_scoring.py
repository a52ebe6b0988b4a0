"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models grow with the corpus, so they are stored in one key-value table rather than broadcast.
Documents are hash-partitioned into blocks of bounded size, and each block looks up its distinct keys
in the table's partitions. A word or context is thus shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    flatten,
    row_sums,
    to_binary,
    to_lists,
)
from tillbook.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, gram_log_probabilities
from tillbook.llm.hashing import sliding_uint64
from tillbook.llm.shards import DOCUMENT_OVERHEAD_BYTES
from tillbook.llm.stored import materialize, workspace
from tillbook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    split_batch,
    sanitize_text,
)
from tillbook.llm.words import HASH_MULTIPLIER, WordOffsets
from tillbook.operators.rows import summarize

SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, n_bytes long, bits_per_byte double"
)

# Word keys are negative (a 63-bit hash with the sign bit set); n-gram keys are non-negative.
END_KEY = -1
END_BYTE = b"\n"
_PRIME = 2**31 - 1


def _extract_token_and_gram_keys(
    texts: pa.Array, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the byte n-gram keys, each with per-text offsets."""
    words = WordOffsets(texts, lower=True)
    text_indices = np.arange(len(texts) + 1)
    tokens = np.insert(
        words.hashes.view(np.int64) | np.iinfo(np.int64).min, words.bounds[1:], END_KEY
    )

    spaced, offsets = words.spaced
    normalized = pc.binary_slice(
        to_binary(spaced, offsets[words.bounds]).cast(pa.binary()), 0, -1
    )
    data, bounds = flatten(
        pc.binary_join_element_wise(END_BYTE * depth, normalized, END_BYTE, b"")
    )
    windows = (sliding_uint64(data) & (256 ** (depth + 1) - 1)).view(np.int64)
    # Drop each text's trailing windows, which overlap the next text's leading padding.
    grams = np.delete(windows, (bounds[1:, None] - np.arange(1, depth + 1)).ravel())
    return [
        (tokens, words.bounds + text_indices),
        (grams, bounds - depth * text_indices),
    ]


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]


def _count_training_keys(batch: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    """Count each key's occurrences in the batch's training texts. Keys seen only in held-out texts get zero."""
    keys, counts = [], []
    for held_out in (False, True):
        for rows in split_batch(batch.filter(pc.equal(batch["held_out"], held_out))):
            for chunk_keys, _ in _extract_token_and_gram_keys(rows["text"], depth):
                unique_keys, occurrences = np.unique(chunk_keys, return_counts=True)
                keys.append(unique_keys)
                counts.append(occurrences * (not held_out))
    codes, unique_keys = factorize(np.concatenate(keys))
    yield {
        "key": unique_keys,
        "n": np.bincount(codes, np.concatenate(counts)).astype(np.int64),
    }


def _get_block_keys(
    rows: pa.Table, depth: int, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys in ascending order and the model partition of each key."""
    key_arrays = [
        _sorted_unique(keys)
        for chunk in split_batch(rows)
        for keys, _ in _extract_token_and_gram_keys(chunk["text"], depth)
    ]
    keys = _sorted_unique(np.concatenate(key_arrays))
    return keys, keys % _PRIME % parts


def _build_lookup_requests(rows: pa.Table, depth: int, parts: int) -> Columns:
    keys, key_partitions = _get_block_keys(rows, depth, parts)
    partition_ids, sizes = np.unique(key_partitions, return_counts=True)
    key_lists = to_lists(
        keys[np.argsort(key_partitions, kind="stable")], lengths_to_offsets(sizes)
    )
    return {
        "block": pa.repeat(rows["block"][0], len(partition_ids)),
        "part": partition_ids,
        "keys": key_lists,
    }


def _resolve_lookup_requests(requests: pa.Table, model: pa.Table) -> Columns:
    keys = requests["keys"].combine_chunks()
    values = (
        model["value"]
        .take(pc.index_in(keys.flatten(), model["key"].combine_chunks()))
        .to_numpy()
    )
    return {
        "block": requests["block"].combine_chunks(),
        "part": requests["part"].combine_chunks(),
        "answers": to_lists(
            values, lengths_to_offsets(pc.list_value_length(keys).to_numpy())
        ),
    }


def _build_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a hash table lookup over sorted ``keys`` that falls back to binary search on collisions."""
    bits = (4 * len(keys)).bit_length()

    def hash_to_slots(query_keys: np.ndarray) -> np.ndarray:
        return (query_keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - bits)).view(
            np.int64
        )

    table = np.zeros(1 << bits)
    slots = hash_to_slots(keys)
    table[slots] = values
    table[slots[table[slots] != values]] = np.nan

    def look_up(query_keys: np.ndarray) -> np.ndarray:
        result = table.take(hash_to_slots(query_keys))
        collisions = np.flatnonzero(np.isnan(result))
        result[collisions] = values[np.searchsorted(keys, query_keys[collisions])]
        return result

    return look_up


def _score_block(
    rows: pa.Table,
    answers: pa.Table,
    depth: int,
    parts: int,
    train_tokens: int,
    vocabulary: int,
) -> Columns:
    """Score one block. Lookup responses hold only values, in request order, so the keys are recomputed."""
    keys, key_partitions = _get_block_keys(rows, depth, parts)
    values = np.empty(len(keys))
    values[np.argsort(key_partitions, kind="stable")] = pc.list_flatten(
        answers.sort_by("part")["answers"]
    ).to_numpy()
    look_up, metrics = _build_lookup(keys, values), []
    for chunk in split_batch(rows):
        (tokens, token_offsets), (grams, byte_offsets) = _extract_token_and_gram_keys(
            chunk["text"], depth
        )
        counts = look_up(tokens)
        unigram_log_probs = np.log10(
            (counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))
        )
        scores = row_sums(unigram_log_probs, token_offsets, float), row_sums(
            look_up(grams), byte_offsets, float
        )
        metrics.append(
            [
                np.diff(token_offsets),
                np.diff(byte_offsets),
                row_sums(counts > 0, token_offsets),
                *scores,
            ]
        )
    n_tokens, n_bytes, n_known, base_score, score = map(np.concatenate, zip(*metrics))
    return {
        "doc_id": rows["doc_id"].combine_chunks(),
        "held_out": rows["held_out"].combine_chunks(),
        "n_tokens": n_tokens,
        "n_known": n_known.astype(np.int64),
        "train_tokens": np.full(len(rows), train_tokens),
        "base_score": base_score,
        "score": score,
        "n_bytes": n_bytes,
        "bits_per_byte": -score * math.log2(10) / n_bytes,
    }


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    depth: int = MAX_DEPTH,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all documents, returning one row per input row.

    A text's tokens are its ASCII-lowercased words plus an end token. ``score`` is the log10
    probability of its ``n_bytes`` (the space-joined words plus an end byte) given contexts of up to
    ``depth`` bytes; ``bits_per_byte`` is its code length. ``base_score`` is the log10 probability of its
    ``n_tokens`` under a unigram model with add-0.5 smoothing. ``n_known`` counts the tokens that occur
    among the ``train_tokens``. Words are identified by a 63-bit hash.

    Null or empty texts contain only the end marker, and long texts are not truncated. Duplicate rows are
    each counted and get the same score. Rows with a null ``held_out`` are used for training, and null ids
    are preserved. Without training data, each byte costs eight bits. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = documents.select(F.col("doc_id").cast("long"), is_held_out, sanitize_text())
    total_bytes = (
        texts.selectExpr(
            f"sum({DOCUMENT_OVERHEAD_BYTES} + octet_length(text))"
        ).first()[0]
        or 0
    )
    num_partitions = total_bytes // block_bytes + 1

    with workspace(documents.sparkSession) as materializer:
        partial_counts = map_batches(
            texts.drop("doc_id"),
            partial(_count_training_keys, depth=depth),
            "key long, n long",
        )
        counts = materializer(summarize(partial_counts, ["key"], n="sum(n)")).frame
        train_tokens, vocab_size, n_grams = counts.selectExpr(
            "coalesce(sum(n) FILTER (WHERE key < 0), 0)",
            "count_if(key < 0 AND n > 0)",
            "count_if(key >= 0)",
        ).first()
        gram_log_probs = gram_log_probabilities(
            counts.filter("key >= 0").toDF("gram", "n"), n_grams, depth, materializer
        )
        model = materialize(
            counts.filter("key < 0")
            .selectExpr("key", "double(n) AS value")
            .union(gram_log_probs)
        ).frame

    def assign_blocks() -> DataFrame:
        return texts.select(
            *(F.col(name).alias(name) for name in texts.columns)
        ).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions))
        )

    request_schema = "block long, part long, keys array<long>"
    requests = map_groups(
        [assign_blocks()],
        "block",
        partial(_build_lookup_requests, depth=depth, parts=num_partitions),
        request_schema,
    )
    partitioned_model = model.selectExpr(
        "*", f"pmod(key, {_PRIME}) % {num_partitions} AS part"
    )
    responses = map_groups(
        [requests, partitioned_model],
        "part",
        _resolve_lookup_requests,
        "block long, part long, answers array<double>",
    )
    score_fn = partial(
        _score_block,
        depth=depth,
        parts=num_partitions,
        train_tokens=train_tokens,
        vocabulary=vocab_size,
    )
    return map_groups([assign_blocks(), responses], "block", score_fn, SCORES_SCHEMA)
