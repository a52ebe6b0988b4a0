"""Pack documents into training sequences in order, choosing split points by dynamic programming.

Splitting at a document boundary is free, splitting at a sentence boundary incurs a penalty, and splitting
inside a long sentence incurs a larger one. Within each shard of consecutive documents, the chosen splits
exactly minimise padding plus penalties. Sequences never span shards.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_binary
from tillbook.llm.shards import SHARD_BYTES, map_shards
from tillbook.llm.tasks import Columns
from tillbook.llm.tokenizing import ID_TYPE, Encoder, distribute_encoder
from tillbook.operators.rows import summarize

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Lookups upcast ids to 64 bits. Without batching, that copy would be the shard's largest array.
TOKENS_PER_BATCH = 1 << 16

# Possible terminators (with any closing quotes) end a sentence only before whitespace; definite ones always do.
_POSSIBLE_SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*$""")
_DEFINITE_SENTENCE_END = re.compile(r"([\n。！？]|[.!?…。！？]</w>)$")


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. Penalties are in padding tokens; only sentences over ``long_sentence`` tokens may be split."""

    sequence_length: int = 1024
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    long_sentence: int = 128
    shard_bytes: int = SHARD_BYTES


class _SentenceEncoder(Encoder):
    @cached_property
    def _kinds(self) -> np.ndarray:
        tokens = self.tokenizer.decode_batch(
            [[token_id] for token_id in range(self.tokenizer.get_vocab_size() + 1)]
        )
        flags = [
            (
                bool(_DEFINITE_SENTENCE_END.search(token)),
                bool(_POSSIBLE_SENTENCE_END.search(token)),
                token[:1].isspace(),
            )
            for token in tokens
        ]
        return np.array(flags).T.copy()

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that end a sentence or line."""
        is_definite_end, is_possible_end, has_leading_space = flags = np.empty(
            (len(self._kinds), len(ids)), bool
        )
        for start in range(0, len(ids), TOKENS_PER_BATCH):
            batch_slice = slice(start, start + TOKENS_PER_BATCH)
            flags[:, batch_slice] = self._kinds.take(
                ids[batch_slice], axis=1, mode="clip"
            )
        return is_definite_end | is_possible_end & np.roll(has_leading_space, -1)


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the split points that minimise padding plus penalties, including zero and the last position.

    ``positions`` must be ascending, with no gap larger than ``length``. A sequence from i to j needs
    ``length - (j - i)`` padding, so the best start for j is the one in range with the lowest cost plus position.
    A monotonic queue, ascending in both position and that sum, finds it in amortised constant time.
    """
    queue, backpointers = deque([(0, 0)]), array("q")
    for position, penalty in zip(positions, penalties):
        while queue[0][0] < position - length:
            queue.popleft()
        start, cost = queue[0]
        backpointers.append(start)
        cost += length + penalty
        while queue and queue[-1][1] >= cost:
            queue.pop()
        queue.append((position, cost))
    splits = [positions[-1]]
    while splits[-1]:
        splits.append(backpointers[bisect_left(positions, splits[-1])])
    return splits[::-1]


def _find_candidate_splits(
    ends_sentence: np.ndarray, doc_offsets: np.ndarray, settings: PackingSettings
) -> tuple[Sequence[int], Sequence[int]]:
    is_boundary = np.append(True, ends_sentence)
    is_boundary[doc_offsets] = True
    sentence_lengths = np.diff(np.flatnonzero(is_boundary))
    in_long_sentence = np.repeat(
        sentence_lengths > min(settings.long_sentence, settings.sequence_length),
        sentence_lengths,
    )
    positions = np.flatnonzero(is_boundary[1:] | in_long_sentence) + 1
    penalties = np.where(
        is_boundary[positions], settings.sentence_penalty, settings.truncation_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets[1:])] = 0
    return memoryview(positions), memoryview(penalties)


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    *,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document in one sequence).

    Each document is its fully tokenized ``text`` followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` of these ``ids``, beginning at ``start`` in the document and ``offset`` in the sequence.
    Every token is in exactly one piece. ``sequence_id`` increases with ``doc_id``, with a gap after each shard.

    Null or empty texts encode to just ``end_id``, and long texts span sequences. Null ids sort first.
    Rows with duplicate ids are all packed, ordered by text. Other columns are ignored, and
    empty input returns no pieces.
    """
    get_encoder = distribute_encoder(
        documents.sparkSession, tokenizer, _SentenceEncoder
    )

    def pack_shard(shard_id: int, rows: pa.Table) -> Columns:
        ids, doc_offsets = get_encoder().encode_ended(rows, end_id)
        positions, penalties = _find_candidate_splits(
            get_encoder().ends_sentence(ids), doc_offsets, settings
        )
        splits = np.array(
            find_optimal_splits(positions, penalties, settings.sequence_length)
        )
        piece_offsets = np.union1d(splits, doc_offsets)
        doc_indices, sequence_indices = (
            np.searchsorted(starts, piece_offsets[:-1], "right") - 1
            for starts in (doc_offsets, splits)
        )
        return {
            "doc_id": rows["doc_id"].combine_chunks().take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (shard_id << 32) + sequence_indices,
            "offset": piece_offsets[:-1] - splits[sequence_indices],
            "ids": to_binary(ids, piece_offsets),
        }

    return map_shards(documents, pack_shard, PIECES_SCHEMA, settings.shard_bytes)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and ``ids`` padded to full length."""
    sequences = summarize(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        offsets="sort_array(collect_list(offset))",
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", sequence_length * ID_TYPE.itemsize, padding)
    )
