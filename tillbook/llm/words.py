"""Whitespace tokenization of text batches. Words are delimited by spaces and the control characters 0x09 to 0x0D."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    flatten,
    offsets_to_row_indices,
    mask_to_ranges,
    to_binary,
)
from tillbook.llm.hashing import xxh64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = b" \n"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordOffsets:
    """Word and line offsets into ``data``, a buffer of newline-terminated UTF-8 texts.

    Text ``i`` starts at byte ``byte_bounds[i]`` and word ``bounds[i]``, and ends where the next text starts.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.string())
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        self.data, self.byte_bounds = flatten(terminated)
        self.in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.stops = mask_to_ranges(self.in_word)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte buffer and offsets of the words, each followed by exactly one space."""
        data = self.data[self.in_word | np.roll(self.in_word, 1)]
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary index of each word, and the batch's distinct words."""
        return factorize(to_binary(*self.spaced))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return xxh64(self.data, self.starts, self.stops)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The line offsets, in bytes and in words."""
        byte_offsets = np.append(0, np.flatnonzero(self.data == NEWLINE) + 1)
        return byte_offsets, np.searchsorted(self.starts, byte_offsets)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.text_of]
        )

    def hash_ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word range, in constant time per range."""
        powers = np.cumprod(np.full(len(self) + 1, HASH_MULTIPLIER))
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers[:-1]))
        inverses = np.cumprod(
            np.full(len(self) + 1, pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
        )
        polynomial = (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
        return (polynomial ^ (polynomial >> 32)) * HASH_MULTIPLIER


def shingle_ranges(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each word range into shingles and return their starts, stops and per-range offsets.

    A range of fewer than ``length`` words yields one shingle, and an empty range yields none.
    """
    sizes = stops - starts
    counts = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    shingle_starts = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
    return (
        shingle_starts,
        shingle_starts + np.repeat(np.minimum(sizes, length), counts),
        offsets,
    )
