"""Text tokenization with a word-level cache, so frequent words are encoded only once.

Token ids are passed between operators as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets, factorize, flatten, to_binary
from tillbook.llm.tasks import split_batch
from tillbook.llm.words import NEWLINE, SPACE
from tillbook.llm.worker_memory import once_per_stage

ID_TYPE = np.dtype("<u4")
# A full cache uses about 55 MB per worker process.
CACHED_WORDS = 300_000
CACHED_WORD_BYTES = 32

# Byte-level and word-level BPE pipeline steps that never use context across a word boundary.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZER_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _flatten_steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in _flatten_steps(child)
        ]
    return [stage] if stage else []


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same token ids as encoding the full text."""
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )

    def match_steps(specs: Iterable[dict]) -> list[bool]:
        return [any(spec.items() <= step.items() for spec in specs) for step in steps]

    drops_whitespace = any(match_steps(_PRE_TOKENIZER_STEPS[1:]))
    allowed_steps = [
        *_PRE_TOKENIZER_STEPS,
        *_WORD_LOCAL_STEPS,
        *[_COLLAPSE_WHITESPACE_STEP] * drops_whitespace,
    ]
    added_tokens_supported = not any(
        token["content"].split() != [token["content"]]
        or any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in config["added_tokens"]
    )
    return (
        any(match_steps(_PRE_TOKENIZER_STEPS))
        and all(match_steps(allowed_steps))
        and added_tokens_supported
    )


class Encoder:
    """Caching encoder that matches the ``tokenizers`` library, without added special tokens, truncation or padding.

    Texts are split at boundaries the tokenizer would use anyway, and only words missing from a bounded
    cache are passed to the library. Unrecognized tokenizer configurations fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _encodes_words_independently(config)
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_letter = np.isin(range(256), list(string.ascii_letters.encode()))
        self._is_mark = np.isin(
            range(256),
            [
                ord(char)
                for char in string.punctuation
                if char not in "".join(added_tokens)
            ],
        )
        self._spelling = (
            self._letter_spellings()
            if self._by_word and not any(map(str.isalpha, added_tokens))
            else {}
        )
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._cache: dict[bytes, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text that contains no added tokens."""
        normalizer = self.tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _letter_spellings(self) -> dict[int, str]:
        """Probe the tokenizer to map the space and each Latin, Greek or Cyrillic letter to its pre-tokenized form."""
        candidates = (
            chr(code_point)
            for code_point in range(0x500)
            if code_point == SPACE or chr(code_point).isalpha()
        )
        probes = {ord(letter): self.pieces(f"{letter}a") for letter in candidates}
        return {
            code_point: pieces[0].removesuffix("a")
            for code_point, pieces in probes.items()
            if len(pieces) == 1
        }

    def plain_piece(self, word: str) -> str | None:
        """Return the single pre-token for a word made only of mapped letters, else None. Much faster than ``pieces``."""
        return word.translate(self._spelling) if self._is_plain(word) else None

    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Yield the token ids for each text segment in ``words``."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            if piece := self.plain_piece(word):
                yield [token.id for token in tokenize(piece)]
            else:
                yield self.tokenizer.encode_batch_fast(
                    [word], add_special_tokens=False
                )[0].ids

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at text boundaries, unambiguous word boundaries and letter-to-punctuation transitions."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = self._is_letter.take(data[:-1]) & self._is_mark.take(
                data[1:]
            )
            whitespace_offsets = (
                np.flatnonzero((data[1:-1] == SPACE) | (data[1:-1] == NEWLINE)) + 1
            )
            after_word = (data[whitespace_offsets - 1] > SPACE) & (
                data[whitespace_offsets - 1] < 0x7F
            )
            is_space = data[whitespace_offsets] == SPACE
            before_word = self._opens_word.take(data[whitespace_offsets + 1])
            is_boundary[whitespace_offsets] = after_word | is_space & before_word
            is_boundary[
                whitespace_offsets[after_word & ~is_space & before_word] + 1
            ] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._cache.get, words))
        cache_misses = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        for index, token_ids in zip(
            cache_misses,
            self.encode_words([words[index].decode() for index in cache_misses]),
        ):
            encoded[index] = array("I", token_ids).tobytes()
            if len(words[index]) <= CACHED_WORD_BYTES:
                self._cache[words[index]] = encoded[index]
        if len(self._cache) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            while len(self._cache) > 0.9 * CACHED_WORDS:
                self._cache.popitem()
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = flatten(texts)
        split_offsets = self._cuts(data, text_offsets)
        word_indices, unique_words = factorize(to_binary(data, split_offsets))
        id_bytes, id_offsets = flatten(
            pa.array(self._ids_of(unique_words.tolist()), pa.large_binary()).take(
                word_indices
            )
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def encode_ended(
        self, table: pa.Table, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``encode`` to the ``text`` column of a non-empty table, appending ``end_id`` after each text."""
        encoded_batches = (self.encode(batch["text"]) for batch in split_batch(table))
        terminated_ids, lengths = zip(
            *(
                (np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
                for ids, offsets in encoded_batches
            )
        )
        return np.concatenate(terminated_ids, dtype=ID_TYPE), lengths_to_offsets(
            np.concatenate(lengths)
        )


E = TypeVar("E", bound=Encoder)


def distribute_encoder(
    spark: SparkSession, path: str | Path, encoder_cls: type[E] = Encoder
) -> Callable[[], E]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker process's shared encoder."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda: once_per_stage(encoder_cls, tokenizer_broadcast.value)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
