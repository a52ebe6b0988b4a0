"""Byte-pair encoding (BPE) with pre-splitting at forced token boundaries, and decoding.

Two bytes that are not adjacent in any vocabulary token can never be merged, which forces a token
boundary between them. Each word is split at these boundaries, the fragments are merged independently,
and their ids are concatenated. The tokenizers library is used only for Unicode handling: its
normalizer and pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import flatten, to_binary
from tillbook.llm.tasks import (
    Columns,
    add_text_columns,
    batch_udf_column,
    unnest_columns,
    nest_columns,
)
from tillbook.llm.tokenizing import (
    CACHED_WORD_BYTES,
    ID_TYPE,
    Encoder,
    distribute_encoder,
)

FRAGMENT_CACHE_SIZE = 100_000
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BytePairCodec(Encoder):
    """Encoder and decoder for a byte-level BPE vocabulary, in which each character represents one byte."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"only BPE models without {', '.join(UNSUPPORTED_OPTIONS)} are supported"
            )
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"the {self._decoder} decoder is not supported")
        self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [self._ids[left + right] for left, right in merges]
        self._neighbours = {
            pair
            for token in self._ids
            for pair in pairwise(token.removesuffix(self._word_end))
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._merge_cached = lru_cache(FRAGMENT_CACHE_SIZE)(self._merge)
        self._decodings = self._decoding_table({**self._ids, **self._added})

    def fragments(self, word: str) -> list[str]:
        """Split ``word`` at every forced token boundary."""
        if self._neighbours.issuperset(pairwise(word)):
            return [word]
        boundaries = [
            pos
            for pos, pair in enumerate(pairwise(word), 1)
            if pair not in self._neighbours
        ]
        return [
            word[start:stop] for start, stop in pairwise([0, *boundaries, len(word)])
        ]

    def _merge(self, fragment: str, suffix: str) -> tuple[int, ...]:
        """Apply merges in rank order, leftmost first. A heap and a linked list keep this O(n log n)."""
        symbols = [*fragment[:-1], fragment[-1] + suffix]
        ids = [self._ids[symbol] for symbol in symbols if symbol in self._ids] + [None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = self._merged[rank], None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heappush(heap, (rank, left))
        return tuple([token_id for token_id in ids if token_id is not None])

    def _encode_piece(self, piece: str) -> list[int]:
        merge = self._merge_cached if len(piece) <= CACHED_WORD_BYTES else self._merge
        *leading, last = self.fragments(piece)
        return [
            *(token_id for fragment in leading for token_id in merge(fragment, "")),
            *merge(last, self._word_end),
        ]

    def _encode_mixed(self, text: str) -> Iterator[int]:
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
            else:
                for piece in self.pieces(part):
                    yield from self._encode_piece(piece)

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            piece = self.plain_piece(word)
            yield self._encode_piece(piece) if piece else list(self._encode_mixed(word))

    def _decoding_table(self, vocab: dict[str, int]) -> pa.Array:
        """Build a lookup table from token id to bytes, with a trailing null for out-of-range ids."""
        # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
        ]
        byte_map = {
            chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
            for byte in range(256)
        }
        token_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            is_byte_level = self._decoder and byte_map.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(byte_map.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(token_bytes, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids to text. If the tokenizer defines no decoder, tokens are joined with spaces."""
        tokens = self._decodings.take(np.minimum(ids, len(self._decodings) - 1))
        if tokens.null_count:
            unknown_positions = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(unknown_positions, offsets)
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens),
            b"" if self._decoder else b" ",
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode_documents(
    documents: DataFrame, tokenizer: str | Path, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``ids`` and ``n_tokens``, plus ``decoded`` if ``round_trip`` is set.

    The ids match the tokenizers library's output without added special tokens, although a special token
    that appears literally in the text is encoded as its id. Null or empty text yields no ids. Rows are
    encoded independently, so duplicate rows, null ids and empty DataFrames pass through. Other columns
    are preserved unless they share a name with an output column.
    """
    get_codec = distribute_encoder(documents.sparkSession, tokenizer, BytePairCodec)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = get_codec().encode(texts)
        decoded = get_codec().decode(ids, offsets) if round_trip else None
        return {
            "ids": to_binary(ids.astype(ID_TYPE), offsets),
            "n_tokens": np.diff(offsets),
            "decoded": decoded,
        }

    return add_text_columns(
        documents,
        encode_batch,
        "ids binary, n_tokens long" + (", decoded string" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing any existing one.

    Null ids decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    get_codec = distribute_encoder(encoded.sparkSession, tokenizer, BytePairCodec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten(batch["ids"])
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must hold whole 32-bit integers")
        return {
            "decoded": get_codec().decode(
                data.view(ID_TYPE), offsets // ID_TYPE.itemsize
            )
        }

    result = batch_udf_column(
        encoded.sparkSession,
        decode_batch,
        "decoded string",
        ids=F.coalesce("ids", F.lit(b"")),
    )
    return unnest_columns(nest_columns(encoded, result.alias("result")), "result.*")
