"""Tests for BPE encoding and decoding, with the tokenizers library as the reference."""

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    library,
    library_ids,
    sort_nulls_first,
    make_edge_case_rows,
    ids_to_bytes,
    generate_prose,
)
from tests.rows import values
from tillbook.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.tokenizing import Encoder, tokenizer_file

TOKENIZERS = [WORD_TOKENIZER, BYTE_TOKENIZER]
TEXT_FRAGMENTS = [
    *" \n\t\r\x85  　́'.<1Σßяaéİ,|",
    "  ",
    "'s",
    "The",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@cache
def built(encoder_cls: type[Encoder], name: str) -> Encoder:
    return encoder_cls(tokenizer_file(name).read_text(encoding="utf-8"))


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("kind", [Encoder, BytePairCodec])
@settings(max_examples=150)
@given(texts=TEXTS)
def test_encode_matches_reference(kind, name, texts):
    assert encode_texts(built(kind, name), texts) == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=100)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decode_matches_reference(name, ids):
    decoded = built(BytePairCodec, name).decode(
        np.array(ids, np.uint32), np.array([0, len(ids)])
    )
    assert decoded == [library(name).decode(ids, skip_special_tokens=False)]


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    assert built(BytePairCodec, WORD_TOKENIZER).fragments("the{{other") == [
        "the",
        "{",
        "{",
        "other",
    ]


def test_encodes_very_long_word_in_reasonable_time():
    word = generate_prose("huge", 20_000).replace(" ", "").replace(".", "")
    assert encode_texts(built(BytePairCodec, WORD_TOKENIZER), [word]) == [
        library_ids(WORD_TOKENIZER, word)
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tillbook.llm.tokenizing.CACHED_WORDS", 50)
    for text in (generate_prose(seed, 400) for seed in range(3)):
        assert encode_texts(built(Encoder, BYTE_TOKENIZER), [text]) == [
            library_ids(BYTE_TOKENIZER, text)
        ]


def test_encodes_whole_text_when_tokenizer_needs_cross_word_context():
    config = json.loads(tokenizer_file(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    assert encode_texts(encoder, ["one\ntwo"]) == [
        encoder.tokenizer.encode("one\ntwo").ids
    ]


def test_edge_case_round_trip_matches_reference(odd):
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        ids = library_ids(WORD_TOKENIZER, text)
        expected.append(
            (
                doc_id,
                len(ids),
                ids_to_bytes(ids),
                library(WORD_TOKENIZER).decode(ids, False),
                "mine",
            )
        )
    encoded_df = encode_documents(odd, tokenizer_file(WORD_TOKENIZER), round_trip=True)
    assert values(
        encoded_df, "doc_id", "n_tokens", "ids", "decoded", "result"
    ) == sort_nulls_first(expected)


def test_byte_level_round_trip_is_lossless(spark, odd, nothing):
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    decoded_df = decode_documents(encode_documents(odd, tokenizer_path), tokenizer_path)
    assert set(values(decoded_df, "decoded = coalesce(text, '')")) == {(True,)}
    assert values(
        decode_documents(spark.sql("SELECT binary(NULL) AS ids"), tokenizer_path)
    ) == [(None, "")]
    assert values(encode_documents(nothing, tokenizer_path)) == []
