"""Tests for the pipeline stages on injected and edge-case rows, and for the digests that queries report."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    library,
    library_ids,
    make_edge_case_rows,
    ids_to_bytes,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash import fingerprint
from tests.rows import values
from tillbook.llm import queries
from tillbook.sources.scratch import materialize

ORIGINAL = generate_prose("original", 400)
OWN = generate_prose("own", 300)
PASSAGE = " ".join(ORIGINAL.split()[100:180])
# Synthetic documents: an original, followed by cases that successive stages should drop or shorten.
INJECTED_DOCUMENTS = {
    2000: ORIGINAL,
    2001: generate_prose("junk", 90).replace(" ", "$$$ "),
    2002: " ".join(str(10_000 + 37 * i) for i in range(90)),
    2003: ORIGINAL.replace(" ", "\t", 3),
    2004: PASSAGE,
    2005: f"{OWN} {PASSAGE}",
}


@pytest.fixture(scope="module")
def results(spark) -> list:
    stage_dfs = [
        materialize(
            with_conflicting_columns(
                documents(spark, [*make_edge_case_rows(), *INJECTED_DOCUMENTS.items()])
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    return stage_dfs


def test_each_stage_removes_targeted_cases_and_keeps_clean_documents(results):
    clean_rows = {
        (doc_id, text)
        for doc_id, text, *_ in make_edge_case_rows()
        if len(split_words(text)) >= 50
    }
    for first_remaining_id, stage_df in zip(range(2002, 2006), results[1:]):
        rows = values(stage_df, "doc_id", "text")
        assert stage_df.schema == results[0].schema
        assert [doc_id for doc_id, _ in rows if doc_id in INJECTED_DOCUMENTS] == [
            2000,
            *range(first_remaining_id, 2006),
        ]
        assert {row for row in rows if row[0] not in INJECTED_DOCUMENTS} == clean_rows
    assert values(results[4].filter("doc_id = 2005"), "text", "n_chars") == [
        (OWN, len(OWN))
    ]


def test_packs_all_remaining_documents(results):
    remaining = values(results[4], "coalesce(doc_id, -1)", "text")
    expected = sorted(
        (doc_id, len(library_ids(queries.BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in remaining
    )
    assert (
        values(results[5].filter("start = 0"), "coalesce(doc_id, -1)", "doc_tokens")
        == expected
    )
    assert values(results[5], "sum(length)") == [
        (sum(token_count for _, token_count in expected),)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_query_digests_match_reference_results(spark, tmp_path):
    texts = [None, "Hello, Wörld!"]
    data_dir = str(tmp_path)
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    word_token_ids, byte_token_ids = (
        library_ids(name, texts[1])
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    decoded = library(queries.WORD_TOKENIZER).decode(
        word_token_ids, skip_special_tokens=False
    )

    assert values(queries.token_file_contents(spark, data_dir)) == [
        (0, 0, 1, crc32(ids_to_bytes([1]))),
        (1, 1, len(word_token_ids) + 1, crc32(ids_to_bytes([*word_token_ids, 1]))),
    ]
    assert values(queries.bpe_round_trip(spark, data_dir)) == [
        (0, 0, sha256().hexdigest(), sha256().hexdigest()),
        (
            1,
            len(word_token_ids),
            sha256(ids_to_bytes(word_token_ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        ),
    ]
    assert values(queries.packed_pieces(spark, data_dir)) == [
        (0, 0, 1, crc32(ids_to_bytes([0])), 1, 0, 0),
        (
            1,
            0,
            len(byte_token_ids) + 1,
            crc32(ids_to_bytes([*byte_token_ids, 0])),
            len(byte_token_ids) + 1,
            0,
            1,
        ),
    ]
    assert values(queries.simhash_groups(spark, data_dir)) == [
        (0, "0" * 16, 0),
        (1, f"{fingerprint(texts[1]):016x}", 1),
    ]
