"""Tests for token file round trips and zero-copy reads."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    library_ids,
    sort_nulls_first,
    make_edge_case_rows,
    ids_to_bytes,
)
from tests.rows import values
from tillbook.llm.queries import WORD_TOKENIZER
from tillbook.llm.token_files import (
    SequenceFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tillbook.llm.tokenizing import tokenizer_file


def write(corpus_df, output_dir: Path) -> None:
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    write_token_files(
        corpus_df,
        str(output_dir),
        tokenizer,
        end_id=1,
        sequence_length=64,
        shard_bytes=5000,
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    return [
        (doc_id, [*library_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text, *_ in sort_nulls_first(make_edge_case_rows())
    ]


@pytest.fixture(scope="module")
def dataset(odd, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("datasets") / "with space"
    write(odd, output_dir)
    (output_dir / "shard-0000000-of-a-lost-task.arrows").write_bytes(b"cut short")
    return output_dir


def test_round_trip_preserves_all_documents_in_order(spark, dataset, expected):
    offsets = np.cumsum([0, *(len(token_ids) for _, token_ids in expected)])
    assert values(read_token_files(spark, str(dataset))) == [
        (doc_id, offset, len(token_ids), ids_to_bytes(token_ids))
        for (doc_id, token_ids), offset in zip(expected, offsets)
    ]


def test_sequences_are_fixed_length_zero_copy_views(spark, dataset, expected):
    token_stream, sequence_count = [], 0
    manifest = values(
        read_manifest(spark, str(dataset)), "first_token", "first_sequence", "file"
    )
    for first_token, first_sequence, file_name in manifest:
        assert (first_token, first_sequence) == (len(token_stream), sequence_count)
        shard = SequenceFile(str(dataset / file_name))
        mapped_addresses = range(
            shard.buffer.address, shard.buffer.address + shard.buffer.size
        )
        sequence_count += len(shard)
        for token_ids, mask in shard:
            assert (token_ids.dtype, len(token_ids), len(mask)) == (np.uint16, 64, 64)
            assert (
                token_ids.ctypes.data in mapped_addresses
                and mask.buffers()[1].address in mapped_addresses
            )
            token_stream += token_ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert len(manifest) > 4
    assert token_stream == [
        token_id for _, token_ids in expected for token_id in token_ids
    ]


def test_write_fails_if_dataset_exists(odd, dataset):
    with pytest.raises(AnalysisException, match="already exists"):
        write(odd, dataset)


def test_empty_corpus_writes_empty_dataset(spark, nothing, tmp_path):
    write(nothing, tmp_path)
    assert values(read_token_files(spark, str(tmp_path))) == []
