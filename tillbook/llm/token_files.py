"""Token ids stored as Arrow IPC stream files that a trainer can memory-map for zero-copy reads.

A dataset is a directory with one file per shard of consecutive documents, plus a Parquet
``manifest`` that lists the files in order. Each row of a file is a fixed-length sequence:

- ``input_ids``: a fixed-size list of the smallest unsigned integer type that fits the vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the ids and end offsets of the documents that end in the sequence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.arrays import to_binary, to_lists
from tillbook.llm.shards import SHARD_BYTES, repartition_by_shard, map_shards
from tillbook.llm.tasks import Columns, map_batches
from tillbook.llm.tokenizing import ID_TYPE, distribute_encoder
from tillbook.sources.files import join_path, qualify_path

SEQUENCES_PER_BATCH = 1024
MANIFEST = "shard int, file string, n_sequences long, n_tokens long, first_sequence long, first_token long"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceFile:
    """Random-access reader for a file's sequences. Local files are memory-mapped; remote files are fetched once."""

    def __init__(self, path: str):
        filesystem, resolved_path = _resolve_filesystem(path)
        with filesystem.open_input_file(resolved_path) as source:
            self.buffer = source.read_buffer()
        self.batches = list(pa.ipc.open_stream(self.buffer))

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file buffer."""
        batch_index, row_index = divmod(range(len(self))[index], len(self.batches[0]))
        batch = self.batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, the unpadded token ids, and each document's offsets into the token ids."""
        batch = pa.concat_batches(self.batches)
        sequence_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        end_offsets = (
            sequence_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        token_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        return (
            batch["doc_ids"].flatten(),
            token_ids.to_numpy(),
            np.append(0, end_offsets),
        )


def _build_sequence_table(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    length: int,
    pad_id: int,
) -> pa.Table:
    padding = (0, -len(token_ids) % length)
    padded_ids = np.pad(token_ids, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    sequence_indices, last_token_positions = np.divmod(offsets[1:] - 1, length)
    list_offsets = np.searchsorted(
        sequence_indices, np.arange(len(padded_ids) // length + 1)
    ).astype(np.int32)
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": to_lists(
                (last_token_positions + 1).astype(np.int32), list_offsets
            ),
        }
    )


def write_token_files(
    documents: DataFrame,
    dataset_dir: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``dataset_dir`` must be accessible to Spark and Arrow on every executor and must not already contain
    a dataset. Each task attempt uses a unique file name and the manifest is written last, so a lost
    executor can leave an orphaned file but cannot corrupt the dataset.

    Null and empty texts produce only ``end_id``, and long texts span multiple sequences. Null ids sort
    first. Rows with the same id are all written, ordered by text. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = documents.sparkSession
    get_encoder, dataset_dir = distribute_encoder(spark, tokenizer_path), qualify_path(
        spark, dataset_dir
    )

    def write_shard(shard: int, rows: pa.Table) -> Columns:
        token_ids, offsets = get_encoder().encode_ended(rows, end_id)
        downcast_ids = token_ids.astype(
            np.min_scalar_type(
                max(
                    get_encoder().tokenizer.get_vocab_size() - 1,
                    end_id,
                    token_ids.max(),
                )
            )
        )
        table = _build_sequence_table(
            rows["doc_id"].combine_chunks(),
            downcast_ids,
            offsets,
            sequence_length,
            end_id,
        )
        file_name = f"shard-{shard:07d}-{uuid.uuid4().hex}.arrows"
        filesystem, resolved_dir = _resolve_filesystem(dataset_dir)
        filesystem.create_dir(resolved_dir)
        with filesystem.open_output_stream(
            join_path(resolved_dir, file_name)
        ) as sink, pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table, SEQUENCES_PER_BATCH)
        return {
            "shard": [shard],
            "file": [file_name],
            "n_sequences": [len(table)],
            "n_tokens": [len(token_ids)],
        }

    files_df = map_shards(
        documents,
        write_shard,
        "shard int, file string, n_sequences long, n_tokens long",
        shard_bytes,
    )
    files_df.selectExpr(
        "*",
        "sum(n_sequences) OVER (ORDER BY shard) - n_sequences AS first_sequence",
        "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS first_token",
    ).write.parquet(join_path(dataset_dir, "manifest"))


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest, which has one row per file with its global sequence and token offsets."""
    return spark.read.schema(MANIFEST).parquet(join_path(dataset_dir, "manifest"))


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset, excluding padding), ``n_tokens`` and ``ids``."""
    dataset_dir = qualify_path(spark, dataset_dir)

    def read_shards(manifest_batch: pa.RecordBatch) -> Iterator[Columns]:
        for entry in manifest_batch.to_pylist():
            doc_ids, token_ids, offsets = SequenceFile(
                join_path(dataset_dir, entry["file"])
            ).documents()
            yield {
                "doc_id": doc_ids,
                "start": entry["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(token_ids.astype(ID_TYPE), offsets),
            }

    manifest_df = repartition_by_shard(read_manifest(spark, dataset_dir))
    return map_batches(
        manifest_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
