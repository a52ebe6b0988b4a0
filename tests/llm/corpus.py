"""Builders for small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.tokenizing import tokenizer_file

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing",
    "de": "sch ein ung ich ver keit zu ge ü ß pf ber",
    "ru": "ст но то на ен ов ни ра во ко ый щ",
}
# Output and intermediate column names that could collide with columns in a caller's table.
CONFLICTING_COLUMNS = (
    "row result member version bucket level salt block shard part place ranges edit key n ids n_tokens start "
    "score kept n_words fingerprint component_id held_out lang_pred removed n_links pivots"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate a single line of synthetic sentences, deterministic for a given seed."""
    rng = Random(str(seed))
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "Two  WORDS\n",
    "\n\nsame line\nsame line\n \n \nsame line \nsame line\r\n",
    "a a a a a a",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x no break   wide\x85 \x00 \x1c\x1f ﻿",
    "日本語の文。 次の文！ 🙂👍🏽 ١٢٣ 12345 3.14 #*$%&|<>",
    "it's I'LL we've 'd <|endoftext|>  <|startoftext|>x<|ENDOFTEXT|> \n <|endoftext|>",
    "1234 5678 ... !!!",
    "x" * 3000 + " " + "ab" * 3000,
    "\n".join(generate_prose(f"long{line}", 900) for line in range(110)),
]


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in full_rows
        ],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows of edge-case and regular texts, with a duplicate row, a duplicate id and a null in each column."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 20 + 13 * seed) for seed in range(25)),
    ]
    rows = [(7 * i - 20, text, "en", "web") for i, text in enumerate(texts)]
    Random(1).shuffle(rows)
    duplicate_row = (1000, generate_prose("twice", 70), "en", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (1000, generate_prose("same id", 60), None, "web"),
        (None, generate_prose("no id", 80), "en", None),
    ]


def sort_nulls_first(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t\n\x0b\x0c\r]+", (text or "").translate(_LOWER if lower else {})
    )


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency, labels, labels[:, None])
        .min(axis=1)
        .clip(max=labels),
    ):
        labels = new_labels
    return labels
