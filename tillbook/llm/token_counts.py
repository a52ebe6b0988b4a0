"""Corpus token statistics computed from an exact histogram of document lengths.

A corpus of t tokens has at most about sqrt(2t) distinct lengths, so the histogram is small. Its suffix
sums give totals, quantiles and the effect of any context limit without re-tokenizing the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.stored import materialize
from tillbook.llm.tasks import add_text_columns
from tillbook.llm.tokenizing import distribute_encoder
from tillbook.operators.rows import summarize

LENGTHS_PER_BAND = 4096


def count_tokens(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each ``text``. Null and empty texts have zero tokens."""
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer_path)
    return add_text_columns(
        documents,
        lambda texts: {"n_tokens": np.diff(get_encoder().encode(texts)[1])},
        "n_tokens long",
    )


def length_histogram(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its ``documents`` count and these statistics:

    - ``longer_documents`` and ``longer_tokens``: suffix sums over all greater lengths;
    - ``total_documents`` and ``total_tokens``: corpus-wide totals;
    - ``cumulative_share``: the fraction of documents of this length or shorter;
    - ``truncated_tokens``: the total token count if every document is truncated to this length.

    All rows are counted, including duplicates and null ids. Null and empty texts have length zero.
    Columns other than ``text`` are ignored. Empty input produces an empty histogram.
    """
    lengths_df = summarize(
        count_tokens(documents.select("text"), tokenizer_path),
        ["n_tokens"],
        documents="count(*)",
    )
    banded_df = materialize(
        lengths_df.selectExpr("*", f"n_tokens DIV {LENGTHS_PER_BAND} AS band")
    ).frame

    def suffix_sum_sql(expr: str, window: str) -> str:
        return f"coalesce(sum({expr}) OVER ({window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    # Texts are under 2^31 bytes, which bounds the number of bands in these unpartitioned windows.
    band_totals_df = summarize(
        banded_df,
        ["band"],
        documents="sum(documents)",
        tokens="sum(documents * n_tokens)",
    ).selectExpr(
        "band",
        f"{suffix_sum_sql('documents', 'ORDER BY band')} AS later_documents",
        f"{suffix_sum_sql('tokens', 'ORDER BY band')} AS later_tokens",
        "sum(documents) OVER () AS total_documents",
        "sum(tokens) OVER () AS total_tokens",
    )
    band_window = "PARTITION BY band ORDER BY n_tokens"
    suffix_sums_df = banded_df.join(F.broadcast(band_totals_df), "band").selectExpr(
        "n_tokens",
        "documents",
        f"later_documents + {suffix_sum_sql('documents', band_window)} AS longer_documents",
        f"later_tokens + {suffix_sum_sql('documents * n_tokens', band_window)} AS longer_tokens",
        "total_documents",
        "total_tokens",
    )
    return suffix_sums_df.selectExpr(
        "*",
        "(total_documents - longer_documents) / total_documents AS cumulative_share",
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each ``fraction``, return the smallest ``n_tokens`` whose ``cumulative_share`` is at least that fraction."""
    exploded_df = histogram.withColumn(
        "fraction", F.explode(F.lit(list(fractions)).cast("array<double>"))
    )
    return summarize(
        exploded_df.filter("cumulative_share >= fraction"),
        ["fraction"],
        n_tokens="min(n_tokens)",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the corpus-wide ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``.

    Totals are derived from the suffix sums at the first length above the limit. An empty histogram produces no rows.
    """
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    over_limit_df = summarize(
        exploded_df,
        ["context_limit", "total_tokens"],
        truncated_documents="max(if(n_tokens > context_limit, longer_documents + documents, 0))",
        their_tokens="max(if(n_tokens > context_limit, longer_tokens + documents * n_tokens, 0))",
    )
    lost_tokens_sql = "(their_tokens - context_limit * truncated_documents)"
    return over_limit_df.selectExpr(
        "context_limit",
        "truncated_documents",
        f"total_tokens - {lost_tokens_sql} AS kept_tokens",
        f"{lost_tokens_sql} AS lost_tokens",
    )
