"""Byte-level context-tree weighting, following Willems, Shtarkov and Tjalkens (IEEE Trans. Inf. Theory, 1995).

Each byte is predicted bit by bit. Each binary decision has a context tree over the previous 0, 1, ...
bytes. A node mixes its own Krichevsky-Trofimov estimate with its children's, weighted by how well each
compresses the training text. Code lengths depend only on counts, not order, so Spark can aggregate them.

An n-gram is packed into one integer: the target byte is most significant, then its context from nearest to farthest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import factorize, to_lists, to_matrix
from tillbook.llm.stored import Materializer
from tillbook.llm.tasks import Columns, map_groups
from tillbook.operators.rows import summarize

# Subtrees below two bytes of context are weighted independently. Up to MAX_DEPTH, each has at most 256^3 n-grams.
SUBTREE_DEPTH, MAX_DEPTH = 2, 4
GRAMS_PER_GROUP = 20_000

_MIXTURES_SCHEMA = "gram long, n long, estimate array<double>, remainder array<double>, evidence array<double>"


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to eleven digits."""
    y = x + 8
    series = (
        (y - 0.5) * np.log(y)
        - y
        + 0.5 * math.log(2 * math.pi)
        + (1 / 12 - (1 / 360 - 1 / 1260 / y**2) / y**2) / y
    )
    return series - np.log(math.prod(x + step for step in range(8)))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _mix_levels(table: pa.Table, max_depth: int, min_depth: int) -> Columns:
    """Mix tree levels bottom-up, given n-grams with ``max_depth`` bytes of context and training counts ``n``.

    A bit's probability is ``estimate + remainder * p``, where p is its probability under the deeper levels.
    ``evidence`` is a node's weighted log-probability, split evenly across its n-grams to avoid double counting.
    If the input has no ``evidence`` column, its rows are treated as leaves.
    """
    grams = table["gram"].to_numpy()
    counts = table["n"].to_numpy()
    symbols, contexts = np.divmod(grams, 256**max_depth)
    is_leaf = "evidence" not in table.column_names
    estimate = np.zeros((8, len(table)))
    remainder = np.ones((8, len(table)))
    evidence = (
        np.zeros((8, len(table)))
        if is_leaf
        else to_matrix(table["evidence"].combine_chunks()).T.copy()
    )
    for bit in range(8):
        bit_prefix = (256 + symbols) >> (8 - bit)
        bit_value = (symbols >> (7 - bit)) & 1
        for depth in range(max_depth, min_depth - 1, -1):
            node_ids, nodes = factorize(
                (contexts >> 8 * (max_depth - depth)) << 8 | bit_prefix
            )
            bit_counts = np.bincount(
                2 * node_ids + bit_value, counts, 2 * len(nodes)
            ).reshape(-1, 2)
            kt_log_prob = _log_kt(*bit_counts.T)
            if is_leaf and depth == max_depth:
                weighted_log_prob, weight = kt_log_prob, 1.0
            else:
                log_total = np.logaddexp(
                    kt_log_prob, np.bincount(node_ids, evidence[bit])
                )
                weighted_log_prob = log_total - math.log(2)
                weight = np.exp(kt_log_prob - log_total)[node_ids]
            kt_estimate = (bit_counts[node_ids, bit_value] + 0.5) / (
                bit_counts.sum(axis=1)[node_ids] + 1
            )
            estimate[bit] = weight * kt_estimate + (1 - weight) * estimate[bit]
            remainder[bit] *= 1 - weight
            evidence[bit] = (weighted_log_prob / np.bincount(node_ids))[node_ids]
    mixtures = {"estimate": estimate, "remainder": remainder, "evidence": evidence}
    return {"gram": grams, "n": counts} | {
        name: to_lists(values.T) for name, values in mixtures.items()
    }


def gram_log_probabilities(
    counts: DataFrame, gram_count: int, depth: int, materializer: Materializer
) -> DataFrame:
    """Compute the ``log10_probability`` of each n-gram's target byte given its context.

    ``counts`` has ``gram_count`` rows of (``gram``, ``n``), where ``n`` is the count in the training
    text, or zero for an n-gram that is only being scored.
    """
    symbol = f"shiftright(gram, {8 * depth})"
    subtree = (
        f"shiftright(gram, {8 * (depth - SUBTREE_DEPTH)}) & {256**SUBTREE_DEPTH - 1}"
    )
    grouped = counts.selectExpr(
        "*", f"pmod(xxhash64({subtree}), {gram_count // GRAMS_PER_GROUP + 1}) AS part"
    )
    lower = map_groups(
        [grouped],
        "part",
        lambda table: _mix_levels(table, depth, SUBTREE_DEPTH),
        _MIXTURES_SCHEMA,
    )
    bigram = f"256 * {symbol} + (shiftright(gram, {8 * (depth - 1)}) & 255)"
    lower = materializer(
        lower.selectExpr(
            "gram", f"{bigram} AS short_gram", "n", "estimate AS deeper", "evidence"
        )
    ).frame

    # The upper levels have only one row per byte pair, so mix them in a single task and broadcast the result.
    evidence_sums = ", ".join(f"sum(evidence[{bit}])" for bit in range(8))
    totals = summarize(
        lower, ["short_gram"], n="sum(n)", evidence=f"array({evidence_sums})"
    )
    totals = totals.selectExpr("short_gram AS gram", "n", "evidence", "true AS part")
    upper = map_groups(
        [totals],
        "part",
        lambda table: _mix_levels(table, SUBTREE_DEPTH - 1, 0),
        _MIXTURES_SCHEMA,
    )
    upper = materializer(
        upper.selectExpr("gram AS short_gram", "estimate", "remainder")
    ).frame
    log_prob_expr = " + ".join(
        f"log10(estimate[{bit}] + remainder[{bit}] * deeper[{bit}])" for bit in range(8)
    )
    return lower.join(F.broadcast(upper), "short_gram").selectExpr(
        "gram", f"{log_prob_expr} AS log10_probability"
    )
