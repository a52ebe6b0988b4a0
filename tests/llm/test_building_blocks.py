"""Tests for batch slicing, hashing, size-aware joins, tiled comparisons and connected components."""

from __future__ import annotations

import weakref
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import documents
from tests.rows import values
from tillbook.llm.components import label_components
from tillbook.llm.corpus import Corpus
from tillbook.llm.hashing import xxh64
from tillbook.llm.stored import join_lookup, materialize, workspace
from tillbook.llm.tasks import SLICE_BYTES, SLICE_ROWS, add_text_columns, split_batch
from tillbook.llm.tiles import link_in_tiles
from tillbook.llm.worker_memory import once_per_stage, tidy_memory


def test_split_batch_limits_slice_size_and_isolates_oversized_text():
    texts = [
        *[""] * (SLICE_ROWS + 1),
        "x" * 2 * SLICE_BYTES,
        *["y" * (SLICE_BYTES // 3)] * 3,
    ]
    assert [len(part) for part in split_batch(pa.table({"text": texts}))] == [
        SLICE_ROWS,
        1,
        1,
        2,
        1,
    ]


def test_xxh64_matches_reference_for_all_range_lengths():
    data = np.random.default_rng(1).integers(256, size=70, dtype=np.uint8)
    starts, stops = np.triu_indices(71)
    expected = [
        xxhash.xxh64_intdigest(data[start:stop], 42)
        for start, stop in zip(starts, stops)
    ]
    assert xxh64(data, starts, stops, 42).tolist() == expected


def test_invalid_utf8_is_passed_to_tasks_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert values(
        add_text_columns(invalid_df, lambda texts: {"seen": texts}, "seen string"),
        "seen",
    ) == [("a�b",)]


def test_worker_caches_object_within_stage_and_evicts_it_in_next():
    with patch("tillbook.llm.worker_memory.TaskContext") as context:
        context.get().stageId.return_value = 1
        cached_ref = weakref.ref(once_per_stage(np.zeros, 3))
        with tidy_memory():
            assert once_per_stage(np.zeros, 3) is cached_ref()
        context.get().stageId.return_value = 2
        with tidy_memory():
            assert cached_ref() is None


def test_large_lookup_join_spreads_skewed_key_across_partitions(
    spark, without_broadcasts
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup = materialize(
        session.sql(
            "SELECT * FROM VALUES (NULL, 'dominant'), (1L, 'rare') AS t(key, name)"
        )
    )
    actual = values(
        join_lookup(skewed_df, lookup, ["key"], "left", spread_by="id"),
        "name",
        "spark_partition_id()",
    )
    assert Counter(name for name, _ in actual) == {
        "dominant": 3000,
        "rare": 1,
        None: 5999,
    }
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < 1.3 * 9000 / 8
    )


@pytest.mark.parametrize(
    ("hashed_bytes", "join"), [(1 << 20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_joining_large_results_does_not_shuffle_bucketed_texts(
    spark, without_broadcasts, monkeypatch, capsys, hashed_bytes, join
):
    monkeypatch.setattr("tillbook.llm.corpus.HASHED_BYTES", hashed_bytes)
    tables_before = values(spark.sql("SHOW TABLES"))
    corpus = Corpus(
        documents(spark, [(1, "found"), (1, "other"), (2, None), (None, "found")])
    )
    results = materialize(
        corpus.texts()
        .filter("text = 'found'")
        .selectExpr("doc_id", "version", "7 AS finding")
    )
    matched_df = corpus.texts_with(results)
    all_rows_df = corpus.rows_with(results)
    for joined_df in (matched_df, all_rows_df):
        joined_df.explain()
        plan = capsys.readouterr().out
        assert join in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert set(matched_df.inputFiles()) == set(all_rows_df.inputFiles())
    assert values(matched_df, "doc_id", "text", "finding") == [(1, "found", 7)]
    assert values(all_rows_df, "row.doc_id", "row.text", "finding") == [
        (None, "found", None),
        (1, "found", 7),
        (1, "other", None),
        (2, None, None),
    ]
    assert values(spark.sql("SHOW TABLES")) == tables_before


def test_empty_corpus_can_be_bucketed(nothing, without_broadcasts):
    corpus = Corpus(nothing)
    assert (
        values(corpus.rows_with(materialize(corpus.texts().drop("text"))), "doc_id")
        == []
    )


def test_tiles_compare_each_pair_in_bucket_exactly_once(spark):
    members_df = spark.range(90).selectExpr(
        "id DIV 60 AS bucket", "int(id % 3) AS level", "struct(id AS member) AS item"
    )

    def match_all_pairs(left, right):
        yield left.field("member").to_numpy()[:, None] + right.field(
            "member"
        ).to_numpy() >= 0

    with workspace(spark) as checkpoint:
        edges_df = link_in_tiles(
            members_df,
            match_all_pairs,
            checkpoint,
            tile_size=6,
            partner_levels="array(level, level + 1)",
        )
        actual = values(edges_df.groupBy("member").sum("n_links"))
    assert actual == [
        (
            member,
            sum(
                member // 60 == other // 60 and abs(member % 3 - other % 3) <= 1
                for other in range(90)
            )
            - 1,
        )
        for member in range(90)
    ]


def test_contracts_chain_and_star_graphs_until_they_fit_one_task(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.components.LINKS_PER_TASK", 60)
    edges_df = spark.range(600).selectExpr(
        "id AS member", "IF(id < 300, least(id + 1, 299), 300) AS other"
    )
    members_by_label = defaultdict(list)
    with workspace(spark) as checkpoint:
        for member, label in values(label_components(edges_df, checkpoint)):
            members_by_label[label].append(member)
    assert sorted(members_by_label.values()) == [
        list(range(300)),
        list(range(300, 600)),
    ]
