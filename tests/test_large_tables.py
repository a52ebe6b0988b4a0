"""Tests that large-table code paths match small-table results without a full shuffle. All orders are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from tests.rows import day_at, frame, line, option, values, write_tables
from tests.work import TaskMetrics, recorded_tasks
from tillbook import schemas
from tillbook.operators.changes import KeySet, compute_upsert_changes, with_change_type
from tillbook.operators.key_filter import BloomFilter
from tillbook.plans.line_blocks import LineBlocks
from tillbook.reports.queries import revenue_reconciliation

# Use incompressible item names so that a single shuffle of the lines dominates total shuffle bytes.
LINE_COUNT, NAME_BYTES = 1000, 2000
LINES_BYTES = LINE_COUNT * NAME_BYTES
LONG_LINES = [
    line(
        f"l{n}",
        f"o{n // 2}",
        n // 400,
        item_name=Random(n).randbytes(NAME_BYTES // 2).hex(),
    )
    for n in range(LINE_COUNT)
]
LATE_LINES = [
    LONG_LINES[5],
    line("l900", "o450", 0),
    line("l7", "o3", 2),
    line("a", "o1", 2),
]


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch) -> None:
    monkeypatch.setattr("tillbook.sources.scratch.SMALL_BYTES", 0)


@pytest.fixture(scope="module")
def long_lines(tmp_path_factory) -> str:
    tables = {
        schemas.RAW_ORDER_ITEMS: LONG_LINES + LATE_LINES,
        schemas.RAW_OPTIONS: [
            option("l2", "o1"),
            option("l2", "o1", "-3"),
            option("a", "o1"),
            option("l9", "o1"),
        ],
        schemas.ITEM_DELIVERIES: [line("l4", "o2", 3, landed_on=day_at(4))],
    }
    return write_tables(tmp_path_factory.mktemp("long_lines"), tables)


def shuffled_bytes(tasks: list[TaskMetrics]) -> int:
    return sum(task.shuffled_bytes for task in tasks)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_of_any_size_flags_all_duplicate_keys_and_preserves_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tillbook.operators.key_filter.MAX_WORDS", words)
    df = spark.range(1020).selectExpr("nullif(id % 1000, 0) AS key")
    duplicate_filter = BloomFilter.of_repeats(df, ["key"])
    assert duplicate_filter.others(df).filter("key IS NULL OR key < 20").isEmpty()
    assert values(
        duplicate_filter.others(df).union(duplicate_filter.candidates(df))
    ) == values(df)


def test_key_set_over_broadcast_limit_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.changes.MAX_BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    existing_df = session.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "id AS amount"
    )
    keys = KeySet(session.range(200).selectExpr("int(nullif(id, 0)) AS key"), "key")
    with recorded_tasks(spark) as tasks:
        assert values(keys.pick(existing_df), "amount") == [(n,) for n in range(200)]
        assert values(keys.drop(existing_df), "amount") == [
            (n,) for n in range(200, 20_000)
        ]
    assert sum(task.shuffled_rows for task in tasks) < 4000


def test_upsert_does_not_shuffle_incoming_rows_without_key_conflicts(spark):
    existing_df, incoming_df = (
        frame(spark, schemas.RAW_ORDER_ITEMS, rows)
        for rows in ([line(item_price="99")], LONG_LINES)
    )
    with recorded_tasks(spark) as tasks:
        changes = values(
            compute_upsert_changes(
                existing_df, incoming_df, ["lineitem_id"], ["item_price"]
            )
        )
    assert shuffled_bytes(tasks) < LINES_BYTES / 4
    assert set(changes) == {
        *values(incoming_df, "*", "'added'"),
        *values(existing_df, "*", "'removed'"),
    }


def test_line_blocks_are_not_used_for_skewed_order_ids(spark, monkeypatch):
    monkeypatch.setattr("tillbook.plans.line_blocks.MAX_ORDER_ROWS", 100)
    uniform, skewed = (
        spark.range(3000).selectExpr(f"{key_expr} AS order_id")
        for key_expr in ("id", "least(id, 2000)")
    )
    assert [
        LineBlocks.suit(*pair)
        for pair in ((uniform, uniform), (skewed, uniform), (uniform, skewed))
    ] == [True, False, False]


def test_with_change_type_does_not_shuffle_unchanged_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    changes_df = session.sql(
        "SELECT * FROM VALUES (0L, 'added'), (1L, 'added'), (1L, 'removed') AS changes(id, change)"
    )
    with recorded_tasks(spark) as tasks:
        labelled = values(with_change_type(session.range(5000), changes_df, ["id"]))
    assert labelled == [
        (0, "inserted"),
        (1, "updated"),
        *((n, "unchanged") for n in range(2, 5000)),
    ]
    assert sum(task.shuffled_rows for task in tasks) < 100
