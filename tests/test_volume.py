"""Tests that jobs avoid unnecessary shuffles and writes of large tables. All customers and orders are synthetic."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.rows import day_at, line, values, write_tables
from tests.work import recorded_tasks
from tillbook import schemas
from tillbook.jobs.warehouse import load_from_model
from tillbook.operators.changes import KeySet, difference
from tillbook.plans.model import OrderModel
from tillbook.reports.sales import subtotals
from tillbook.sources.csv_folders import read_csv_folder, write_csv_folder
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ParquetTable

CUSTOMERS, DAYS = 1000, 70
SNAPSHOT_ROWS = CUSTOMERS * DAYS
FIRST_ORDERS = [
    line(f"l{n}", f"o{n}", user_id=f"u{n}", item_price=str(1 + n % 5))
    for n in range(CUSTOMERS)
]


@pytest.fixture(scope="module")
def idle_customers(tmp_path_factory) -> str:
    """Write a dataset with few orders, many inactive days and a late order that changes other customers' tiers."""
    tables = {
        schemas.RAW_ORDER_ITEMS: [
            *FIRST_ORDERS,
            line("last", "last", DAYS - 1, user_id="u0"),
        ],
        schemas.ITEM_DELIVERIES: [
            line("l4", "o4", 1, user_id="u4", item_price="1", landed_on=day_at(DAYS))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("idle_customers"), tables)


def test_stored_staged_and_scratch_tables_use_zstd_compression(spark, tmp_path):
    df = spark.range(3, numPartitions=1)
    ParquetTable(
        spark, str(tmp_path), schemas.TableSchema("stored", "id bigint")
    ).overwrite(df)
    Journal(spark, str(tmp_path / "journal"), 0).stage("staged", lambda: df)
    materialize(df, str(tmp_path / "scratch"))
    codecs = [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 3


def test_table_load_cleans_up_shuffle_files(spark, warehouse, idle_customers):
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    load_from_model(
        OrderModel(spark, idle_customers), warehouse, [schemas.SILVER_ORDER_ITEMS]
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_large_key_set_lookup_with_few_matches_avoids_shuffling_full_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.changes.MAX_BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = session.range(2000).selectExpr("nullif(id, 0) AS key", "id AS amount")
    matched_df = KeySet(
        session.range(1998, 4000).selectExpr("nullif(id, 3000) AS key"), "key"
    ).pick_few(stored_df)
    with recorded_tasks(spark) as tasks:
        assert values(matched_df, "amount", "key") == [
            (0, None),
            (1998, 1998),
            (1999, 1999),
        ]
    assert sum(task.shuffled_rows for task in tasks) < 100


def test_subtotal_parallelism_scales_with_line_count(spark, monkeypatch):
    monkeypatch.setattr("tillbook.reports.sales.SUBTOTAL_LINES_PER_TASK", 1000)
    dimensions = (
        "DATE '2024-01-01' AS order_date",
        "'r1' AS restaurant_id",
        "'Mains' AS item_category",
    )
    lines_df = spark.range(40_000).selectExpr(
        *dimensions,
        "id order_id",
        "id DIV 2 user_id",
        "2 net_revenue",
        "1 item_quantity",
    )
    with recorded_tasks(spark) as tasks:
        actual = values(
            subtotals(lines_df),
            "net_revenue",
            "items_sold",
            "order_count",
            "customer_count",
        )
    assert actual == [(80_000, 40_000, 40_000, 20_000)] * 8
    assert sum(250 < task.shuffled_rows < 1250 for task in tasks) >= 80


def test_gzip_csv_export_round_trips(spark, tmp_path):
    rows = [("a", ' two\nlines, "quoted" '), ("b", "plain")]
    write_csv_folder(
        spark.createDataFrame(rows, ["id", "note"]), str(tmp_path), compression="gzip"
    )
    assert list(tmp_path.glob("*.csv.gz"))
    assert (
        values(read_csv_folder(spark, str(tmp_path), ["note", "id"]), "id", "note")
        == rows
    )
