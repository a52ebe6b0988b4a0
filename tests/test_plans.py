"""Tests for physical plan properties that affect scalability but are not visible in small query results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.rows import day_at
from tillbook.cli import QUERIES
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import ALL_RULES, LINES
from tillbook.sources.tables import ParquetTable


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("rules", ALL_RULES, ids=lambda rules: rules.name)
def test_partial_deduplication_runs_before_shuffle(cluster, sample, plan_of, rules):
    _, before_shuffle = plan_of(OrderModel(cluster, sample).clean(rules)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


def test_cleansing_parses_each_value_once(cluster, sample, plan_of):
    assert plan_of(OrderModel(cluster, sample).lines).count("RLIKE(item_price") == 1


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("fact_order_item", 2, 4),
        ("fact_order", 2, 5),
        ("dim_customer", 2, 6),
        ("dim_restaurant", 1, 3),
        ("call_log", 2, 2),
        ("csv_order_items", 1, 0),
        ("csv_file_audit", 1, 0),
    ],
)
def test_each_input_is_scanned_once_without_python_udfs(
    cluster, sample, plan_of, name, scans, shuffles
):
    plan = plan_of(QUERIES[name](cluster, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_daily_snapshot_has_no_shuffle_sort_or_window_after_explode(
    cluster, sample, plan_of
):
    after_explode, _ = plan_of(QUERIES["fact_customer_daily"](cluster, sample)).split(
        "Generate", 1
    )
    assert not re.search("Exchange|Sort|Window", after_explode)


def test_scans_use_column_pruning_and_predicate_pushdown(cluster, sample, plan_of):
    fill_counts_plan, csv_items_plan = (
        plan_of(QUERIES[name](cluster, sample))
        for name in ("default_fill_counts", "csv_order_items")
    )
    assert (
        "ReadSchema: struct<is_loyalty:string,currency:string,item_category:string>"
        in fill_counts_plan
    )
    assert "EqualTo(table_name,order_items)" in csv_items_plan


def test_reading_selected_dates_prunes_other_partitions(
    cluster, awkward_weeks, tmp_path
):
    table = ParquetTable(cluster, str(tmp_path), LINES.silver)
    table.overwrite(OrderModel(cluster, awkward_weeks).lines)
    scanned_partitions = {
        Path(file).parent.name
        for file in table.read_parts([day_at(0), day_at(63), day_at(999)]).inputFiles()
    }
    assert scanned_partitions == {f"order_date={day_at(0)}", f"order_date={day_at(63)}"}
