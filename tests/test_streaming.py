"""Tests that streaming views converge to their batch definitions regardless of arrival order or failures."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery
from tests.rows import to_arrow_table, day_at, frame, line, option, read_rows, values
from tests.stops import run_with_failure_at_each_step
from tillbook.schemas import RAW_OPTIONS, RAW_ORDER_ITEMS, TableSchema
from tillbook.session import run_concurrently
from tillbook.streaming.intake import LiveSilverLines
from tillbook.streaming.landing import VIEWS
from tillbook.streaming.orders import ChurnAlerts, HourlySales, OrderTotals
from tillbook.streaming.views import LiveView, read_file_stream

STREAM_DEFINITIONS = {
    "silver-lines": "silver_order_items",
    "reject-rates": "reject_rates",
    "hourly-sales": "hourly_sales",
    "order-totals": "order_totals",
    "customer-value": "dim_customer",
    "churn-alerts": "churn_alerts",
    "call-metrics": "call_completion",
}


def write_landing_file(folder: Path, table: TableSchema, rows: list[dict]) -> None:
    (folder / table.name).mkdir(exist_ok=True)
    file_index = len(list((folder / table.name).iterdir()))
    pq.write_table(
        to_arrow_table(table, rows), folder / table.name / f"{file_index}.parquet"
    )


def start(view: LiveView, folder: Path) -> StreamingQuery:
    """Start the view from its checkpoint, processing one micro-batch per available file before stopping."""
    streams = (
        read_file_stream(view.spark, str(folder / table.name), table, 1)
        for table in view.follows
    )
    return view.start(*streams, availableNow=True)


@pytest.fixture(scope="module")
def restarted_views(spark, awkward_weeks, tmp_path_factory) -> dict[str, LiveView]:
    """Return all views after three batches of randomly ordered rows, with a failure injected at each step."""
    folder = tmp_path_factory.mktemp("landing")
    views = {
        name: view_class.over(spark, awkward_weeks, str(folder / name))
        for name, view_class in VIEWS.items()
    }
    for table in {table for view in views.values() for table in view.follows}:
        rows = read_rows(awkward_weeks, table)
        Random(table.name).shuffle(rows)
        for batch_index in range(3):
            write_landing_file(folder, table, rows[batch_index::3])

    def run_all_views() -> None:
        run_concurrently(
            spark, *(start(view, folder).awaitTermination for view in views.values())
        )

    assert run_with_failure_at_each_step(run_all_views, runs=3) >= 9
    return views


@pytest.mark.parametrize("kind", [LiveSilverLines, HourlySales])
def test_replaying_completed_batch_is_idempotent(spark, tmp_path, kind):
    view = kind(spark, str(tmp_path))
    batch_df = frame(spark, RAW_ORDER_ITEMS, [line("a"), line("b"), {}])
    assert values(view.read()) == []
    view.update(batch_df, 0)
    first_result = values(view.read())
    view.update(batch_df, 0)
    assert values(view.read()) == first_result != []


def test_early_option_is_buffered_and_matched_against_deduplicated_line(
    spark, tmp_path
):
    view = OrderTotals(spark, str(tmp_path / "view"))

    def process_batch(lines, options):
        write_landing_file(tmp_path, RAW_ORDER_ITEMS, lines)
        write_landing_file(tmp_path, RAW_OPTIONS, options)
        start(view, tmp_path).awaitTermination()
        return values(view.read(), "order_id", "net_revenue")

    assert process_batch([], [option(price="-2")]) == []
    assert process_batch([line()], []) == [("o1", 8)]
    assert process_batch([line(order_id="o0")], []) == [("o0", 10)]


def test_churn_alerts_fire_on_inactivity_and_are_retracted_by_late_data(
    spark, tmp_path
):
    view = ChurnAlerts(spark, str(tmp_path / "view"))

    def process_order(order_id: str, user_id: str, day_offset: int):
        write_landing_file(
            tmp_path,
            RAW_ORDER_ITEMS,
            [line(order_id, order_id, day_offset, user_id=user_id)],
        )
        start(view, tmp_path).awaitTermination()
        return values(view.read(), "user_id", "alert_date", "returned_on")

    assert process_order("a", "idle", 0) == []
    assert process_order("b", "other", 46) == [("idle", day_at(46), None)]
    assert process_order("b", "other", 45) == []
    assert process_order("c", "idle", 47) == [("idle", day_at(46), day_at(47))]
    assert process_order("d", "idle", 1) == []
