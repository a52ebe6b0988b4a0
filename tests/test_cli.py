"""End-to-end CLI tests, from raw exports to query results."""

from __future__ import annotations

import shlex

import pytest

from tests.awkward import export_csv
from tests.rows import (
    make_calendar_row,
    day_at,
    frame,
    line,
    option,
    values,
    write_tables,
)
from tillbook import schemas
from tillbook.cli import QUERIES, main
from tillbook.sources.tables import ParquetTable, create_empty_df


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command in the test Spark session and returns stdout with spaces removed."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out.replace(" ", "")

    yield run_command
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)
    spark.sql("DROP DATABASE IF EXISTS gold CASCADE")


@pytest.fixture
def tables(tmp_path) -> str:
    rows_by_table = {
        schemas.RAW_ORDER_ITEMS: [
            line(),
            line(),
            line("l2", "o2", 3, user_id="u2"),
            line(item_price="free"),
        ],
        schemas.RAW_OPTIONS: [option(price="-2")],
        schemas.RAW_CALENDAR: [make_calendar_row()],
        schemas.ITEM_DELIVERIES: [line("l3", "o3", 4, landed_on=day_at(5))],
    }
    return write_tables(tmp_path / "tables", rows_by_table)


def test_individual_jobs_run_end_to_end_from_exports_to_sql(
    spark, run, tables, tmp_path
):
    raw_dir = export_csv(tables, tmp_path / "raw")
    silver_dir = tmp_path / "silver"
    gold_dir = tmp_path / "gold"
    assert "|order_items|4|2|1|1|" in run(
        f"cleanse --raw {raw_dir} --silver {silver_dir} --quarantine {tmp_path}/rejects"
    )
    assert "|fact_customer_daily|5|4|18.0|" in run(
        f"model --silver {silver_dir} --gold {gold_dir} --churn-days 2"
    )
    assert "|fact_order|order_date|date|true|2|" in run(f"register --gold {gold_dir}")
    run(
        f"sql --gold {gold_dir} --save {tmp_path}/answer 'SELECT * FROM fact_customer_daily WHERE churn_risk'"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/answer"), "user_id", "snapshot_date"
    ) == [("u1", day_at(3))]


def test_warehouse_refresh_deliver_dashboards_and_reconcile_commands(
    spark, run, tables, tmp_path
):
    raw_dir = export_csv(tables, tmp_path / "raw")
    gold_dir = f"{tmp_path}/gold"
    assert "|2024-01-04|2|18.0|2|1|" in run(
        f"refresh --raw {raw_dir} --warehouse {tmp_path}"
    )
    assert "|dim_customer|1|1|" in run(
        f"deliver --tables {tables} --warehouse {tmp_path}"
    )
    assert "|sales|daily|3|" in run(
        f"dashboards --gold {gold_dir} --output {tmp_path}/pages"
    )
    run(f"reconcile --gold {gold_dir}")

    mart = ParquetTable(spark, gold_dir, schemas.SALES_TRENDS)
    mart.overwrite_partition(day_at(3), create_empty_df(spark, mart.schema))
    with pytest.raises(SystemExit, match="2024-01-04"):
        run(f"reconcile --gold {gold_dir}")


def test_stream_resumes_from_checkpoint(spark, run, tmp_path):
    for rows, expected_output in ([line()], "|r1|Web|1|0|0|0.0|"), (
        [line(user_id=" ")],
        "|r1|Web|2|1|1|50.0|",
    ):
        frame(spark, schemas.RAW_ORDER_ITEMS, rows).write.parquet(
            f"{tmp_path}/order_items.parquet", mode="append"
        )
        assert expected_output in run(
            f"stream reject-rates --tables {tmp_path} --output {tmp_path}/view"
        )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.split())
