"""Builders for raw test rows. All IDs, card numbers and addresses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.plans import facts
from tillbook.plans.history import History, customer_history
from tillbook.plans.silver import LINES, OPTIONS
from tillbook.schemas import TableSchema

FIRST_DAY = date(2024, 1, 1)
RAW_TABLES = (
    schemas.RAW_ORDER_ITEMS,
    schemas.RAW_OPTIONS,
    schemas.RAW_CALENDAR,
    schemas.ITEM_DELIVERIES,
    schemas.OPTION_DELIVERIES,
    schemas.UPLOADED_FILES,
    schemas.LISTING_RESPONSES,
    schemas.CALL_RESPONSES,
    schemas.PROMOTION_OFFERS,
    schemas.PROMOTION_ORDERS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day_at(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def hour_at(offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def line(
    lineitem_id: str | None = "l1",
    order_id: str | None = "o1",
    on: int = 0,
    **overrides,
) -> dict:
    """Build a valid order line priced at 10.00, created at noon UTC on day offset ``on``."""
    return {
        "app_name": "Web",
        "restaurant_id": "r1",
        "creation_time_utc": f"{day_at(on)}T12:00:00Z",
        "order_id": order_id,
        "user_id": "u1",
        "printed_card_number": None,
        "is_loyalty": "FALSE",
        "currency": "USD",
        "lineitem_id": lineitem_id,
        "item_category": "Mains",
        "item_name": "Soup",
        "item_price": "10.00",
        "item_quantity": "1",
    } | overrides


def option(
    lineitem_id: str | None = "l1",
    order_id: str | None = "o1",
    price: str | None = "1.00",
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "lineitem_id": lineitem_id,
        "option_group_name": "Extras",
        "option_name": "Cheese",
        "option_price": price,
        "option_quantity": "1",
    } | overrides


def make_calendar_row(on: int = 0, **overrides) -> dict:
    calendar_date = day_at(on)
    return {
        "date_key": calendar_date.strftime("%d-%m-%Y"),
        "day_of_week": calendar_date.strftime("%A"),
        "week": str(calendar_date.isocalendar().week),
        "month": str(calendar_date.month),
        "year": str(calendar_date.year),
        "is_weekend": str(calendar_date.weekday() >= 5),
        "is_holiday": "FALSE",
        "holiday_name": None,
    } | overrides


def make_listing_response(run_id: int, *type_uris: str | None, **overrides) -> dict:
    body = json.dumps({"collection": [{"uri": uri} for uri in type_uris]})
    return {
        "run_id": run_id,
        "organization": "org",
        "run_at": hour_at(run_id),
        "status_code": 200,
        "body": body,
    } | overrides


def make_call_response(response_id: int, *calls: dict | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "requested_type": "t1",
        "fetched_at": hour_at(response_id),
        "status_code": 200,
        "body": json.dumps({"collection": calls}),
    } | overrides


def make_upload(
    file_id: int, content: str, table_name: str = "order_items", **overrides
) -> dict:
    return {
        "file_id": file_id,
        "table_name": table_name,
        "file_name": "export.csv",
        "landed_at": hour_at(file_id),
        "content": content,
    } | overrides


def to_arrow_table(schema: TableSchema, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (name, _ARROW_TYPES[data_type]) for name, data_type in schema.types.items()
        ),
    )


def frame(spark: SparkSession, schema: TableSchema, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows))


def write_tables(
    output_dir: Path, rows_by_table: Mapping[TableSchema, Sequence[dict]]
) -> str:
    """Write all raw tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for schema in RAW_TABLES:
        pq.write_table(
            to_arrow_table(schema, rows_by_table.get(schema, [])),
            output_dir / f"{schema.name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, schema: TableSchema) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{schema.name}.parquet")).to_pylist()


def make_line_facts(
    spark: SparkSession, lines: Sequence[dict], options: Sequence[dict] = ()
) -> DataFrame:
    return facts.line_facts(
        LINES.clean(frame(spark, LINES.raw, lines)),
        OPTIONS.clean(frame(spark, OPTIONS.raw, options)),
    )


def history(spark: SparkSession, orders: Sequence[tuple[str, int, float]]) -> History:
    """Build the customer history from (user ID, day offset, net revenue) order tuples."""
    user_ids, day_offsets, amounts = zip(*orders)
    table = pa.table(
        {
            "user_id": user_ids,
            "order_date": [day_at(offset) for offset in day_offsets],
            "net": amounts,
        }
    )
    return customer_history(
        spark.createDataFrame(table).selectExpr(
            "*", "CAST(net AS decimal(38,2)) AS net_revenue", "false AS is_loyalty"
        )
    )


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as tuples, sorted with nulls first."""
    table = df.selectExpr(*expressions or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(data_dir: str | Path) -> set[str]:
    """List Parquet files under ``data_dir``. File names are random, so a rewritten file appears as a new path."""
    return {
        str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("*.parquet")
    }
