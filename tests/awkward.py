"""Generators for small raw tables of dirty data. All values, including the corrupted ones, are synthetic.

Prices come from a short list so that customers tie. Orders are skewed: one account and one restaurant each get
a third. Duplicate keys have conflicting values, and deliveries move line items between days, orders and customers.
"""

from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random

from tests.rows import (
    make_call_response,
    make_calendar_row,
    day_at,
    hour_at,
    line,
    make_listing_response,
    option,
    read_rows,
    make_upload,
)
from tillbook import schemas
from tillbook.schemas import TableSchema

BOM = "\N{BYTE ORDER MARK}"
BLANK_VALUES = (None, "", "  ")
EDGE_CASE_VALUES = {
    "creation_time_utc": (
        "2024-02-30",
        "2024-01-05T25:00:00Z",
        "05/01/2024",
        "now",
        "2024",
        "2024-01-08\t",
    ),
    "user_id": ("U1", "u1\t"),
    "is_loyalty": ("T", "2", "yEs"),
    "currency": ("cad", "€"),
    "item_category": ("mains", "Mains\t", "Cafe\u0301"),
    "item_name": ('Soup, "hot"', "two\nlines", "back\\", "#1", "\U0001f35c", "\uff33"),
    "item_price": (
        "-1",
        "-0.004",
        "$5",
        ".5",
        "5.",
        "1e2",
        "1.005",
        "0",
        "100000000",
        "\uff15",
    ),
    "item_quantity": ("0", "-1", "1.5", "+1", "007", "2147483648"),
    "option_price": ("free", "10%", "(1.50)", "-0.005"),
    "option_quantity": ("0", "-1", "x", "2.0", "99999999999"),
    "date_key": ("31-02-2024", "2024/01/05", "Total"),
    "week": ("0", "54", "W7"),
    "year": ("FY2024",),
    "is_weekend": ("?", "y"),
    "is_holiday": ("maybe", "1"),
}
EDGE_CASE_RESPONSES = (
    {"status_code": 500},
    {"body": None},
    {"body": "<html>"},
    {"body": '{"collection":[{"uri":"t1"}'},
    {"body": '{"message":"none"}'},
    {"body": '{"collection":[{"uri":"t1"}]} and more'},
)


def to_csv_text(
    rows: list[dict], columns: list[str], line_terminator: str = "\r\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def export_csv(source_dir: str, output_dir: Path) -> str:
    """Export the raw order items, options and calendar tables to CSV directories, with the column order reversed."""
    for table in schemas.RAW_ORDER_ITEMS, schemas.RAW_OPTIONS, schemas.RAW_CALENDAR:
        (output_dir / table.name).mkdir(parents=True, exist_ok=True)
        text = to_csv_text(read_rows(source_dir, table), table.columns[::-1])
        (output_dir / table.name / "export.csv").write_bytes(text.encode())
    return str(output_dir)


def _add_dirty_data(rng: Random, rows: list[dict]) -> list[dict]:
    """Inject a few blank, padded or edge-case values, add duplicates and an all-null row, and shuffle."""

    def maybe_corrupt(column: str, value: str | None) -> str | None:
        if rng.random() > 0.04:
            return value
        return rng.choice(
            [*BLANK_VALUES, f" {value or ''} ", *EDGE_CASE_VALUES.get(column, ())]
        )

    dirty_rows = [
        {column: maybe_corrupt(column, value) for column, value in row.items()}
        for row in rows
    ]
    dirty_rows += rng.sample(dirty_rows, len(rows) // 10) + [dict.fromkeys(rows[0])]
    return rng.sample(dirty_rows, len(dirty_rows))


def _generate_order_header(rng: Random, day_offsets: list[int]) -> dict:
    time_suffix = rng.choice(
        ["T12:00:00.1234567Z", " 23:59:59", "T22:30:00-05:00", "T01:00:00+05:30", ""]
    )
    return {
        "creation_time_utc": f"{day_at(rng.choice(day_offsets))}{time_suffix}",
        "user_id": "kiosk" if rng.random() < 1 / 3 else f"u{rng.randrange(40)}",
        "restaurant_id": "r0" if rng.random() < 1 / 3 else f"r{rng.randrange(7)}",
        "app_name": rng.choice(["Web", "Till", None]),
        "is_loyalty": rng.choice(["Y", "N", "0", "false", "no"]),
        "printed_card_number": f"00{rng.randrange(25)}" if rng.random() < 0.2 else None,
    }


def _generate_lines(
    rng: Random, order_prefix: str, n_orders: int, day_offsets: list[int]
) -> list[dict]:
    rows = []
    for order_index in range(n_orders):
        header = _generate_order_header(rng, day_offsets)
        for _ in range(rng.randint(1, 4)):
            item = {
                "item_category": rng.choice(["Mains", "Sides", "Café"]),
                "item_name": f"Dish {rng.randrange(8)}",
                "item_price": rng.choice(["5", "5.00", "10.0", "0.10"]),
                "item_quantity": rng.choice("112"),
            }
            line_header = (
                _generate_order_header(rng, day_offsets)
                if rng.random() < 0.05
                else header
            )
            rows.append(
                line(
                    f"l{rng.getrandbits(32):x}",
                    f"{order_prefix}{order_index}",
                    **line_header,
                    **item,
                )
            )
    return rows


def _generate_corrections(
    rng: Random, lines: list[dict], count: int, day_offsets: list[int]
) -> list[dict]:
    def make_correction(row: dict) -> dict:
        other_order = {"order_id": rng.choice(lines)["order_id"]}
        return row | rng.choice(
            [
                {},
                {"item_price": "7.77"},
                _generate_order_header(rng, day_offsets),
                other_order,
            ]
        )

    return [make_correction(row) for row in rng.choices(lines, k=count)]


def _options(rng: Random, lines: list[dict]) -> list[dict]:
    return [
        option(
            row["lineitem_id"] if rng.random() < 0.95 else "unknown",
            (row if rng.random() < 0.95 else rng.choice(lines))["order_id"],
            rng.choice(["0", "1.25", "1.25", "-2.50", "-30"]),
            option_name=rng.choice(["Cheese", "Coupon", "Large"]),
            option_quantity=rng.choice("1123"),
        )
        for row in rng.choices(lines, k=len(lines))
    ]


def _generate_responses(rng: Random) -> tuple[list[dict], list[dict]]:
    def sample_fault() -> dict:
        return rng.choice(EDGE_CASE_RESPONSES) if rng.random() < 0.2 else {}

    def generate_call() -> dict:
        fields = {
            "uri": rng.choice(
                ["c0", f"c{rng.randrange(25)}", f"c{rng.randrange(25)}", None]
            ),
            "event_type": rng.choice(["t1", "t2", "té"]),
            "start_time": "2024-01-02T10:00:00Z",
            "status": rng.choice(
                ["completed", "completed", "Completed", "active", " completed", None]
            ),
            "location": rng.choice(
                [{"email": "guest@mail.example"}, {"email": None}, {}, None]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    event_types = ["t1", "t2", "té"]
    listing_responses = [
        make_listing_response(
            run_id,
            *rng.choices([*event_types, None], k=run_id % 6),
            organization=f"org{run_id % 3}",
            **sample_fault(),
        )
        for run_id in range(15)
    ]
    call_responses = [
        make_call_response(
            i, *(generate_call() for _ in range(rng.randrange(5))), **sample_fault()
        )
        | {
            "run_id": rng.randrange(16),
            "requested_type": rng.choice(event_types),
            "fetched_at": hour_at(i % 7),
        }
        for i in range(120)
    ]
    return listing_responses, call_responses


def _generate_uploads(rng: Random, tables: dict[TableSchema, list[dict]]) -> list[dict]:
    files = [
        ("order_items", ""),
        ("order_items", BOM + "\r\n"),
        ("menus", "a,b\n1,2\n"),
    ]
    for table in [
        schemas.RAW_ORDER_ITEMS,
        schemas.RAW_OPTIONS,
        schemas.RAW_CALENDAR,
    ] * 5:
        schema_columns = table.columns
        columns = rng.choice(
            [
                schema_columns,
                schema_columns[::-1],
                schema_columns[1:],
                ["note", *schema_columns],
            ]
        )
        text = to_csv_text(
            rng.sample(tables[table], rng.randrange(9)),
            columns,
            rng.choice(["\n", "\r\n"]),
        )
        variants = [
            text,
            BOM + text,
            text.rstrip(),
            text.upper(),
            f"{text}\n{text}",
            f"{text}short,record\n",
        ]
        files.append((table.name, rng.choice(variants)))
    files += rng.choices(files, k=8)
    return [
        make_upload(i, text, name, landed_at=hour_at(rng.randrange(6)))
        for i, (name, text) in enumerate(files)
    ]


def generate_dirty_tables(days: int, seed: int) -> dict[TableSchema, list[dict]]:
    """Generate all raw tables, with orders on a sample of dates spanning ``days`` days."""
    rng = Random(seed)
    day_offsets = sorted({0, days, *rng.sample(range(days), days // 8)})
    lines = _generate_lines(rng, "o", 150, day_offsets)
    holiday = {"is_holiday": "TRUE", "holiday_name": "Feast"}
    calendar = [
        make_calendar_row(
            offset,
            **rng.choice([{}] * 6 + [holiday, {"date_key": str(day_at(offset))}]),
        )
        for offset in rng.choices(range(3, days + 30), k=2 * days)
    ]
    tables = {
        schemas.RAW_ORDER_ITEMS: _add_dirty_data(
            rng, lines + _generate_corrections(rng, lines, 30, day_offsets)
        ),
        schemas.RAW_OPTIONS: _add_dirty_data(rng, _options(rng, lines)),
        schemas.RAW_CALENDAR: _add_dirty_data(rng, calendar),
        schemas.ITEM_DELIVERIES: [],
        schemas.OPTION_DELIVERIES: [],
    }
    for landing_day in range(days + 2, days + 5):
        recent_days = [*day_offsets[-3:], landing_day - 1]
        delivered_lines = _generate_lines(
            rng, f"d{landing_day}-", 5, recent_days
        ) + _generate_corrections(rng, lines[:30], 12, recent_days)
        delivery = {
            schemas.ITEM_DELIVERIES: delivered_lines,
            schemas.OPTION_DELIVERIES: _options(rng, delivered_lines),
        }
        for table, rows in delivery.items():
            tables[table] += [
                row | {"landed_on": day_at(landing_day)}
                for row in _add_dirty_data(rng, rows)
            ]
    tables[schemas.LISTING_RESPONSES], tables[schemas.CALL_RESPONSES] = (
        _generate_responses(rng)
    )
    return tables | {schemas.UPLOADED_FILES: _generate_uploads(rng, tables)}
