"""Cleansing rules for order lines, their options and the calendar.

A row is rejected only if it cannot be joined or priced. Descriptive fields fall back to a default,
so that a blank loyalty flag, for example, does not exclude an order from revenue.
"""

from __future__ import annotations

from tillbook import schemas
from tillbook.functions.dates import utc_date
from tillbook.functions.parsing import (
    calendar_date,
    flag,
    instant,
    integer,
    price,
    null_if_year_out_of_range,
)
from tillbook.operators.validation import TableRules

# Defaults and reject messages are persisted in the output; reasons are reported in the order listed here.
LINES = TableRules(
    raw=schemas.RAW_ORDER_ITEMS,
    silver=schemas.SILVER_ORDER_ITEMS,
    readers={
        "creation_time_utc": instant("creation_time_utc"),
        "is_loyalty": f"coalesce({flag('is_loyalty')}, false)",
        "currency": "coalesce(upper(currency), 'USD')",
        "item_category": "coalesce(item_category, 'Uncategorized')",
        "item_price": price("item_price"),
        "item_quantity": integer("item_quantity"),
    },
    finishers={"creation_time_utc": null_if_year_out_of_range("creation_time_utc")},
    checks={
        "missing order_id": "order_id IS NULL",
        "missing lineitem_id": "lineitem_id IS NULL",
        "missing user_id": "user_id IS NULL",
        "missing restaurant_id": "restaurant_id IS NULL",
        "invalid or missing creation_time_utc": "creation_time_utc IS NULL",
        "missing or non-numeric item_price": "item_price IS NULL",
        "negative item_price": "item_price < 0",
        "missing or non-integer item_quantity": "item_quantity IS NULL",
        "non-positive item_quantity": "item_quantity <= 0",
    },
    additions={"order_date": utc_date("creation_time_utc")},
)

# Negative option prices are valid because they represent discounts.
OPTIONS = TableRules(
    raw=schemas.RAW_OPTIONS,
    silver=schemas.SILVER_OPTIONS,
    readers={
        "option_group_name": "coalesce(option_group_name, 'General')",
        "option_price": price("option_price"),
        "option_quantity": f"coalesce({integer('option_quantity')}, 1)",
    },
    checks={
        "missing order_id": "order_id IS NULL",
        "missing lineitem_id": "lineitem_id IS NULL",
        "missing option_name": "option_name IS NULL",
        "missing or non-numeric option_price": "option_price IS NULL",
        "negative option_quantity": "option_quantity < 0",
    },
)

CALENDAR = TableRules(
    raw=schemas.RAW_CALENDAR,
    silver=schemas.SILVER_CALENDAR,
    readers={
        "date_key": calendar_date("date_key"),
        "week": integer("week"),
        "year": integer("year"),
        "is_weekend": flag("is_weekend"),
        "is_holiday": f"coalesce({flag('is_holiday')}, false)",
    },
    finishers={
        "day_of_week": "coalesce(day_of_week, date_format(date_key, 'EEEE'))",
        "month": "coalesce(month, date_format(date_key, 'MMMM'))",
        "is_weekend": "coalesce(is_weekend, weekday(date_key) >= 5)",
    },
    checks={
        "invalid or missing date_key": "date_key IS NULL",
        "missing or non-integer year": "year IS NULL",
        "missing or non-integer week": "week IS NULL",
        "week out of range 1-53": "week < 1 OR week > 53",
    },
)

ALL_RULES = (LINES, OPTIONS, CALENDAR)
