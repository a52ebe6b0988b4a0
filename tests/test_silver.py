"""Tests for the silver cleansing rules, using synthetic invalid and edge-case rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import make_calendar_row, frame, line, option, values
from tillbook.operators.validation import REASON, REASON_LIST
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import ALL_RULES, CALENDAR, LINES, OPTIONS


def get_cleaned_values(spark, rules, rows, *expressions):
    return values(rules.clean(frame(spark, rules.raw, rows)), *expressions)


def rejected(spark, rules, rows, *expressions):
    return values(
        rules.rejected(rules.check(frame(spark, rules.raw, rows))), *expressions
    )


def test_blank_descriptive_fields_get_defaults_without_rejecting_the_line(spark):
    rows = [
        line("a", is_loyalty="?", currency=" ", item_category=None),
        line("b", is_loyalty=" y", currency="cad"),
    ]
    assert get_cleaned_values(
        spark, LINES, rows, "lineitem_id", "is_loyalty", "currency", "item_category"
    ) == [
        ("a", False, "USD", "Uncategorized"),
        ("b", True, "CAD", "Mains"),
    ]


def test_rejected_line_includes_all_reasons_and_raw_values(spark):
    rows = [
        {},
        line(item_price=" -0.005", item_quantity="0"),
        line(item_price="-0.004"),
    ]
    assert rejected(spark, LINES, rows, "_raw.item_price", REASON) == [
        (
            None,
            "missing order_id; missing lineitem_id; missing user_id; missing restaurant_id; "
            "invalid or missing creation_time_utc; missing or non-numeric item_price; "
            "missing or non-integer item_quantity",
        ),
        (" -0.005", "negative item_price; non-positive item_quantity"),
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_keeps_smallest_valid_row_regardless_of_input_order(
    spark, direction
):
    duplicates = [
        line(app_name="A", item_price="1"),
        line(app_name=None, item_price="10"),
        line(app_name=None, item_price="9", lineitem_id=" l1 "),
        line(app_name=None, item_price="-1"),
    ]
    assert get_cleaned_values(
        spark, LINES, duplicates[::direction], "app_name", "item_price"
    ) == [(None, Decimal(9))]


def test_order_date_uses_utc(spark):
    rows = [line(creation_time_utc="2024-03-31T21:00:00-05:00")]
    assert get_cleaned_values(spark, LINES, rows, "order_date") == [(date(2024, 4, 1),)]


def test_options_allow_discounts_and_unparseable_quantities(spark):
    rows = [
        option("a", price="-2.5", option_quantity="2.0", option_group_name=""),
        option("b", option_quantity="0"),
        option("c", price="free", option_quantity="-1"),
    ]
    assert get_cleaned_values(
        spark,
        OPTIONS,
        rows,
        "lineitem_id",
        "option_group_name",
        "option_price",
        "option_quantity",
    ) == [
        ("a", "General", Decimal("-2.50"), 1),
        ("b", "Extras", Decimal("1.00"), 0),
    ]
    assert rejected(spark, OPTIONS, rows, REASON_LIST) == [
        (["missing or non-numeric option_price", "negative option_quantity"],)
    ]


def test_calendar_derives_blank_fields_from_date_and_preserves_provided_values(spark):
    rows = [
        make_calendar_row(
            date_key="01-01-2023",
            week="52",
            year="2023",
            day_of_week=None,
            month=" ",
            is_weekend="?",
        ),
        make_calendar_row(
            date_key="2023-01-07",
            week="1",
            year="2023",
            day_of_week="MONDAY",
            month="9",
            is_weekend="no",
        ),
    ]
    assert get_cleaned_values(
        spark,
        CALENDAR,
        rows,
        "date_key",
        "day_of_week",
        "week",
        "month",
        "year",
        "is_weekend",
    ) == [
        (date(2023, 1, 1), "Sunday", 52, "January", 2023, True),
        (date(2023, 1, 7), "MONDAY", 1, "9", 2023, False),
    ]


def test_calendar_week_must_be_between_1_and_53(spark):
    rows = [make_calendar_row(week=week) for week in ("0", "1", "53", "54", "W7")]
    assert rejected(spark, CALENDAR, rows, "week", REASON) == [
        (None, "missing or non-integer week"),
        (0, "week out of range 1-53"),
        (54, "week out of range 1-53"),
    ]


@pytest.mark.parametrize("rules", ALL_RULES, ids=lambda rules: rules.name)
def test_every_row_is_either_valid_or_rejected(spark, awkward, rules):
    checked_df = OrderModel(spark, awkward).checked(rules)
    valid_count = rules.valid(checked_df).count()
    rejected_count = rules.rejected(checked_df).count()
    assert valid_count and rejected_count
    assert valid_count + rejected_count == checked_df.count()
