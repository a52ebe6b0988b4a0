"""Tests for report behaviour not covered by order-insensitive row comparisons."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.rows import day_at, frame, line, make_line_facts, values
from tillbook.plans.silver import LINES
from tillbook.reports import locations, quality, queries
from tillbook.sources.tables import create_literal_df


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (queries.category_revenue, lambda row: -row.net_revenue),
        (queries.latest_customer_segments, lambda row: -row.clv_to_date),
        (queries.reengagement_list, lambda row: (row.priority, -row.clv_to_date)),
        (queries.location_ranking, lambda row: row.revenue_rank),
        (queries.segment_and_tier_counts, lambda row: (row.dimension, -row.customers)),
    ],
)
def test_ranked_reports_are_sorted(spark, sample, query, sort_key):
    rows = query(spark, sample).collect()
    assert len(rows) > 2
    assert rows == sorted(rows, key=sort_key)


def test_order_gaps_exclude_low_volume_restaurants_and_chain_wide_closures(spark):
    open_days = {
        "steady": [0, 1, 2, 3, 6, 7],
        "broken": [0, 3, 6, 7],
        "closed": [0, 1, 2, 3],
    }
    orders = [
        (restaurant, day_at(offset))
        for restaurant in open_days
        for offset in open_days[restaurant] * 30
    ] + [("stall", day_at(0))]
    gaps_df = locations.detect_order_gaps(
        create_literal_df(spark, orders, "restaurant_id string, order_date date")
    )
    assert values(
        gaps_df, "restaurant_id", "silent_from", "silent_to", "is_ongoing"
    ) == [
        ("broken", day_at(1), day_at(2), False),
        ("closed", day_at(4), day_at(7), True),
    ]


def test_lost_sales_deduplicates_rejected_lines_and_excludes_those_with_a_valid_copy(
    spark,
):
    missing_user_rows = [
        line(line_id, user_id=None) for line_id in ("twice", "twice", "mended")
    ]
    rows = [
        *missing_user_rows,
        line("mended"),
        line(None, item_price="free"),
        line(None, item_price="free"),
    ]
    assert values(quality.lost_sales(LINES.check(frame(spark, LINES.raw, rows)))) == [
        ("missing lineitem_id; missing or non-numeric item_price", 2, 2, 2, 0, 0),
        ("missing user_id", 1, 3, 1, 1, 10),
    ]


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_preserve_accents(
    spark,
):
    variants = [
        "CAFÉ LATTE",
        "Cafe\N{COMBINING ACUTE ACCENT} Latte",
        "Café\N{NO-BREAK SPACE}Latte\t",
    ]
    names = ["Café Latte", "Café Latte", "Cafe Latte", *variants]
    lines_df = make_line_facts(
        spark, [line(str(index), item_name=name) for index, name in enumerate(names)]
    )
    actual = values(quality.spelling_variants(lines_df), "spelling", "usual_spelling")
    assert actual == [(variant, "Café Latte") for variant in variants]


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["a", "c"]},
        {"id": ["a", None]},
        {"amount": [1.0, 2.01]},
        {"amount": [1.0, None]},
        {"amount": [1, 2]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    columns = {"id": ["a", "b"], "amount": [1.0, 2.0]}
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), pa.table(columns | other))
