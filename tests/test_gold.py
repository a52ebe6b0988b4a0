"""Tests for facts, marts and the customer snapshot against hand-calculated values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    make_calendar_row,
    day_at,
    frame,
    history,
    line,
    option,
    make_line_facts,
    values,
)
from tillbook.plans import facts, marts
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import CALENDAR
from tillbook.plans.snapshot import SnapshotSettings, daily_snapshot, snapshot_as_of
from tillbook.schemas import FACT_CUSTOMER_DAILY
from tillbook.sources.scratch import materialize


def test_option_amounts_use_option_quantity_and_apply_only_to_matching_line(spark):
    options = [
        option(price="1.50", option_quantity="2"),
        option(price="-40", option_name="Coupon"),
        option(order_id="another", price="99"),
        option("l2", price="-5", option_quantity="0"),
    ]
    lines = make_line_facts(spark, [line(item_quantity="3"), line("l2")], options)
    amount_columns = (
        "item_gross_amount",
        "addon_amount",
        "discount_amount",
        "gross_revenue",
        "net_revenue",
    )
    assert values(lines, "lineitem_id", *amount_columns, "has_discount") == [
        ("l1", 30, 3, 40, 33, -7, True),
        ("l2", 10, 0, 0, 10, 10, False),
    ]


def test_maximum_line_amounts_sum_without_precision_loss(spark):
    max_value_lines = [
        line(line_id, item_price="99999999.99", item_quantity="2147483647")
        for line_id in "ab"
    ]
    customers = facts.customer_dimension(
        facts.order_facts(make_line_facts(spark, max_value_lines))
    )
    assert values(customers, "lifetime_net_revenue") == [
        (2 * Decimal("99999999.99") * 2147483647,)
    ]


def test_order_header_comes_from_line_with_lowest_id(spark):
    lines = [
        line("b", on=0, user_id="early", is_loyalty="Y"),
        line("B", on=1, user_id="late", app_name=None),
    ]
    orders = facts.order_facts(make_line_facts(spark, lines))
    assert values(
        orders, "order_date", "user_id", "app_name", "is_loyalty", "lineitem_count"
    ) == [(day_at(1), "late", None, True, 2)]


def test_sales_totals_are_unaffected_by_missing_or_duplicate_calendar_rows(spark):
    lines = [
        line("a"),
        line("b"),
        line("c", item_category="Sides"),
        line("d", "o2", on=1),
    ]
    calendar = CALENDAR.clean(
        frame(
            spark, CALENDAR.raw, [make_calendar_row(0), make_calendar_row(0, week="2")]
        )
    )
    sales = marts.sales_trends(make_line_facts(spark, lines), calendar)
    assert values(
        sales, "order_date", "item_category", "week", "net_revenue", "order_count"
    ) == [
        (day_at(0), "Mains", 1, 20, 1),
        (day_at(0), "Sides", 1, 10, 1),
        (day_at(1), "Mains", None, 10, 1),
    ]


def test_customer_can_count_in_both_loyalty_and_non_loyalty_groups(spark):
    lines = [
        line("a", "o1", is_loyalty="Y"),
        line("b", "o2"),
        line("c", "o3"),
        line("d", "o4", user_id="u2"),
    ]
    mart = marts.loyalty_impact(facts.order_facts(make_line_facts(spark, lines)))
    assert values(
        mart,
        "is_loyalty",
        "customer_count",
        "avg_orders_per_customer",
        "repeat_customer_rate",
    ) == [
        (False, 2, Decimal("1.5"), 50),
        (True, 1, 1, 0),
    ]


def test_revenue_rank_ties_are_unaffected_by_floating_point_error(spark):
    sales = [("a", "0.10"), ("a", "0.20"), ("b", "0.30"), ("c", "0.02"), ("c", "0.03")]
    lines = [
        line(price, price, restaurant_id=restaurant, item_price=price)
        for restaurant, price in sales
    ]
    mart = marts.location_performance(facts.order_facts(make_line_facts(spark, lines)))
    assert values(mart, "restaurant_id", "revenue_rank", "avg_order_value") == [
        ("a", 1, Decimal("0.15")),
        ("b", 1, Decimal("0.30")),
        ("c", 3, Decimal("0.03")),
    ]


def test_trailing_window_covers_181_days_and_prior_window_covers_180(spark):
    snapshot = daily_snapshot(
        history(spark, [("a", 0, 30), ("a", 200, 10), ("b", 365, 1)])
    ).filter("user_id = 'a'")
    columns = (
        "frequency_trailing",
        "monetary_trailing",
        "spend_change_pct",
        "days_since_last_order",
        "churn_risk",
    )
    by_day = {
        (day - day_at(0)).days: metrics
        for day, *metrics in values(snapshot, "snapshot_date", *columns)
    }
    assert list(by_day) == list(range(366))
    assert by_day[45] == [1, 30, None, 45, False]
    assert by_day[46] == [1, 30, None, 46, True]
    assert by_day[180] == [1, 30, None, 180, True]
    assert by_day[181] == [0, 0, -100, 181, True]
    assert by_day[200] == [1, 10, Decimal("-66.7"), 0, False]
    assert by_day[360] == [1, 10, Decimal("-66.7"), 160, True]
    assert by_day[361] == [1, 10, None, 161, True]


def test_spend_change_is_null_when_prior_spend_is_negative(spark):
    assert values(
        snapshot_as_of(history(spark, [("a", 0, -5), ("a", 200, 5)])),
        "spend_change_pct",
    ) == [(None,)]


@pytest.mark.parametrize(
    ("amounts", "tiers"),
    [
        ([5], "H"),
        ([9, 5], "HL"),
        ([6, 5, 4, 3, 2, 1], "HHMMML"),
        ([7, 7, 7, 7, 7, -1], "HHHHHL"),
        ([9, 0, 0], "HMM"),
    ],
)
def test_clv_tier_boundaries_are_inclusive_and_ties_share_a_tier(spark, amounts, tiers):
    snapshot = snapshot_as_of(
        history(
            spark, [(f"u{index}", 0, amount) for index, amount in enumerate(amounts)]
        )
    )
    assert (
        "".join(tier[0] for _, tier in values(snapshot, "user_id", "clv_tier")) == tiers
    )


def test_every_rfm_segment_can_be_assigned(spark):
    regular_orders = [
        (f"u{index}", offset, 10) for index in range(7) for offset in (3, 4)
    ]
    other_orders = [("best", 9, 50)] * 3 + [("new", 9, 5), ("gone", 0, 5)]
    segments = dict(
        values(
            snapshot_as_of(history(spark, regular_orders + other_orders)),
            "user_id",
            "rfm_segment",
        )
    )
    other_segments = {"best": "VIP", "new": "New Customer", "gone": "Churn Risk"}
    assert (
        segments == {user: "Regular" for user, _, _ in regular_orders} | other_segments
    )


@pytest.mark.parametrize("settings", [SnapshotSettings(30, 7), SnapshotSettings(0, 0)])
def test_partial_and_as_of_snapshots_match_full_snapshot(spark, awkward, settings):
    order_history = OrderModel(spark, awkward).history
    conform = FACT_CUSTOMER_DAILY.conform
    full_df = materialize(conform(daily_snapshot(order_history, settings)))
    assert_same_rows(
        conform(daily_snapshot(order_history, settings, day_at(300))),
        full_df.filter(full_df.snapshot_date >= day_at(300)),
    )
    for as_of in day_at(-5), day_at(200), order_history.period.last:
        assert_same_rows(
            conform(snapshot_as_of(order_history, as_of, settings)),
            full_df.filter(full_df.snapshot_date == as_of),
        )


def test_snapshot_settings_reject_negative_values():
    with pytest.raises(ValueError, match="negative"):
        SnapshotSettings(lookback_days=-1)
