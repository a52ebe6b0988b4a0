"""Tests that sketch-based distinct counts and quantiles stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest
from tests.rows import values
from tillbook.reports import estimates, queries


def assert_customers_within_five_percent(estimates_df, orders: list[dict]) -> None:
    user_ids_by_group = defaultdict(list)
    for order in orders:
        for group_key in product(
            (order["restaurant_id"], None), (order["order_date"].replace(day=1), None)
        ):
            user_ids_by_group[group_key].append(order["user_id"])
    rows = values(estimates_df)
    assert len(rows) == len({row[:2] for row in rows}) == len(user_ids_by_group)
    for restaurant_id, month, order_count, customer_count in rows:
        assert order_count == len(user_ids_by_group[restaurant_id, month])
        assert customer_count == pytest.approx(
            len(set(user_ids_by_group[restaurant_id, month])), rel=0.05
        )


def assert_ranks_within_one_percent(quantiles_df, orders: list[dict]) -> None:
    amounts_by_group = defaultdict(list)
    for order in orders:
        amounts_by_group[order["restaurant_id"], order["has_discount"]].append(
            order["net_revenue"]
        )
    rows = values(quantiles_df)
    assert [row[:2] for row in rows] == sorted(amounts_by_group)
    for restaurant_id, has_discount, order_count, *quantiles in rows:
        amounts = amounts_by_group[restaurant_id, has_discount]
        assert order_count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.01) * order_count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.01) * order_count
            )


def test_estimates_stay_within_error_bounds_when_groups_exceed_sketch_capacity(spark):
    orders_df = spark.range(120_000).selectExpr(
        "concat('r', id % 2) AS restaurant_id",
        "concat('u', pmod(hash(id), 50000)) AS user_id",
        "date_add(DATE '2024-01-01', int(id % 59)) AS order_date",
        "id % 3 = 0 AS has_discount",
        "round(exp(pmod(hash(id, 1), 9000) / 1000) - 5, 2) AS net_revenue",
    )
    rows = orders_df.toArrow().to_pylist()
    assert_customers_within_five_percent(
        estimates.customer_estimates(estimates.customer_sketches(orders_df)), rows
    )
    assert_ranks_within_one_percent(estimates.order_value_quantiles(orders_df), rows)
