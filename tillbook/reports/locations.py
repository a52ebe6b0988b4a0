"""Restaurant reports: revenue quartile profiles and order gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.operators.ranking import with_descending_rank
from tillbook.operators.rows import summarize
from tillbook.plans.history import daily_history
from tillbook.sources.scratch import materialize_with_metrics

BASELINE_DAYS = 56
# Assuming Poisson arrivals, the probability of no orders when ten are expected is about 1 in 22,000.
MIN_EXPECTED_ORDERS = 10


def quartile_profile(orders: DataFrame) -> DataFrame:
    """Aggregate restaurant operating metrics by revenue quartile, where quartile 1 has the highest revenue.

    Restaurants with equal revenue are in the same quartile.
    """
    agg_exprs = {
        "net": "sum(net_revenue)",
        "orders": "count(*)",
        "items": "sum(item_quantity)",
        "discounted": "count_if(has_discount)",
        "loyal": "count_if(is_loyalty)",
        "days": "count(DISTINCT order_date)",
        "customers": "count(DISTINCT user_id)",
    }
    ranked, metrics = materialize_with_metrics(
        with_descending_rank(
            summarize(orders, ["restaurant_id"], **agg_exprs), "net", "place"
        ),
        restaurants="count(*)",
    )
    return summarize(
        ranked,
        [
            f"CAST(1 + 4 * (place - 1) DIV {max(metrics['restaurants'], 1)} AS int) AS revenue_quartile"
        ],
        restaurants="count(*)",
        net_revenue="sum(net)",
        trading_days="avg(days)",
        orders_per_day="sum(orders) / sum(days)",
        orders_per_customer="sum(orders) / sum(customers)",
        order_value="CAST(sum(net) AS double) / sum(orders)",
        items_per_order="sum(items) / sum(orders)",
        discounted_share="sum(discounted) / sum(orders)",
        loyalty_share="sum(loyal) / sum(orders)",
    )


def detect_order_gaps(
    orders: DataFrame, min_expected_orders: float = MIN_EXPECTED_ORDERS
) -> DataFrame:
    """Find date ranges in which a restaurant had no orders although at least ``min_expected_orders`` were expected.

    A gap suggests a missing export or a closure. Expected orders are the restaurant's share of chain
    orders in the preceding eight weeks, multiplied by the chain's orders during the gap, so chain-wide
    closures add nothing to the expectation. The window functions run on daily aggregates.
    """
    history = daily_history(orders, ["restaurant_id"], orders="count(*)")
    baseline_window = f"ORDER BY day RANGE {BASELINE_DAYS - 1} PRECEDING"
    daily_orders = history.days.selectExpr("*", "unix_date(order_date) AS day")
    chain_totals = summarize(daily_orders, ["day"], orders="sum(orders)").selectExpr(
        "day",
        "orders AS chain_today",
        f"sum(orders) OVER ({baseline_window}) AS chain_recently",
        "sum(orders) OVER (ORDER BY day DESC) AS chain_remaining",
    )
    lead_window = "OVER (PARTITION BY restaurant_id ORDER BY day)"
    baseline_orders = f"sum(orders) OVER (PARTITION BY restaurant_id {baseline_window})"
    chain_orders_in_gap = (
        f"chain_remaining - chain_today - lead(chain_remaining, 1, 0) {lead_window}"
    )
    return (
        daily_orders.join(history.period.broadcast(chain_totals), "day")
        .selectExpr(
            "restaurant_id",
            "date_add(order_date, 1) AS silent_from",
            f"coalesce(date_sub(lead(order_date) {lead_window}, 1), {date_literal(history.period.last)}) AS silent_to",
            f"lead(order_date) {lead_window} IS NULL AS is_ongoing",
            f"CAST({baseline_orders} AS double) * ({chain_orders_in_gap}) / chain_recently AS expected_orders",
        )
        .filter(
            f"silent_from <= silent_to AND expected_orders >= {min_expected_orders}"
        )
    )
