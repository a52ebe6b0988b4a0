"""Distinct counts and quantiles, approximated with sketches where that is cheaper and exact otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import daily_order_statistics
from tillbook.operators.rows import summarize
from tillbook.operators.spans import explode_days, running_spans
from tillbook.plans.history import History, daily_history
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.schemas import TableSchema
from tillbook.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_PRECISION = 14
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

CUSTOMER_SKETCHES = TableSchema(
    "location_customer_sketches",
    "restaurant_id string, month_start date, order_count bigint, customers binary",
    key=("restaurant_id", "month_start"),
)


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per restaurant and month. Unlike distinct counts, these are mergeable."""
    return summarize(
        orders,
        ["restaurant_id", "trunc(order_date, 'month') AS month_start"],
        order_count="count(*)",
        customers=f"hll_sketch_agg(user_id, {SKETCH_PRECISION})",
    )


def customer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per restaurant and month, with subtotals and a grand total."""
    return sketches.cube("restaurant_id", "month_start").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def trailing_customers(
    orders: DataFrame, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orders and distinct customers over a trailing window for each restaurant and day.

    Each visit emits a +1 customer delta, then a -1 when it leaves the window or the customer next visits, whichever
    is first. A running sum of the deltas is exact, and cheaper than merging the window's sketches for every day.
    """
    visits = daily_history(orders, ["restaurant_id", "user_id"], orders="count(*)")
    events = visits.days.selectExpr(
        "*",
        f"date_add(order_date, {settings.lookback_days + 1}) AS expiry",
        "lead(order_date) OVER (PARTITION BY user_id, restaurant_id ORDER BY order_date) AS next_visit",
    ).selectExpr(
        "restaurant_id",
        """stack(3,
            order_date, orders, 1,
            expiry, -orders, 0,
            least(expiry, next_visit), 0L, -1) AS (day, orders, customers)""",
    )
    deltas = summarize(
        events,
        ["restaurant_id", "day"],
        orders="sum(orders)",
        customers="sum(customers)",
    )
    spans = running_spans(
        deltas,
        ["restaurant_id"],
        visits.period.last,
        trailing_orders="sum(orders)",
        approx_customers="sum(customers)",
    )
    return explode_days(spans, "snapshot_date").select(
        "restaurant_id", "snapshot_date", "trailing_orders", "approx_customers"
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per restaurant, for discounted and full-price orders."""
    group_stats = summarize(
        orders,
        ["restaurant_id", "has_discount"],
        order_count="count(*)",
        quantiles=f"approx_percentile(CAST(net_revenue AS double), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return group_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def value_cutoffs(history: History) -> DataFrame:
    """Compute the daily 20th and 80th percentiles of customer lifetime value.

    The results are exact: processing only the days on which a value changes is cheaper than
    sketching one row per customer per day.
    """
    deltas = history.days.selectExpr("user_id", "order_date AS day", "net_revenue")
    spans = materialize(
        running_spans(deltas, ["user_id"], history.period.last, clv="sum(net_revenue)")
    )
    cutoff_ranks = {"low": "population * 80 DIV 100", "high": "population * 20 DIV 100"}
    return daily_order_statistics(
        spans, history.period, cutoff_ranks, "clv"
    ).selectExpr(
        "day AS snapshot_date",
        "population AS customers",
        "clv_low AS low_cutoff",
        "clv_high AS high_cutoff",
    )
