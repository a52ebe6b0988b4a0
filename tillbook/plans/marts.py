"""The four marts: sales trends, loyalty impact, location performance and discount effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.money import rounded_ratio
from tillbook.operators.ranking import with_descending_rank
from tillbook.operators.rows import summarize

SALES_MEASURES = {
    "net_revenue": "sum(net_revenue)",
    "items_sold": "sum(item_quantity)",
    "order_count": "count(DISTINCT order_id)",
}


def with_calendar(df: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Left join calendar attributes on ``order_date``. They are null for dates missing from the calendar."""
    return df.join(
        calendar.selectExpr("date_key AS order_date", *attributes), "order_date", "left"
    )


def sales_trends(
    priced_lines: DataFrame, calendar: DataFrame, *bucket_columns: str
) -> DataFrame:
    """Aggregate sales by day, restaurant and category. An order is counted once in each of its categories.

    If ``bucket_columns`` are given, lines are pre-aggregated within each bucket without a shuffle and the
    result is repartitioned by date. An order's lines on the same day must share their bucket column values.
    """
    group_keys = ["order_date", "restaurant_id", "item_category"]
    sales = summarize(priced_lines, [*bucket_columns, *group_keys], **SALES_MEASURES)
    if bucket_columns:
        sales = summarize(
            sales.repartition("order_date"),
            group_keys,
            **{name: f"sum({name})" for name in SALES_MEASURES},
        )
    return with_calendar(
        sales, calendar, "year", "month", "week", "is_weekend", "is_holiday"
    )


def loyalty_impact(orders: DataFrame) -> DataFrame:
    """Compare loyalty and non-loyalty orders. The flag is per order, so a customer may appear in both groups."""
    customer_totals = summarize(
        orders, ["is_loyalty", "user_id"], orders="count(*)", net="sum(net_revenue)"
    )
    totals = summarize(
        customer_totals,
        ["is_loyalty"],
        order_count="sum(orders)",
        total_net_revenue="sum(net)",
        customer_count="count(*)",
        repeat_customer_count="count_if(orders > 1)",
    )
    return totals.selectExpr(
        "*",
        f"{rounded_ratio('total_net_revenue', 'order_count', 2)} AS avg_order_value",
        f"{rounded_ratio('order_count', 'customer_count', 2)} AS avg_orders_per_customer",
        f"{rounded_ratio('100 * repeat_customer_count', 'customer_count', 1)} AS repeat_customer_rate",
    )


def location_performance(orders: DataFrame) -> DataFrame:
    """Compute revenue, average order value, active days, customer count and revenue rank per restaurant."""
    totals = summarize(
        orders,
        ["restaurant_id"],
        total_net_revenue="sum(net_revenue)",
        order_count="count(*)",
        active_days="count(DISTINCT order_date)",
        customer_count="count(DISTINCT user_id)",
    )
    return with_descending_rank(totals, "total_net_revenue", "revenue_rank").selectExpr(
        "*",
        f"{rounded_ratio('total_net_revenue', 'order_count', 2)} AS avg_order_value",
        f"{rounded_ratio('order_count', 'active_days', 2)} AS avg_orders_per_day",
    )


def discount_effectiveness(orders: DataFrame) -> DataFrame:
    """Compare discounted and full-price orders. An order counts as discounted if any of its lines is."""
    aggregations = {
        name: f"sum({name})"
        for name in ("gross_revenue", "discount_amount", "net_revenue")
    }
    totals = summarize(orders, ["has_discount"], order_count="count(*)", **aggregations)
    return totals.selectExpr(
        "*", f"{rounded_ratio('net_revenue', 'order_count', 2)} AS avg_order_value"
    )
