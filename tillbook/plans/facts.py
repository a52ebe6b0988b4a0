"""Line item and order facts, and the customer and restaurant dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.rows import summarize

LINE_KEY = ["order_id", "lineitem_id"]
HEADER_COLUMNS = ("order_date", "restaurant_id", "user_id", "app_name", "currency")
# Line item columns that do not affect the order facts.
DESCRIPTIVE_COLUMNS = (
    "creation_time_utc",
    "printed_card_number",
    "item_category",
    "item_name",
)
OPTION_AMOUNT = "option_price * option_quantity"

# An order's lines may have conflicting header values. Use the lowest line item ID, regardless of arrival order.
_HEADER = {name: f"min_by({name}, lineitem_id)" for name in HEADER_COLUMNS}


def line_facts(lines: DataFrame, options: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute revenue for each silver line item, including add-ons and discounts. Orphaned options are ignored.

    An option's amount uses its own quantity, not the line item's. ``extra_keys`` are added to the join key.
    """
    join_keys = [*extra_keys, *LINE_KEY]
    option_totals = summarize(
        options.filter("option_price <> 0"),
        join_keys,
        added=f"sum({OPTION_AMOUNT}) FILTER (WHERE option_price > 0)",
        deducted=f"sum({OPTION_AMOUNT}) FILTER (WHERE option_price < 0)",
    )
    amounts = lines.join(option_totals, join_keys, "left").selectExpr(
        "* EXCEPT (added, deducted)",
        "item_price * item_quantity AS item_gross_amount",
        "coalesce(added, 0) AS addon_amount",
        "coalesce(-deducted, 0) AS discount_amount",
    )
    return amounts.selectExpr(
        "*",
        "item_gross_amount + addon_amount AS gross_revenue",
        "item_gross_amount + addon_amount - discount_amount AS net_revenue",
        "discount_amount > 0 AS has_discount",
    )


def order_headers(lines: DataFrame) -> DataFrame:
    """Return each order's date, restaurant, customer, app and currency, for queries that do not need prices."""
    return summarize(lines, ["order_id"], **_HEADER)


def order_facts(priced_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up line facts to one row per order. All lines of an order must have the same ``extra_keys`` values."""
    return summarize(
        priced_lines,
        [*extra_keys, "order_id"],
        **_HEADER,
        is_loyalty="bool_or(is_loyalty)",
        has_discount="bool_or(has_discount)",
        lineitem_count="count(*)",
        **{
            name: f"sum({name})"
            for name in (
                "gross_revenue",
                "discount_amount",
                "net_revenue",
                "item_quantity",
            )
        },
    ).drop(*extra_keys)


def _aggregate_lifetime_metrics(
    orders: DataFrame, key: str, **extra_aggregates: str
) -> DataFrame:
    return summarize(
        orders,
        [key],
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        lifetime_order_count="count(*)",
        **extra_aggregates,
    )


def customer_dimension(orders: DataFrame) -> DataFrame:
    """Compute each customer's order date range, order count and lifetime value. Any loyalty order marks a member."""
    return _aggregate_lifetime_metrics(
        orders,
        "user_id",
        lifetime_net_revenue="sum(net_revenue)",
        is_loyalty_member="bool_or(is_loyalty)",
    )


def restaurant_dimension(orders: DataFrame) -> DataFrame:
    """Compute each restaurant's order date range and order count."""
    return _aggregate_lifetime_metrics(orders, "restaurant_id")
