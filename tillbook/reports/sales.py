"""Sales reports by restaurant, item, channel and period, plus promotion performance."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tillbook.functions.dates import month_index, utc_hour
from tillbook.functions.money import rounded_ratio
from tillbook.operators.rows import summarize
from tillbook.operators.spans import fill_missing_days
from tillbook.plans import facts
from tillbook.plans.marts import SALES_MEASURES, with_calendar
from tillbook.reports.customers import with_next_order_date
from tillbook.sources.scratch import materialize, materialize_with_metrics

COMPARISON_WEEKS = 4
TOP_ITEMS = 5
FOLLOW_UP_DAYS = 45
SUBTOTAL_LINES_PER_TASK = 400_000


def hourly_sales(priced_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales by restaurant, UTC hour and weekend flag. Dates not in the calendar form a separate group."""
    return summarize(
        with_calendar(priced_lines, calendar, "is_weekend"),
        [
            "restaurant_id",
            "is_weekend",
            f"{utc_hour('creation_time_utc')} AS order_hour",
        ],
        **SALES_MEASURES,
    )


def seasonality(priced_lines: DataFrame) -> DataFrame:
    """Return monthly sales by restaurant and category, with revenue from exactly 1 and 12 months earlier."""
    monthly_sales = summarize(
        priced_lines,
        ["restaurant_id", "item_category", "trunc(order_date, 'month') AS month_start"],
        net_revenue="sum(net_revenue)",
        items_sold="sum(item_quantity)",
    )

    def lag_revenue(months: int) -> str:
        return f"""max(net_revenue) OVER (
            PARTITION BY restaurant_id, item_category ORDER BY month_number
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    return monthly_sales.selectExpr(
        "*", f"{month_index('month_start')} AS month_number"
    ).selectExpr(
        *monthly_sales.columns,
        f"{lag_revenue(1)} AS previous_month_revenue",
        f"{lag_revenue(12)} AS previous_year_revenue",
    )


def revenue_bridge(priced_lines: DataFrame) -> DataFrame:
    """Decompose each restaurant's month-over-month net revenue change into five additive effects.

    For an item sold in both months, the volume effect is the change in units at the prior month's
    average price, and the remainder is the price effect. Items sold in only one month count toward
    the menu range effect. To avoid a self-join, each month's item totals are emitted twice: as that
    month's current values and as the next month's prior values.
    """
    measures = {
        "units": "item_quantity",
        "gross": "item_gross_amount",
        "addon": "addon_amount",
    }
    measures |= {"discount": "discount_amount", "net": "net_revenue"}
    monthly_sales = summarize(
        priced_lines,
        ["restaurant_id", "item_name", "trunc(order_date, 'month') AS sold_in"],
        **{name: f"sum({column})" for name, column in measures.items()},
    )
    item_deltas = summarize(
        monthly_sales.selectExpr(
            "*",
            "stack(2, sold_in, 1, add_months(sold_in, 1), -1) AS (month_start, side)",
        ),
        ["restaurant_id", "month_start", "item_name"],
        earlier_units="sum(units) FILTER (WHERE side < 0)",
        earlier_gross="sum(gross) FILTER (WHERE side < 0)",
        still_sold="bool_or(side > 0)",
        **{f"more_{name}": f"sum(IF(side > 0, {name}, -{name}))" for name in measures},
    )
    in_both_months = "still_sold AND earlier_units IS NOT NULL"
    volume_expr = f"IF({in_both_months}, {rounded_ratio('more_units * earlier_gross', 'earlier_units', 2)}, 0) AS volume"
    bridge = summarize(
        item_deltas.selectExpr("*", volume_expr),
        ["restaurant_id", "month_start"],
        price_effect=f"sum(IF({in_both_months}, more_gross - volume, 0))",
        volume_effect="sum(volume)",
        range_effect=f"sum(IF({in_both_months}, 0, more_gross))",
        addon_effect="sum(more_addon)",
        discount_effect="-sum(more_discount)",
        net_change="sum(more_net)",
        comparable="bool_or(still_sold) AND count(earlier_units) > 0",
    )
    return bridge.filter("comparable").drop("comparable")


def subtotals(priced_lines: DataFrame) -> DataFrame:
    """Return sales and exact distinct order and customer counts, cubed by month, restaurant and category.

    A built-in cube with two distinct counts would shuffle each line 24 times. Instead, order and
    customer IDs are deduplicated per dimension combination and repartitioned by ID, so the eight
    grouping sets are expanded and aggregated locally before the next shuffle. This also limits skew:
    an ID contributes at most one row per combination, however many lines it has. The partition
    count scales with the line count so that the expansion fits in memory.
    """
    dimensions = ["month_start", "restaurant_id", "item_category"]
    measures = {"net_revenue": "sum(net_revenue)", "items_sold": "sum(items_sold)"}
    columns = (
        "restaurant_id",
        "item_category",
        "order_id",
        "user_id",
        "net_revenue",
        "item_quantity AS items_sold",
    )
    lines, metrics = materialize_with_metrics(
        priced_lines.selectExpr("trunc(order_date, 'month') AS month_start", *columns),
        lines="count(*)",
    )
    num_partitions = max(
        ceil(metrics["lines"] / SUBTOTAL_LINES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )

    def expand_grouping_sets(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        dim_exprs = (
            f"IF(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}"
            for bit, name in enumerate(dimensions)
        )
        bitmask_expr = f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS subset"
        return df.selectExpr("*", bitmask_expr).selectExpr(
            *passthrough_columns, *dim_exprs
        )

    def get_distinct_ids_per_group(key: str) -> DataFrame:
        deduplicated = (
            lines.select(key, *dimensions).distinct().repartition(num_partitions, key)
        )
        return expand_grouping_sets(deduplicated, key).distinct()

    combined = expand_grouping_sets(summarize(lines, dimensions, **measures), *measures)
    for key in "order_id", "user_id":
        combined = combined.unionByName(
            get_distinct_ids_per_group(key), allowMissingColumns=True
        )
    return summarize(
        combined,
        dimensions,
        **measures,
        order_count="count(order_id)",
        customer_count="count(user_id)",
    )


def holiday_effects(priced_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each restaurant's holiday revenue with the same weekday in the four weeks before and after.

    The baseline uses non-holidays within the restaurant's active date range. Days without sales count as 0.
    """
    daily_revenue = summarize(
        priced_lines, ["restaurant_id", "order_date"], net_revenue="sum(net_revenue)"
    )
    all_days = with_calendar(
        fill_missing_days(
            daily_revenue, ["restaurant_id"], "order_date", ["net_revenue"]
        ),
        calendar,
        "is_holiday",
        "holiday_name",
    )
    non_holiday_revenue = "IF(is_holiday, NULL, net_revenue)"
    baseline_window = f"""OVER (PARTITION BY restaurant_id, weekday ORDER BY order_date
        ROWS BETWEEN {COMPARISON_WEEKS} PRECEDING AND {COMPARISON_WEEKS} FOLLOWING)"""
    return (
        all_days.selectExpr("*", "weekday(order_date) AS weekday")
        .selectExpr(
            "*",
            f"CAST(count({non_holiday_revenue}) {baseline_window} AS int) AS baseline_days",
            f"CAST(sum({non_holiday_revenue}) {baseline_window} AS double) AS baseline_total",
        )
        .filter("is_holiday")
        .selectExpr(
            "restaurant_id",
            "order_date AS holiday_date",
            "holiday_name",
            "net_revenue",
            "baseline_days",
            "try_divide(baseline_total, baseline_days) AS baseline_revenue",
        )
        .selectExpr(
            "*",
            "IF(baseline_revenue > 0, try_divide(net_revenue, baseline_revenue), NULL) AS lift",
        )
    )


def top_items(priced_lines: DataFrame, top_n: int = TOP_ITEMS) -> DataFrame:
    """Return each restaurant's ``top_n`` menu items by net revenue, including ties."""
    items = summarize(
        priced_lines.filter("item_name IS NOT NULL"),
        ["restaurant_id", "item_name"],
        **SALES_MEASURES,
    )
    ranked = items.selectExpr(
        "*",
        "rank() OVER (PARTITION BY restaurant_id ORDER BY net_revenue DESC) AS revenue_rank",
    )
    return ranked.filter(f"revenue_rank <= {top_n}")


def channel_mix(orders: DataFrame) -> DataFrame:
    """Aggregate orders by month, ordering app and currency. Unlike the marts, this never sums across currencies."""
    return summarize(
        orders,
        ["trunc(order_date, 'month') AS month_start", "app_name", "currency"],
        order_count="count(*)",
        customer_count="count(DISTINCT user_id)",
        loyalty_orders="count_if(is_loyalty)",
        discounted_orders="count_if(has_discount)",
        net_revenue="sum(net_revenue)",
    )


def add_on_uptake(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Return each paid add-on's revenue and attach rate (share of line items) by menu category."""
    lines = materialize(lines.select(*facts.LINE_KEY, "item_category"))
    add_ons = summarize(
        options.filter("option_price > 0 AND option_quantity > 0").join(
            lines, facts.LINE_KEY
        ),
        ["item_category", "option_group_name", "option_name"],
        line_count="count(*)",
        units="sum(option_quantity)",
        addon_amount=f"sum({facts.OPTION_AMOUNT})",
    )
    category_counts = summarize(lines, ["item_category"], category_lines="count(*)")
    return add_ons.join(category_counts, "item_category").selectExpr(
        "*", "line_count / category_lines AS attach_rate"
    )


def promotion_results(
    lines: DataFrame, options: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Summarize each promotion's cost and orders, counting those with a repeat purchase within ``follow_up_days``."""
    promotion_key = ["option_group_name", "option_name"]
    lines = materialize(lines.drop(*facts.DESCRIPTIVE_COLUMNS))
    options = materialize(options.filter("option_price <> 0 AND option_quantity > 0"))
    orders = materialize(
        facts.order_facts(facts.line_facts(lines, options)).select(
            "order_id", "user_id", "order_date", "net_revenue"
        )
    )
    redemptions = summarize(
        options.filter("option_price < 0").join(lines, facts.LINE_KEY, "left_semi"),
        [*promotion_key, "order_id"],
        units="sum(option_quantity)",
        discount_amount=f"-sum({facts.OPTION_AMOUNT})",
    )
    cost_measures = {"units": "sum(units)", "discount_amount": "sum(discount_amount)"}
    daily_redemptions = summarize(
        redemptions.join(orders, "order_id"),
        [*promotion_key, "user_id", "order_date"],
        **cost_measures,
        orders="count(*)",
        net="sum(net_revenue)",
    )
    order_days = with_next_order_date(orders.select("user_id", "order_date").distinct())
    return summarize(
        daily_redemptions.join(order_days, ["user_id", "order_date"]),
        promotion_key,
        **cost_measures,
        order_count="sum(orders)",
        customer_count="count(DISTINCT user_id)",
        order_net_revenue="sum(net)",
        followed_orders=f"sum(IF(datediff(next_order_date, order_date) <= {follow_up_days}, orders, 0))",
    )
