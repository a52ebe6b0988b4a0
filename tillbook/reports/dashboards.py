"""Datasets for the six dashboard pages. Visualization is left to the BI tool of your choice.

``latest_snapshot`` is the most recent day of the customer snapshot, with one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import rounded_ratio
from tillbook.operators.ranking import with_descending_rank
from tillbook.operators.rows import summarize

HISTOGRAM_BINS = 40
DISCOUNT_LABEL = "IF(has_discount, 'Discounted', 'Full Price') AS segment"

LOYALTY_COMPARISON_SQL = """
    SELECT IF(is_loyalty, 'Loyalty Member', 'Non-Member') AS segment, * EXCEPT (is_loyalty)
    FROM loyalty_impact_agg"""
LOCATION_RANKING_SQL = (
    "SELECT * FROM location_performance_agg ORDER BY revenue_rank, restaurant_id"
)
DISCOUNT_COMPARISON_SQL = (
    f"SELECT {DISCOUNT_LABEL}, * EXCEPT (has_discount) FROM discount_effectiveness_agg"
)


def customer_segments(latest_snapshot: DataFrame) -> DataFrame:
    """Return each customer's lifetime value (CLV), RFM scores and segment, sorted by CLV descending."""
    return latest_snapshot.select(
        "user_id",
        "clv_to_date",
        "clv_tier",
        "frequency_trailing",
        "monetary_trailing",
        "recency_score",
        "frequency_score",
        "rfm_segment",
        "days_since_last_order",
    ).orderBy(F.desc("clv_to_date"), "user_id")


def segmentation_headlines(latest_snapshot: DataFrame) -> DataFrame:
    """Return one row of KPIs: customer count, VIP customer count and average CLV."""
    return latest_snapshot.selectExpr(
        "count(*) AS customers",
        "count_if(rfm_segment = 'VIP') AS vip_customers",
        "try_divide(CAST(sum(clv_to_date) AS double), count(*)) AS avg_clv",
    )


def segment_and_tier_sizes(latest_snapshot: DataFrame) -> DataFrame:
    """Count customers by RFM segment and by CLV tier in a single pass, largest groups first."""
    labels = latest_snapshot.unpivot(
        [], ["rfm_segment", "clv_tier"], "dimension", "label"
    )
    return summarize(labels, ["dimension", "label"], customers="count(*)").orderBy(
        "dimension", F.desc("customers")
    )


def churn_indicators(latest_snapshot: DataFrame) -> DataFrame:
    """Return each customer's recency, frequency, spend trend and churn flag."""
    return latest_snapshot.select(
        "user_id",
        "clv_to_date",
        "days_since_last_order",
        "frequency_trailing",
        "monetary_trailing",
        "spend_change_pct",
        "churn_risk",
        "rfm_segment",
    )


def churn_headlines(latest_snapshot: DataFrame) -> DataFrame:
    """Return one row of KPIs: the count, percentage and total CLV of at-risk customers."""
    totals = latest_snapshot.selectExpr(
        "count(*) AS customers",
        "count_if(churn_risk) AS at_risk_customers",
        "coalesce(sum(clv_to_date) FILTER (WHERE churn_risk), 0) AS clv_at_risk",
    )
    share_expr = rounded_ratio(
        "100 * at_risk_customers", "customers", 1, half_even=True
    )
    return totals.selectExpr(
        "at_risk_customers", f"{share_expr} AS at_risk_share_pct", "clv_at_risk"
    )


def recency_bins(recency: DataFrame, max_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers by days since last order and churn flag, in at most ``max_bins`` bins of equal integer width."""
    recency_counts = summarize(
        recency, ["days_since_last_order AS idle", "churn_risk"], customers="count(*)"
    )
    return summarize(
        recency_counts.selectExpr(
            "*", f"CAST(max(idle) OVER () DIV {max_bins} AS int) + 1 AS width"
        ),
        [
            "idle - idle % width AS bin_start",
            "idle - idle % width + width - 1 AS bin_end",
            "churn_risk",
        ],
        customers="sum(customers)",
    )


def customers_to_reengage(metrics: DataFrame) -> DataFrame:
    """Rank at-risk customers by CLV descending, given their latest metrics. Ties share a priority."""
    at_risk = metrics.filter("churn_risk").select(
        "user_id", "clv_to_date", "days_since_last_order", "spend_change_pct"
    )
    return with_descending_rank(at_risk, "clv_to_date", "priority").orderBy(
        "priority", "user_id"
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sum net revenue by the date dimension's year and month label. ``month_no`` is the sort key."""
    return summarize(
        sales.filter("year IS NOT NULL AND month IS NOT NULL"),
        ["year", "month"],
        month_no="month(min(order_date))",
        net_revenue="sum(net_revenue)",
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Sum net revenue by menu category, highest first."""
    return summarize(sales, ["item_category"], net_revenue="sum(net_revenue)").orderBy(
        F.desc("net_revenue")
    )


def revenue_by_day(sales: DataFrame) -> DataFrame:
    """Sum net revenue for each day with sales. ``is_holiday`` is null for dates missing from the date dimension."""
    return summarize(
        sales,
        ["order_date"],
        net_revenue="sum(net_revenue)",
        is_holiday="bool_or(is_holiday)",
    )


def revenue_by_weekend(sales: DataFrame) -> DataFrame:
    """Sum net revenue for weekdays and weekends, excluding dates missing from the date dimension."""
    totals = summarize(
        sales.filter("is_weekend IS NOT NULL"),
        ["is_weekend"],
        net_revenue="sum(net_revenue)",
    )
    return totals.selectExpr(
        "is_weekend", "IF(is_weekend, 'Weekend', 'Weekday') AS label", "net_revenue"
    )


def discount_headlines(discount_mart: DataFrame) -> DataFrame:
    """Return one row of KPIs: total discount and discounted and full-price order counts, each defaulting to 0."""
    return discount_mart.selectExpr(
        "coalesce(sum(discount_amount), 0) AS total_discount",
        "coalesce(sum(order_count) FILTER (WHERE has_discount), 0) AS discounted_orders",
        "coalesce(sum(order_count) FILTER (WHERE NOT has_discount), 0) AS full_price_orders",
    )


def gross_and_net(discount_mart: DataFrame) -> DataFrame:
    """Unpivot gross and net revenue of discounted and full-price orders to long format for a grouped bar chart."""
    labelled = discount_mart.selectExpr(DISCOUNT_LABEL, "gross_revenue", "net_revenue")
    return labelled.unpivot(
        "segment", ["gross_revenue", "net_revenue"], "metric", "amount"
    )
