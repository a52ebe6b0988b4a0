"""Report entry points. Each report is computed from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.money import decimals_to_doubles
from tillbook.jobs.modelling import RECONCILED_TABLES, reconcile_gold
from tillbook.jobs.warehouse import Warehouse, load_from_model
from tillbook.operators.rows import union_all
from tillbook.plans import marts, snapshot
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import ALL_RULES, LINES
from tillbook.reports import customers, dashboards, estimates, locations, quality, sales
from tillbook.sources.catalog import run_sql
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import ParquetTable

# Pre-aggregate orders by customer and day to avoid join skew from high-volume shared accounts.
FIRST_DAY_BUSINESS_SQL = """
    WITH visits AS (
        SELECT user_id, order_date, count(*) AS orders, sum(CAST(net_revenue AS decimal(28,2))) AS net
        FROM fact_order
        GROUP BY user_id, order_date
    )
    SELECT day_of_week,
           is_loyalty_member,
           sum(orders) AS order_count,
           sum(IF(order_date = first_order_date, orders, 0)) AS first_day_orders,
           count(DISTINCT user_id) AS customer_count,
           CAST(sum(net) AS double) AS net_revenue
    FROM visits
    JOIN dim_customer USING (user_id)
    LEFT JOIN dim_date ON date_key = order_date
    GROUP BY day_of_week, is_loyalty_member"""


def _latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_as_of(OrderModel(spark, folder).history)


def _latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.metrics_as_of(OrderModel(spark, folder).history)


def _sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    model = OrderModel(spark, folder)
    return marts.sales_trends(model.priced_lines, model.calendar)


def _discount_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.discount_effectiveness(OrderModel(spark, folder).orders)


def _query_gold(
    spark: SparkSession, folder: str, sql: str, tables: Sequence[schemas.TableSchema]
) -> DataFrame:
    """Write the gold ``tables`` to a scratch warehouse, register them and run ``sql`` against them."""
    warehouse = Warehouse.in_scratch(spark)
    load_from_model(OrderModel(spark, folder), warehouse, tables)
    warehouse.register(spark, tables)
    return run_sql(spark, sql, warehouse.database)


def latest_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current lifetime value (CLV), RFM scores and segment, sorted by CLV descending."""
    return decimals_to_doubles(
        dashboards.customer_segments(_latest_snapshot(spark, folder))
    )


def segmentation_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, VIP customer count and average CLV."""
    return dashboards.segmentation_headlines(_latest_snapshot(spark, folder))


def segment_and_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by RFM segment and by CLV tier."""
    return dashboards.segment_and_tier_sizes(_latest_snapshot(spark, folder))


def latest_customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current churn indicators."""
    return decimals_to_doubles(
        dashboards.churn_indicators(_latest_snapshot(spark, folder))
    )


def churn_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, percentage and total CLV of at-risk customers."""
    return decimals_to_doubles(
        dashboards.churn_headlines(_latest_metrics(spark, folder))
    )


def recency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by binned days since last order and churn flag."""
    return dashboards.recency_bins(customers.recency(OrderModel(spark, folder).visits))


def reengagement_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers at risk of churn, sorted by CLV descending."""
    return decimals_to_doubles(
        dashboards.customers_to_reengage(_latest_metrics(spark, folder))
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue by calendar month."""
    return decimals_to_doubles(dashboards.revenue_by_month(_sales_mart(spark, folder)))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue by menu category, highest first."""
    return decimals_to_doubles(
        dashboards.revenue_by_category(OrderModel(spark, folder).priced_lines)
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue by day and flag holidays."""
    return decimals_to_doubles(dashboards.revenue_by_day(_sales_mart(spark, folder)))


def weekend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue for weekdays and weekends."""
    return decimals_to_doubles(
        dashboards.revenue_by_weekend(_sales_mart(spark, folder))
    )


def discount_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total discount and the counts of discounted and full-price orders."""
    return decimals_to_doubles(
        dashboards.discount_headlines(_discount_mart(spark, folder))
    )


def discount_revenue_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross and net revenue of discounted and full-price orders in long format."""
    return decimals_to_doubles(dashboards.gross_and_net(_discount_mart(spark, folder)))


def loyalty_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Query the persisted loyalty mart to compare members with non-members."""
    return _query_gold(
        spark, folder, dashboards.LOYALTY_COMPARISON_SQL, [schemas.LOYALTY_IMPACT]
    )


def location_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Query the persisted location mart for restaurants sorted by revenue rank."""
    return _query_gold(
        spark, folder, dashboards.LOCATION_RANKING_SQL, [schemas.LOCATION_PERFORMANCE]
    )


def discount_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Query the persisted discount mart to compare discounted with full-price orders."""
    return _query_gold(
        spark,
        folder,
        dashboards.DISCOUNT_COMPARISON_SQL,
        [schemas.DISCOUNT_EFFECTIVENESS],
    )


def star_schema_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run an ad hoc star schema query for first-day and repeat business by weekday and loyalty membership."""
    tables = [schemas.FACT_ORDER, schemas.DIM_CUSTOMER, schemas.DIM_DATE]
    return _query_gold(spark, folder, FIRST_DAY_BUSINESS_SQL, tables)


def customer_calendar_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders and spend for every business calendar day, including days without orders."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(
        customers.calendar_activity(model.history, model.calendar)
    )


def segment_loyalty_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the current customer segments by loyalty membership."""
    return decimals_to_doubles(
        customers.loyalty_profile(OrderModel(spark, folder).history)
    )


def customer_order_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's typical interval between orders and time since last order."""
    return customers.order_intervals(OrderModel(spark, folder).visits)


def churn_driver_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of five customer metrics with the churn flag."""
    return customers.churn_correlations(OrderModel(spark, folder).history)


def daily_churn_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of at-risk, newly lapsed and reactivated customers, and the CLV at risk."""
    return decimals_to_doubles(customers.churn_trend(OrderModel(spark, folder).history))


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's segment and CLV tier history as date ranges."""
    return customers.segment_spans(OrderModel(spark, folder).history)


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize customer segment transitions between consecutive month ends."""
    return decimals_to_doubles(
        customers.monthly_transitions(OrderModel(spark, folder).history)
    )


def cohort_value_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and CLV by cohort, defined by the month of the first order."""
    return decimals_to_doubles(
        customers.cohort_curves(OrderModel(spark, folder).history)
    )


def loyalty_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each loyalty member's orders and spend in the 90 days before and after joining."""
    return decimals_to_doubles(
        customers.loyalty_pre_post_comparison(OrderModel(spark, folder).history)
    )


def card_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer accounts linked by shared loyalty cards and report their combined value."""
    return decimals_to_doubles(
        customers.card_groups(OrderModel(spark, folder).priced_lines)
    )


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each restaurant's sales by hour of day for weekdays and weekends."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(sales.hourly_sales(model.priced_lines, model.calendar))


def location_category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly sales per restaurant and category, month over month and year over year."""
    return decimals_to_doubles(
        sales.seasonality(OrderModel(spark, folder).priced_lines)
    )


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each restaurant's monthly net revenue change by price, volume, assortment, add-ons and discounts."""
    return decimals_to_doubles(
        sales.revenue_bridge(OrderModel(spark, folder).priced_lines)
    )


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, distinct orders and distinct customers over a cube of month, restaurant and category."""
    return decimals_to_doubles(sales.subtotals(OrderModel(spark, folder).priced_lines))


def holiday_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each restaurant's holiday revenue with the same weekday in the surrounding weeks."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(
        sales.holiday_effects(model.priced_lines, model.calendar)
    )


def top_items_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's top five menu items by revenue."""
    return decimals_to_doubles(sales.top_items(OrderModel(spark, folder).priced_lines))


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cost, orders and returning customers for each discount."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(sales.promotion_results(model.lines, model.options))


def channel_currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly orders, customers and revenue by ordering app and currency."""
    return decimals_to_doubles(sales.channel_mix(OrderModel(spark, folder).orders))


def add_on_attach_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the attach rate and revenue of each paid add-on by menu category."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(sales.add_on_uptake(model.lines, model.options))


def location_quartile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare restaurant operating metrics across revenue quartiles."""
    return decimals_to_doubles(
        locations.quartile_profile(OrderModel(spark, folder).orders)
    )


def silent_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in which a restaurant reported no orders although many were expected."""
    return locations.detect_order_gaps(OrderModel(spark, folder).order_headers)


def quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lines and gross sales excluded from revenue by reject reason combination."""
    return decimals_to_doubles(
        quality.lost_sales(OrderModel(spark, folder).checked(LINES))
    )


def menu_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of item and category names, with their revenue and canonical spelling."""
    return decimals_to_doubles(
        quality.spelling_variants(OrderModel(spark, folder).priced_lines)
    )


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows in the three raw tables by individual reject reason."""
    model = OrderModel(spark, folder)
    return union_all(
        quality.reject_reasons(model.checked(rules), rules) for rules in ALL_RULES
    )


def default_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blank and the malformed values that cleansing replaces with a default."""
    model = OrderModel(spark, folder)
    return union_all(
        quality.defaulted_value_counts(model.raw(rules.raw), rules.name)
        for rules in ALL_RULES
    )


def duplicate_line_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order lines and the range of gross amounts among each line's duplicates."""
    return decimals_to_doubles(
        quality.duplicate_lines(LINES.valid(OrderModel(spark, folder).checked(LINES)))
    )


def orphan_options(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid add-ons and discounts with no matching order line, and report the cause."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(
        quality.orphaned_options(model.checked(LINES), model.options)
    )


def order_header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose lines have conflicting date, restaurant, customer, app or currency values."""
    return quality.header_conflicts(OrderModel(spark, folder).lines)


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in the order history missing from the date dimension, with their revenue."""
    model = OrderModel(spark, folder)
    return decimals_to_doubles(
        quality.calendar_gaps(model.priced_lines, model.calendar)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily net revenue across the persisted gold line facts, sales mart, order facts and snapshot."""
    warehouse = Warehouse.in_scratch(spark)
    load_from_model(OrderModel(spark, folder), warehouse, RECONCILED_TABLES)
    return decimals_to_doubles(reconcile_gold(spark, warehouse.gold))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, inserted and updated order lines in each daily delivery."""
    model = OrderModel(spark, folder)
    return quality.delivery_change_counts(
        model.lines, model.raw(schemas.ITEM_DELIVERIES)
    )


def approx_location_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month, with totals, from persisted HyperLogLog sketches."""
    sketch_table = ParquetTable(
        spark, new_scratch_path(spark, "sketches"), estimates.CUSTOMER_SKETCHES
    )
    sketch_table.overwrite(
        estimates.customer_sketches(OrderModel(spark, folder).order_headers)
    )
    return estimates.customer_estimates(sketch_table.read())


def approx_trailing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count active customers over a trailing window for each restaurant and day."""
    return estimates.trailing_customers(OrderModel(spark, folder).order_headers)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per restaurant and discount flag."""
    return estimates.order_value_quantiles(OrderModel(spark, folder).orders)


def approx_clv_tier_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily CLV cutoffs between the Low, Medium and High tiers."""
    return decimals_to_doubles(
        estimates.value_cutoffs(OrderModel(spark, folder).history)
    )
