"""Queries that compute each model table directly from a folder of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.plans import calls, facts, marts, snapshot, uploads
from tillbook.plans.model import OrderModel
from tillbook.sources.raw import read_raw

BACK_DATED_DAYS = 90


def fact_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with its add-ons, discounts, gross and net revenue."""
    return schemas.FACT_ORDER_ITEM.conform(OrderModel(spark, folder).priced_lines)


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its header and totals."""
    return schemas.FACT_ORDER.conform(OrderModel(spark, folder).orders)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first and last order, lifetime value and loyalty membership."""
    return schemas.DIM_CUSTOMER.conform(
        facts.customer_dimension(OrderModel(spark, folder).orders)
    )


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's active date range and order count."""
    return schemas.DIM_RESTAURANT.conform(
        facts.restaurant_dimension(OrderModel(spark, folder).order_headers)
    )


def fact_customer_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime value, recency, frequency, tiers, segment and churn flag per customer and day."""
    return schemas.FACT_CUSTOMER_DAILY.conform(
        snapshot.daily_snapshot(OrderModel(spark, folder).history)
    )


def customer_snapshot_as_of(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    settings: snapshot.SnapshotSettings = snapshot.DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the customer snapshot as of ``day``, which defaults to 90 days before the last order."""
    history = OrderModel(spark, folder).history
    snapshot_df = snapshot.snapshot_as_of(
        history, day or history.before_end(BACK_DATED_DAYS), settings
    )
    return schemas.FACT_CUSTOMER_DAILY.conform(snapshot_df)


def sales_trends_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day, restaurant and menu category, with calendar attributes."""
    model = OrderModel(spark, folder)
    return schemas.SALES_TRENDS.conform(
        marts.sales_trends(model.priced_lines, model.calendar)
    )


def loyalty_impact_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Compare order value and repeat purchase behaviour for loyalty and non-loyalty orders."""
    return schemas.LOYALTY_IMPACT.conform(
        marts.loyalty_impact(OrderModel(spark, folder).orders)
    )


def location_performance_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, average order value, active days, customer count and revenue rank per restaurant."""
    return schemas.LOCATION_PERFORMANCE.conform(
        marts.location_performance(OrderModel(spark, folder).orders)
    )


def discount_effectiveness_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Compare discounted and full-price orders."""
    return schemas.DISCOUNT_EFFECTIVENESS.conform(
        marts.discount_effectiveness(OrderModel(spark, folder).orders)
    )


def call_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event types in each run's listing response."""
    return calls.event_type_counts(
        calls.parse_listings(read_raw(spark, folder, schemas.LISTING_RESPONSES))
    )


def call_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per call in each valid response, limited to the event types listed for its run."""
    listings = calls.parse_listings(read_raw(spark, folder, schemas.LISTING_RESPONSES))
    responses = calls.parse_call_responses(
        read_raw(spark, folder, schemas.CALL_RESPONSES)
    )
    call_records = calls.extract_calls(responses, calls.listed_types(listings))
    return call_records.select("run_id", "response_id", "position", *calls.CALL_FIELDS)


def unusable_call_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return every failed or malformed booking service response with its failure reason."""
    listings = calls.parse_listings(read_raw(spark, folder, schemas.LISTING_RESPONSES))
    return calls.invalid_responses(
        listings,
        calls.parse_call_responses(read_raw(spark, folder, schemas.CALL_RESPONSES)),
    )


def csv_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all uploaded order files into the raw order items schema."""
    return uploads.parse_upload_rows(
        read_raw(spark, folder, schemas.UPLOADED_FILES), schemas.RAW_ORDER_ITEMS
    )


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file against its table's expected columns."""
    return uploads.audit_uploads(read_raw(spark, folder, schemas.UPLOADED_FILES))
