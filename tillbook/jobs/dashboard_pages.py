"""Build and export the datasets for the six dashboard pages from the registered gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import decimals_to_doubles, doubles_to_decimals
from tillbook.jobs.modelling import get_last_order_date
from tillbook.reports import dashboards
from tillbook.session import run_concurrently
from tillbook.sources.catalog import DEFAULT_DATABASE, run_sql
from tillbook.sources.files import join_path
from tillbook.sources.tables import create_literal_df

EXPORT_SUMMARY_SCHEMA = "page string, dataset string, row_count bigint"


def _read_latest_snapshot(spark: SparkSession, database: str) -> DataFrame:
    """Return each customer's latest snapshot row. The last partition has every customer, so no other is read."""
    sql = "SELECT * FROM fact_customer_daily WHERE snapshot_date = :day"
    return doubles_to_decimals(
        run_sql(spark, sql, database, day=get_last_order_date(spark, database))
    )


def _build_segmentation_datasets(
    spark: SparkSession, database: str
) -> dict[str, DataFrame]:
    snapshot_df = _read_latest_snapshot(spark, database)
    points_df = snapshot_df.select(
        "user_id",
        "frequency_trailing",
        "monetary_trailing",
        "rfm_segment",
        "clv_to_date",
    )
    return {
        "headlines": dashboards.segmentation_headlines(snapshot_df),
        "sizes": dashboards.segment_and_tier_sizes(snapshot_df),
        "frequency_spend_points": points_df,
        "customers": dashboards.customer_segments(snapshot_df),
    }


def _build_churn_datasets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    snapshot_df = _read_latest_snapshot(spark, database)
    return {
        "headlines": dashboards.churn_headlines(snapshot_df),
        "recency_histogram": dashboards.recency_bins(snapshot_df),
        "recency_spend_points": snapshot_df.select(
            "user_id", "days_since_last_order", "spend_change_pct", "churn_risk"
        ),
        "customers": dashboards.churn_indicators(snapshot_df),
        "reengagement": dashboards.customers_to_reengage(snapshot_df),
    }


def _build_sales_datasets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    sales_df = doubles_to_decimals(run_sql(spark, "TABLE sales_trends_agg", database))
    return {
        "detail": sales_df,
        "monthly": dashboards.revenue_by_month(sales_df).orderBy("year", "month_no"),
        "categories": dashboards.revenue_by_category(sales_df),
        "daily": dashboards.revenue_by_day(sales_df).orderBy("order_date"),
        "holiday_points": dashboards.revenue_by_day(sales_df.filter("is_holiday")),
        "weekends": dashboards.revenue_by_weekend(sales_df),
    }


def _build_loyalty_datasets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {"comparison": run_sql(spark, dashboards.LOYALTY_COMPARISON_SQL, database)}


def _build_location_datasets(
    spark: SparkSession, database: str
) -> dict[str, DataFrame]:
    ranking_df = run_sql(spark, dashboards.LOCATION_RANKING_SQL, database)
    points_df = ranking_df.select(
        "restaurant_id", "avg_orders_per_day", "avg_order_value", "total_net_revenue"
    )
    return {"ranking": ranking_df, "volume_size_points": points_df}


def _build_discount_datasets(
    spark: SparkSession, database: str
) -> dict[str, DataFrame]:
    discounts_df = doubles_to_decimals(
        run_sql(spark, "TABLE discount_effectiveness_agg", database)
    )
    return {
        "headlines": dashboards.discount_headlines(discounts_df),
        "gross_and_net": dashboards.gross_and_net(discounts_df),
        "comparison": run_sql(spark, dashboards.DISCOUNT_COMPARISON_SQL, database),
    }


PAGES = {
    "segmentation": _build_segmentation_datasets,
    "churn": _build_churn_datasets,
    "sales": _build_sales_datasets,
    "loyalty": _build_loyalty_datasets,
    "locations": _build_location_datasets,
    "discounts": _build_discount_datasets,
}


def build_page_datasets(
    spark: SparkSession, page: str, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Return the datasets for one of the ``PAGES``, keyed by name, from the gold tables registered in ``database``."""
    if page not in PAGES:
        raise ValueError(f"no page {page!r}; choose from {', '.join(PAGES)}")
    return {
        name: decimals_to_doubles(df)
        for name, df in PAGES[page](spark, database).items()
    }


def export_dashboards(
    spark: SparkSession, output_path: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite the ``<page>/<dataset>`` Parquet folders under ``output_path``, so a front end needs no cluster.

    Returns the number of rows written for each dataset.
    """

    def export_page(page: str) -> list[tuple[str, str, int]]:
        row_counts = []
        for name, df in build_page_datasets(spark, page, database).items():
            path = join_path(output_path, page, name)
            df.write.parquet(path, mode="overwrite")
            row_counts.append(
                (page, name, spark.read.schema(df.schema).parquet(path).count())
            )
        return row_counts

    page_summaries = run_concurrently(
        spark, *(partial(export_page, page) for page in PAGES)
    )
    return create_literal_df(
        spark, [row for rows in page_summaries for row in rows], EXPORT_SUMMARY_SCHEMA
    )
