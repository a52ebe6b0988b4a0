"""Run each batch job on a folder of raw tables, writing to scratch space and returning the output.

These dry runs show what a job would do with the given data without touching a real warehouse.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs import modelling, scheduled_calls
from tillbook.jobs.dashboard_pages import export_dashboards
from tillbook.jobs.quarantine_backlog import QuarantineBacklog
from tillbook.jobs.upload_loading import UploadLoader
from tillbook.jobs.warehouse import Warehouse, load_from_model
from tillbook.operators.changes import with_change_type
from tillbook.operators.validation import RAW_TEXT, TableRules
from tillbook.plans import calls
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import ALL_RULES, CALENDAR, LINES, OPTIONS
from tillbook.schemas import TableSchema
from tillbook.sources.catalog import table_name
from tillbook.sources.journal import Journal
from tillbook.sources.raw import read_raw
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import ParquetTable


class _FailureInjector(Exception):
    """Simulated failure used to show that a job can be restarted."""


def _write_and_read_back(
    spark: SparkSession, schema: TableSchema, rows: DataFrame
) -> DataFrame:
    table = ParquetTable(spark, new_scratch_path(spark, "layer"), schema)
    table.overwrite(rows)
    return table.read()


def _materialize_silver(
    spark: SparkSession, folder: str, rules: TableRules
) -> DataFrame:
    return _write_and_read_back(
        spark, rules.silver, OrderModel(spark, folder).clean(rules)
    )


def _materialize_quarantine(
    spark: SparkSession, folder: str, rules: TableRules
) -> DataFrame:
    return _write_and_read_back(
        spark,
        rules.quarantine,
        rules.rejected(OrderModel(spark, folder).checked(rules)),
    ).drop(RAW_TEXT)


def _build_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.in_scratch(spark)
    load_from_model(
        OrderModel(spark, folder), warehouse, [rules.silver for rules in ALL_RULES]
    )
    return warehouse, modelling.silver_to_gold(spark, warehouse.silver, warehouse.gold)


def _arrival_bucket_sql(df: DataFrame, arrival_sql: str, num_buckets: int) -> str:
    """Return SQL assigning each row to one of ``num_buckets`` equal-width arrival time buckets, numbered from 0."""
    micros_sql = f"unix_micros({arrival_sql})"
    min_micros, max_micros = df.selectExpr(
        f"coalesce(min({micros_sql}), 0)", f"coalesce(max({micros_sql}), 0)"
    ).first()
    return f"({micros_sql} - ({min_micros})) DIV {(max_micros - min_micros) // num_buckets + 1}"


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed order lines, stored partitioned by order date."""
    return _materialize_silver(spark, folder, LINES)


def silver_order_item_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed add-ons, modifiers and discounts."""
    return _materialize_silver(spark, folder, OPTIONS)


def silver_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed calendar, one row per day."""
    return _materialize_silver(spark, folder, CALENDAR)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold date dimension, an unchanged copy of the stored silver calendar."""
    return _write_and_read_back(spark, schemas.DIM_DATE, silver_date_dim(spark, folder))


def quarantine_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected order lines with their rejection reasons. The stored table also keeps the raw text."""
    return _materialize_quarantine(spark, folder, LINES)


def quarantine_order_item_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected options with their rejection reasons. The stored table also keeps the raw text."""
    return _materialize_quarantine(spark, folder, OPTIONS)


def quarantine_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected calendar rows with their rejection reasons. The stored table also keeps the raw text."""
    return _materialize_quarantine(spark, folder, CALENDAR)


def silver_to_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ten gold tables from stored silver, and return their control totals."""
    _, control_totals_df = _build_warehouse(spark, folder)
    return control_totals_df


def gold_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register the gold tables, and return a profile of each column in the catalog."""
    warehouse, _ = _build_warehouse(spark, folder)
    modelling.register_gold(spark, warehouse.gold, warehouse.database)
    return modelling.profile_columns(spark, warehouse.database)


def dashboard_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold tables, export every dashboard page's datasets, and return their row counts."""
    warehouse = Warehouse.in_scratch(spark)
    load_from_model(OrderModel(spark, folder), warehouse, schemas.GOLD_TABLES)
    modelling.register_gold(spark, warehouse.gold, warehouse.database)
    return export_dashboards(
        spark, new_scratch_path(spark, "dashboards"), warehouse.database
    )


def quarantine_backlog_job(
    spark: SparkSession, folder: str, num_batches: int = 2
) -> DataFrame:
    """Ingest the full export, then the deliveries in batches, and return the order lines' quarantine cases."""
    backlog = QuarantineBacklog(spark, new_scratch_path(spark, "backlog"))
    backlog.record(read_raw(spark, folder, schemas.RAW_ORDER_ITEMS))
    deliveries_df = read_raw(spark, folder, schemas.ITEM_DELIVERIES)
    bucket_sql = _arrival_bucket_sql(deliveries_df, "timestamp(landed_on)", num_batches)
    for batch in range(num_batches):
        backlog.record(deliveries_df.filter(f"{bucket_sql} = {batch}"))
    return backlog.cases()


def csv_resumable_load(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Load the uploaded files over several runs and return the ledger. Each run receives all files landed so far."""
    uploads_df = read_raw(spark, folder, schemas.UPLOADED_FILES)
    target_path = new_scratch_path(spark, "uploads")
    bucket_sql = _arrival_bucket_sql(uploads_df, "landed_at", runs)
    for run in range(runs):
        UploadLoader(spark, target_path).load(
            uploads_df.filter(f"{bucket_sql} <= {run}")
        )
    return UploadLoader(spark, target_path).ledger()


def scheduled_calls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the call log and its metrics as CSV, partitioned by day, and return each run's completion metrics."""
    listings_df = read_raw(spark, folder, schemas.LISTING_RESPONSES)
    responses_df = read_raw(spark, folder, schemas.CALL_RESPONSES)
    return scheduled_calls.export_calls(
        listings_df, responses_df, new_scratch_path(spark, "calls"), daily=True
    )


def call_archive_job(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Archive the runs in batches, replay the last batch, and return a summary of each stored export."""
    listings_df = read_raw(spark, folder, schemas.LISTING_RESPONSES)
    archive_path = new_scratch_path(spark, "calls")
    responses_df = read_raw(spark, folder, schemas.CALL_RESPONSES)
    bucket_sql = _arrival_bucket_sql(listings_df, "run_at", num_batches)
    for batch in [*range(num_batches), num_batches - 1]:
        runs_df = listings_df.filter(f"{bucket_sql} = {batch}")
        scheduled_calls.export_calls(
            runs_df, responses_df.join(runs_df, "run_id", "left_semi"), archive_path
        )
    return scheduled_calls.summarize_archive(spark, archive_path)


def upsert_call_status(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the responses into a stored table in batches, and return each call's current status."""
    table = scheduled_calls.call_status_table(spark, new_scratch_path(spark, "calls"))
    journals_path = new_scratch_path(spark, "journals")
    listed_types_df = materialize(
        calls.listed_types(
            calls.parse_listings(read_raw(spark, folder, schemas.LISTING_RESPONSES))
        )
    )
    responses_df = read_raw(spark, folder, schemas.CALL_RESPONSES)
    bucket_sql = _arrival_bucket_sql(responses_df, "fetched_at", num_batches)
    for batch in range(num_batches):
        journal = Journal(spark, journals_path, batch)
        scheduled_calls.merge_call_status(
            table,
            journal,
            responses_df.filter(f"{bucket_sql} = {batch}"),
            listed_types_df,
        )
        journal.finish()
    return calls.CALL_STATUS.conform(table.read())
