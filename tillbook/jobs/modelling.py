"""Silver to gold: write the facts, dimensions and marts, and report control totals and column profiles."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import date_literal
from tillbook.functions.money import doubles_to_decimals
from tillbook.jobs.steps import StepRunner, run_step
from tillbook.operators.validation import TableRules
from tillbook.plans import facts, marts
from tillbook.plans.gold import order_summaries
from tillbook.plans.line_blocks import BLOCK, BLOCK_SETTINGS, LineBlocks
from tillbook.plans.silver import CALENDAR, LINES, OPTIONS
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.reports.quality import reconcile_revenue
from tillbook.schemas import TableSchema
from tillbook.session import (
    session_with_shuffle_cleanup,
    run_concurrently,
    session_with,
)
from tillbook.sources.catalog import (
    DEFAULT_DATABASE,
    register_tables,
    run_sql,
    table_name,
)
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import is_small, materialize, scratch_scope
from tillbook.sources.tables import ParquetTable, create_sort_session, create_literal_df

# The column in each table that sums to total net revenue. For the snapshot, only the last day is summed.
NET_REVENUE_COLUMNS = {
    schemas.FACT_ORDER_ITEM: "net_revenue",
    schemas.FACT_ORDER: "net_revenue",
    schemas.DIM_CUSTOMER: "lifetime_net_revenue",
    schemas.FACT_CUSTOMER_DAILY: "clv_to_date",
    schemas.SALES_TRENDS: "net_revenue",
    schemas.LOYALTY_IMPACT: "total_net_revenue",
    schemas.LOCATION_PERFORMANCE: "total_net_revenue",
    schemas.DISCOUNT_EFFECTIVENESS: "net_revenue",
}
RECONCILED_TABLES = (
    schemas.FACT_ORDER_ITEM,
    schemas.SALES_TRENDS,
    schemas.FACT_ORDER,
    schemas.FACT_CUSTOMER_DAILY,
)
ControlTotals = tuple[str, int, int, float | None]
CONTROL_TOTALS_SCHEMA = (
    "table_name string, row_count bigint, partition_count bigint, net_total double"
)
COLUMN_PROFILE_SCHEMA = "table_name string, column_name string, data_type string, is_partition boolean, filled_rows bigint"


def create_modelling_session(spark: SparkSession) -> SparkSession:
    """Derive a session from ``spark``, configured for reading the silver input to ``write_gold``."""
    return session_with(
        create_sort_session(session_with_shuffle_cleanup(spark)), BLOCK_SETTINGS
    )


def read_silver(spark: SparkSession, silver: str, rules: TableRules) -> DataFrame:
    """Read a silver table."""
    return ParquetTable(spark, silver, rules.silver).read()


def read_gold(spark: SparkSession, gold_path: str, table: TableSchema) -> DataFrame:
    """Read a gold table, casting monetary columns back to exact decimals."""
    return doubles_to_decimals(ParquetTable(spark, gold_path, table).read())


def _revenue_filter_sql(table: TableSchema, last_order_date: date | None) -> str:
    """Return a SQL predicate selecting the rows that count each order's revenue exactly once."""
    return (
        f"snapshot_date = {date_literal(last_order_date or date.min)}"
        if table == schemas.FACT_CUSTOMER_DAILY
        else "true"
    )


def _net_total_sql(table: TableSchema, last_order_date: date | None) -> str:
    if table not in NET_REVENUE_COLUMNS:
        return "double(NULL)"
    return f"double(coalesce(sum(IF({_revenue_filter_sql(table, last_order_date)}, {NET_REVENUE_COLUMNS[table]}, 0)), 0))"


def write_gold(
    spark: SparkSession,
    silver: Callable[[TableRules], DataFrame],
    gold_path: str,
    tables: Collection[TableSchema] = schemas.GOLD_TABLES,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    step: StepRunner = run_step,
    journal: Journal | None = None,
) -> list[ControlTotals]:
    """Overwrite the given gold ``tables``, calling ``silver`` for the cleansed input, and return their control totals.

    Gold stores monetary values as doubles, so no gold table is built from another. Facts shared by several tables
    are materialized in scratch space with exact amounts. Large inputs are priced and aggregated block by block.
    With a ``journal``, order facts are staged there instead, so a restart can reuse them without repricing the lines.
    """
    summary_plans = order_summaries(settings)
    num_order_consumers = sum(
        table in tables for table in (schemas.FACT_ORDER, *summary_plans)
    )
    num_line_consumers = sum(
        table in tables for table in (schemas.FACT_ORDER_ITEM, schemas.SALES_TRENDS)
    ) + bool(num_order_consumers)
    unused_columns = (
        facts.DESCRIPTIVE_COLUMNS
        if num_order_consumers and num_line_consumers == 1
        else ["printed_card_number"]
    )
    read_lines = cache(lambda: silver(LINES).drop(*unused_columns))
    read_options = cache(lambda: silver(OPTIONS))
    should_use_blocks = cache(lambda: LineBlocks.suit(read_lines(), read_options()))
    get_blocks = cache(lambda: LineBlocks.of(read_lines(), read_options()))

    @cache
    def get_line_facts() -> DataFrame:
        if should_use_blocks():
            return get_blocks().line_facts()
        line_facts_df = facts.line_facts(read_lines(), read_options())
        return materialize(line_facts_df) if num_line_consumers > 1 else line_facts_df

    def build_order_facts() -> DataFrame:
        return (
            get_blocks().order_facts()
            if should_use_blocks()
            else facts.order_facts(get_line_facts())
        )

    def materialize_order_facts() -> DataFrame:
        if journal is None:
            return materialize(build_order_facts())
        staged_df = journal.stage("exact-orders", build_order_facts)
        return spark.read.schema(staged_df.schema).parquet(
            journal.staged_folder("exact-orders")
        )

    with scratch_scope(spark):
        clustered_tables, extra_group_keys = {schemas.FACT_CUSTOMER_DAILY}, []
        if should_use_blocks():
            clustered_tables |= {
                schemas.FACT_ORDER_ITEM,
                schemas.FACT_ORDER,
                schemas.SALES_TRENDS,
            }
            extra_group_keys = [BLOCK]
        orders_df, last_order_date = None, None
        if num_order_consumers > 1 or schemas.FACT_CUSTOMER_DAILY in tables:
            orders_df = materialize_order_facts()
            (last_order_date,) = orders_df.selectExpr("max(order_date)").first()
        elif num_order_consumers:
            orders_df = build_order_facts()
        elif num_line_consumers:
            # Compute the line facts up front; otherwise each concurrent table write would compute them.
            get_line_facts()
        plans = {
            table: partial(plan, orders_df) for table, plan in summary_plans.items()
        } | {
            schemas.FACT_ORDER_ITEM: get_line_facts,
            schemas.FACT_ORDER: lambda: orders_df,
            schemas.SALES_TRENDS: lambda: marts.sales_trends(
                get_line_facts(), silver(CALENDAR), *extra_group_keys
            ),
            schemas.DIM_DATE: lambda: silver(CALENDAR),
        }

        def write_table(table: TableSchema) -> ControlTotals:
            partition_count_sql = (
                f"size(collect_set({table.partition_column}))"
                if table.partition_column
                else "0"
            )
            metrics = ParquetTable(spark, gold_path, table).overwrite(
                plans[table](),
                arranged=table in clustered_tables,
                written="count(*)",
                days=partition_count_sql,
                net=_net_total_sql(table, last_order_date),
            )
            return table.name, metrics["written"], metrics["days"], metrics["net"]

        selected_tables = [table for table in schemas.GOLD_TABLES if table in tables]
        return run_concurrently(
            spark,
            *(
                partial(step, f"gold-{table.name}", partial(write_table, table))
                for table in selected_tables
            ),
        )


def silver_to_gold(
    spark: SparkSession,
    silver: str,
    gold_path: str,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    step: StepRunner = run_step,
    journal: Journal | None = None,
) -> DataFrame:
    """Rebuild the ten gold tables under ``gold_path`` from the three silver tables under ``silver``.

    Returns each table's row count, partition count and net revenue. All net totals match in a consistent layer.
    """
    session = create_modelling_session(spark)
    silver_reader = partial(read_silver, session, silver)
    control_totals = write_gold(
        session, silver_reader, gold_path, settings=settings, step=step, journal=journal
    )
    return create_literal_df(spark, control_totals, CONTROL_TOTALS_SCHEMA)


def get_registered_totals(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return each gold table's row count and net revenue, queried through the catalog."""
    last_order_date = get_last_order_date(spark, database)

    def compute_totals(table: TableSchema) -> tuple:
        df = doubles_to_decimals(spark.table(table_name(database, table)))
        (net_total,) = (
            df.filter(_revenue_filter_sql(table, last_order_date))
            .groupBy()
            .agg(F.expr(_net_total_sql(table, last_order_date)))
            .first()
        )
        return table.name, df.count(), net_total

    totals = run_concurrently(
        spark, *(partial(compute_totals, table) for table in schemas.GOLD_TABLES)
    )
    return create_literal_df(
        spark, totals, "table_name string, row_count bigint, net_total double"
    )


def reconcile_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return daily net revenue from each of the stored ``RECONCILED_TABLES``, and whether the amounts match."""
    return reconcile_revenue(
        *(read_gold(spark, gold_path, table) for table in RECONCILED_TABLES)
    )


def find_unreconciled_days(spark: SparkSession, gold_path: str) -> list[date]:
    """Return the dates where net revenue differs across the stored line facts, sales mart, order facts and snapshot."""
    return sorted(
        row.order_date
        for row in reconcile_gold(spark, gold_path).filter("NOT balanced").collect()
    )


def register_gold(
    spark: SparkSession, gold_path: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register the ten gold tables in the catalog, including any partitions written since the last call."""
    register_tables(spark, gold_path, database, schemas.GOLD_TABLES)


def get_last_order_date(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> date | None:
    """Return the registered snapshot's last date. Filtering on it lists one partition instead of all of them."""
    return run_sql(
        spark, "SELECT max(last_order_date) FROM dim_restaurant", database
    ).first()[0]


def profile_columns(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return each registered gold column's data type and non-null count, queried through the catalog."""

    def profile_table(table: TableSchema) -> list[tuple]:
        qualified_name = table_name(database, table)
        columns = spark.catalog.listColumns(qualified_name)
        non_null_counts = spark.sql(
            f"SELECT {', '.join(f'count({column.name})' for column in columns)} FROM {qualified_name}"
        ).first()
        return [
            (table.name, column.name, column.dataType, column.isPartition, count)
            for column, count in zip(columns, non_null_counts)
        ]

    profiles = run_concurrently(
        spark, *(partial(profile_table, table) for table in schemas.GOLD_TABLES)
    )
    return create_literal_df(
        spark, [row for rows in profiles for row in rows], COLUMN_PROFILE_SCHEMA
    )
