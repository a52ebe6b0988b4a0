"""Live views on orders and customers, fed by streams of raw order lines.

Each view stores deduplicated lines. A batch's change set determines the hours, orders and customers to recompute.
It includes old row versions, so a corrected line is also removed from its previous group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.dates import utc_hour_start
from tillbook.functions.money import MONEY_TYPE, decimals_to_doubles
from tillbook.jobs.incremental import LINE_IDS, Offer, SilverBatch, merge_customers
from tillbook.operators.changes import KeySet
from tillbook.operators.rows import summarize, union_all
from tillbook.plans import facts
from tillbook.plans.silver import LINES, OPTIONS
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.reports.customers import churn_events
from tillbook.schemas import TableSchema
from tillbook.sources.indexed_tables import IndexedTable
from tillbook.sources.journal import Journal
from tillbook.sources.raw import read_raw
from tillbook.sources.tables import ParquetTable
from tillbook.streaming.views import StaticInput, LiveView, prepare_upsert_candidates

LINES_WITH_HOUR = replace(
    LINES,
    silver=LINES.silver.plus("window_start timestamp"),
    additions={**LINES.additions, "window_start": utc_hour_start("creation_time_utc")},
)
# Options have no date column, so they are partitioned by the batch that ingested them.
OPTIONS_BY_BATCH = OPTIONS.silver.plus("batch_id bigint", partition_column="batch_id")
HOURLY_SALES = TableSchema(
    "hourly_sales",
    "restaurant_id string, window_start timestamp, line_count bigint, order_count bigint, items_sold bigint, "
    "item_gross_amount double, order_date date",
    key=("restaurant_id", "window_start"),
    partition_column="order_date",
)
ORDER_TOTALS = TableSchema(
    "order_totals",
    "order_id string, order_date date, lineitem_count bigint, gross_revenue double, discount_amount double, "
    "net_revenue double, has_discount boolean",
    key=("order_id",),
    partition_column="order_date",
)
ORDER_OWNERS = TableSchema(
    "orders",
    "order_id string, user_id string, order_date date",
    key=("order_id",),
    partition_column="order_date",
)
ORDER_VALUES = ORDER_OWNERS.plus(f"net_revenue {MONEY_TYPE}, is_loyalty boolean")
CUSTOMER_VALUES = replace(
    schemas.DIM_CUSTOMER,
    ddl=schemas.DIM_CUSTOMER.ddl.replace("double", MONEY_TYPE),
    partition_column="last_order_date",
)
CHURN_ALERTS = TableSchema(
    "churn_alerts",
    "user_id string, alert_date date, last_order_date date, returned_on date",
    key=("user_id", "alert_date"),
    partition_column="last_order_date",
)


class _BaseOrderView(LiveView):
    """Base class for views that maintain their own silver lines and an order-level table partitioned by date."""

    def _offer_lines(self, raw_df: DataFrame) -> Offer:
        return prepare_upsert_candidates(
            IndexedTable(self.spark, self.folder, LINES.silver, *LINE_IDS),
            LINES,
            raw_df,
        )

    @staticmethod
    def _restate_orders(
        table: ParquetTable,
        silver_batch: SilverBatch,
        journal: Journal,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Recompute affected orders by applying ``transform`` to their lines, whose date partitions they share."""
        return table.restate(
            journal,
            lambda: (
                silver_batch.orders.pick(
                    table.read_parts(silver_batch.parts[LINES.name])
                ),
                transform(silver_batch.rows(LINES.name)),
            ),
        )


class HourlySales(LiveView):
    """Line, order and item counts and gross item sales per restaurant and UTC hour of the order."""

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Recompute the hours with added or removed lines. Recomputing extra hours does not change the result."""
        lines_table = IndexedTable(self.spark, self.folder, LINES_WITH_HOUR.silver)
        sales_table = self._table(HOURLY_SALES)
        changes_df = SilverBatch(
            journal, prepare_upsert_candidates(lines_table, LINES_WITH_HOUR, batch_df)
        ).changes[LINES.name]

        def build_restatement() -> tuple[DataFrame, DataFrame]:
            affected_hours = KeySet(changes_df, *HOURLY_SALES.key)
            affected_dates = lines_table.parts_of(changes_df)
            return affected_hours.pick_at_least(
                sales_table.read_parts(affected_dates)
            ), summarize(
                affected_hours.pick_at_least(lines_table.read_parts(affected_dates)),
                [*HOURLY_SALES.key, "order_date"],
                line_count="count(*)",
                order_count="count(DISTINCT order_id)",
                items_sold="sum(item_quantity)",
                item_gross_amount="sum(item_price * item_quantity)",
            )

        sales_table.restate(journal, build_restatement)

    def read(self) -> DataFrame:
        return self._table(HOURLY_SALES).read_or_empty().drop("order_date")


class OrderTotals(_BaseOrderView):
    """Revenue per order, computed from lines and options that arrive separately and in any order."""

    follows = (schemas.RAW_ORDER_ITEMS, schemas.RAW_OPTIONS)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union the two raw streams so that one checkpoint covers both."""
        lines_df, options_df = streams
        tagged_lines_df = lines_df.selectExpr("*", "true AS is_line")
        return tagged_lines_df.unionByName(
            options_df.selectExpr("*", "false AS is_line"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Recompute totals for orders with added or removed lines or options."""
        options_df = batch_df.filter("NOT is_line").selectExpr(
            *OPTIONS.raw.columns, f"{journal.number}L AS batch_id"
        )
        silver_batch = SilverBatch(
            journal,
            self._offer_lines(
                batch_df.filter("is_line").selectExpr(*LINES.raw.columns)
            ),
            prepare_upsert_candidates(
                IndexedTable(self.spark, self.folder, OPTIONS_BY_BATCH, "order_id"),
                OPTIONS,
                options_df,
            ),
        )

        def compute_order_totals(lines_df: DataFrame) -> DataFrame:
            return facts.order_facts(
                facts.line_facts(lines_df, silver_batch.rows(OPTIONS.name))
            )

        self._restate_orders(
            self._table(ORDER_TOTALS), silver_batch, journal, compute_order_totals
        )

    def read(self) -> DataFrame:
        return self._table(ORDER_TOTALS).read_or_empty()


class CustomerValue(_BaseOrderView):
    """The customer dimension, with lines priced using a static table of silver ``options``."""

    def __init__(self, spark: SparkSession, folder: str, options: DataFrame):
        super().__init__(spark, folder)
        priced_options_df = options.filter("option_price <> 0").select(
            *facts.LINE_KEY, "option_price", "option_quantity"
        )
        self._options = StaticInput(priced_options_df, "order_id")
        self._orders = IndexedTable(spark, folder, ORDER_VALUES, "user_id")
        self._customers = IndexedTable(spark, folder, CUSTOMER_VALUES)

    @classmethod
    def over(cls, spark: SparkSession, raw_root: str, folder: str) -> CustomerValue:
        return cls(spark, folder, OPTIONS.clean(read_raw(spark, raw_root, OPTIONS.raw)))

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Recompute revenue for the changed orders, then update their previous and current customers."""
        silver_batch = SilverBatch(journal, self._offer_lines(batch_df))

        def compute_order_values(lines_df: DataFrame) -> DataFrame:
            return facts.order_facts(
                facts.line_facts(
                    lines_df, self._options.rows_matching(silver_batch.orders)
                )
            )

        order_changes_df = self._restate_orders(
            self._orders, silver_batch, journal, compute_order_values
        )
        merge_customers(self._customers, self._orders, order_changes_df, journal)

    def read(self) -> DataFrame:
        return decimals_to_doubles(self._customers.read_or_empty())


class ChurnAlerts(_BaseOrderView):
    """One alert for each time a customer's churn flag was set, closed on the date of their next order.

    The as-of date is the latest order date, so inactive customers trigger alerts as other customers keep ordering.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SnapshotSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._owners = IndexedTable(spark, folder, ORDER_OWNERS, "user_id")

    def _clock(self) -> date:
        return self._owners.last_day() or date.min

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Recompute alerts for customers whose orders changed or crossed the churn threshold in either direction."""
        previous_as_of_date = date.fromordinal(
            journal.once("clock", lambda: self._clock().toordinal())
        )
        silver_batch = SilverBatch(journal, self._offer_lines(batch_df))
        order_changes_df = self._restate_orders(
            self._owners, silver_batch, journal, facts.order_headers
        )
        alerts_table = self._table(CHURN_ALERTS)

        def build_restatement() -> tuple[DataFrame, DataFrame]:
            as_of_date = self._clock()
            threshold_days = self._settings.churn_days + 1
            # A correction to the latest order can move the as-of date backwards, so check both directions.
            crossed_dates = [
                day
                for day in map(date.fromisoformat, self._owners.listed_parts())
                if ((previous_as_of_date - day).days >= threshold_days)
                != ((as_of_date - day).days >= threshold_days)
            ]
            user_ids_df = union_all(
                df.select("user_id")
                for df in (order_changes_df, self._owners.read_parts(crossed_dates))
            )
            affected_customers = KeySet(user_ids_df, "user_id")
            # An alert's partition is one of its customer's order dates, from before or after this batch's changes.
            affected_dates = {
                *self._owners.parts_with(affected_customers.rows.toDF("id")),
                *self._owners.parts_of(order_changes_df),
            }
            order_dates_df = (
                affected_customers.pick(self._owners.read_parts(affected_dates))
                .select("user_id", "order_date")
                .distinct()
            )
            return affected_customers.pick(
                alerts_table.read_parts(affected_dates)
            ), churn_events(order_dates_df, as_of_date, self._settings).selectExpr(
                "user_id",
                "alert_date",
                "order_date AS last_order_date",
                "next_order_date AS returned_on",
            )

        alerts_table.restate(journal, build_restatement)

    def read(self) -> DataFrame:
        return self._table(CHURN_ALERTS).read_or_empty()
