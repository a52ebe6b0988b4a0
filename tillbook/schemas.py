"""Explicit schemas, keys and partitioning for the raw, silver and gold tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSchema:
    """A table's name, column DDL (``"name type, name type"``), unique key and partition column."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(field.split() for field in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    def plus(self, ddl: str, **overrides) -> TableSchema:
        """Return a copy of this schema with the ``ddl`` columns appended and any field ``overrides`` applied."""
        return replace(self, ddl=f"{self.ddl}, {ddl}", **overrides)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )


def _string_columns_ddl(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


# Raw inputs. The keys of the three exports should be unique, but the source data may contain duplicates.
RAW_ORDER_ITEMS = TableSchema(
    "order_items",
    _string_columns_ddl(
        "app_name restaurant_id creation_time_utc order_id user_id printed_card_number is_loyalty "
        "currency lineitem_id item_category item_name item_price item_quantity"
    ),
    key=("lineitem_id",),
)
RAW_OPTIONS = TableSchema(
    "order_item_options",
    _string_columns_ddl(
        "order_id lineitem_id option_group_name option_name option_price option_quantity"
    ),
    key=("order_id", "lineitem_id", "option_group_name", "option_name"),
)
RAW_CALENDAR = TableSchema(
    "date_dim",
    _string_columns_ddl(
        "date_key day_of_week week month year is_weekend is_holiday holiday_name"
    ),
    key=("date_key",),
)
ITEM_DELIVERIES = RAW_ORDER_ITEMS.plus("landed_on date", name="order_item_deltas")
OPTION_DELIVERIES = RAW_OPTIONS.plus("landed_on date", name="order_option_deltas")
UPLOADED_FILES = TableSchema(
    "landed_csv_files",
    "file_id bigint, table_name string, file_name string, landed_at timestamp, content string",
    key=("file_id",),
)
LISTING_RESPONSES = TableSchema(
    "event_type_responses",
    "run_id bigint, organization string, run_at timestamp, status_code int, body string",
    key=("run_id",),
)
CALL_RESPONSES = TableSchema(
    "scheduled_event_responses",
    "response_id bigint, run_id bigint, requested_type string, fetched_at timestamp, status_code int, "
    "body string",
    key=("response_id",),
)
PROMOTION_OFFERS = TableSchema(
    "promotion_offers",
    "offer_id bigint, user_id string, starts_on date, ends_on date, offered boolean",
    key=("offer_id",),
)
PROMOTION_ORDERS = TableSchema(
    "promotion_orders",
    "sale_id bigint, user_id string, order_date date, discount_amount double, net_revenue double",
    key=("sale_id",),
)

# Silver: typed, validated and deduplicated by key.
SILVER_ORDER_ITEMS = TableSchema(
    "order_items",
    "app_name string, restaurant_id string, creation_time_utc timestamp, order_id string, user_id string, "
    "printed_card_number string, is_loyalty boolean, currency string, lineitem_id string, "
    "item_category string, item_name string, item_price decimal(10,2), item_quantity int, order_date date",
    key=RAW_ORDER_ITEMS.key,
    partition_column="order_date",
)
SILVER_OPTIONS = TableSchema(
    "order_item_options",
    "order_id string, lineitem_id string, option_group_name string, option_name string, "
    "option_price decimal(10,2), option_quantity int",
    key=RAW_OPTIONS.key,
)
SILVER_CALENDAR = TableSchema(
    "date_dim",
    "date_key date, day_of_week string, week int, month string, year int, is_weekend boolean, "
    "is_holiday boolean, holiday_name string",
    key=RAW_CALENDAR.key,
)

# Gold: analyst-facing tables. Monetary amounts are stored as double, and card numbers are excluded.
FACT_ORDER_ITEM = TableSchema(
    "fact_order_item",
    "order_id string, lineitem_id string, creation_time_utc timestamp, restaurant_id string, "
    "user_id string, app_name string, is_loyalty boolean, currency string, item_category string, "
    "item_name string, item_price double, item_quantity int, item_gross_amount double, "
    "discount_amount double, addon_amount double, gross_revenue double, net_revenue double, "
    "has_discount boolean, order_date date",
    key=("lineitem_id",),
    partition_column="order_date",
)
FACT_ORDER = TableSchema(
    "fact_order",
    "order_id string, restaurant_id string, user_id string, app_name string, is_loyalty boolean, "
    "currency string, gross_revenue double, discount_amount double, net_revenue double, "
    "item_quantity bigint, lineitem_count bigint, has_discount boolean, order_date date",
    key=("order_id",),
    partition_column="order_date",
)
DIM_CUSTOMER = TableSchema(
    "dim_customer",
    "user_id string, first_order_date date, last_order_date date, lifetime_order_count bigint, "
    "lifetime_net_revenue double, is_loyalty_member boolean",
    key=("user_id",),
)
DIM_RESTAURANT = TableSchema(
    "dim_restaurant",
    "restaurant_id string, first_order_date date, last_order_date date, lifetime_order_count bigint",
    key=("restaurant_id",),
)
DIM_DATE = replace(SILVER_CALENDAR, name="dim_date")
FACT_CUSTOMER_DAILY = TableSchema(
    "fact_customer_daily",
    "user_id string, orders_to_date bigint, clv_to_date double, clv_tier string, "
    "days_since_last_order int, frequency_trailing bigint, monetary_trailing double, "
    "spend_change_pct double, churn_risk boolean, recency_score string, frequency_score string, "
    "rfm_segment string, snapshot_date date",
    key=("user_id", "snapshot_date"),
    partition_column="snapshot_date",
)
SALES_TRENDS = TableSchema(
    "sales_trends_agg",
    "year int, month string, week int, is_weekend boolean, is_holiday boolean, restaurant_id string, "
    "item_category string, net_revenue double, items_sold bigint, order_count bigint, order_date date",
    key=("order_date", "restaurant_id", "item_category"),
    partition_column="order_date",
)
LOYALTY_IMPACT = TableSchema(
    "loyalty_impact_agg",
    "is_loyalty boolean, order_count bigint, total_net_revenue double, avg_order_value double, "
    "customer_count bigint, repeat_customer_count bigint, avg_orders_per_customer double, "
    "repeat_customer_rate double",
    key=("is_loyalty",),
)
LOCATION_PERFORMANCE = TableSchema(
    "location_performance_agg",
    "restaurant_id string, total_net_revenue double, order_count bigint, avg_order_value double, "
    "active_days bigint, customer_count bigint, avg_orders_per_day double, revenue_rank int",
    key=("restaurant_id",),
)
DISCOUNT_EFFECTIVENESS = TableSchema(
    "discount_effectiveness_agg",
    "has_discount boolean, order_count bigint, gross_revenue double, discount_amount double, "
    "net_revenue double, avg_order_value double",
    key=("has_discount",),
)
GOLD_TABLES = (
    FACT_ORDER_ITEM,
    FACT_ORDER,
    DIM_CUSTOMER,
    DIM_RESTAURANT,
    DIM_DATE,
    FACT_CUSTOMER_DAILY,
    SALES_TRENDS,
    LOYALTY_IMPACT,
    LOCATION_PERFORMANCE,
    DISCOUNT_EFFECTIVENESS,
)
