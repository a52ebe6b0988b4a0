"""The order data model, built from a folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.validation import TableRules
from tillbook.plans import facts, silver
from tillbook.plans.history import History, customer_history, customer_visits
from tillbook.schemas import TableSchema
from tillbook.sources.raw import read_raw


class OrderModel:
    """Silver and fact DataFrames over the raw tables in ``folder``, with monetary amounts as exact decimals.

    Each table is loaded lazily on first access.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, table: TableSchema) -> DataFrame:
        """Read a raw table as it was exported."""
        return read_raw(self.spark, self.folder, table)

    def checked(self, rules: TableRules) -> DataFrame:
        """Validate a raw table and return all rows with typed columns and reject reasons."""
        return rules.check(self.raw(rules.raw))

    def clean(self, rules: TableRules) -> DataFrame:
        """Cleanse a raw table and return its valid rows in the silver schema."""
        return rules.clean(self.raw(rules.raw))

    @cached_property
    def lines(self) -> DataFrame:
        """The silver order lines."""
        return self.clean(silver.LINES)

    @cached_property
    def options(self) -> DataFrame:
        """The silver add-ons, modifiers and discounts."""
        return self.clean(silver.OPTIONS)

    @cached_property
    def calendar(self) -> DataFrame:
        """The silver calendar."""
        return self.clean(silver.CALENDAR)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The line facts."""
        return facts.line_facts(self.lines, self.options)

    @cached_property
    def orders(self) -> DataFrame:
        """The order facts."""
        return facts.order_facts(self.priced_lines)

    @cached_property
    def order_headers(self) -> DataFrame:
        """The orders without amounts, which avoids reading the options table."""
        return facts.order_headers(self.lines)

    @cached_property
    def history(self) -> History:
        """Daily order counts and spend per customer, materialized on first access."""
        return customer_history(self.orders)

    @cached_property
    def visits(self) -> History:
        """Like ``history`` but without spend, which avoids reading the options table."""
        return customer_visits(self.order_headers)
