"""Storage locations of the warehouse layers, and loading of the silver and gold tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs.modelling import create_modelling_session, read_silver, write_gold
from tillbook.operators.validation import TableRules
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import ALL_RULES
from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources.catalog import DEFAULT_DATABASE, register_tables
from tillbook.sources.files import join_path
from tillbook.sources.scratch import new_scratch_path, scratch_scope
from tillbook.sources.tables import ParquetTable, cluster_by_partition


@dataclass(frozen=True)
class Warehouse:
    """Paths of the silver, quarantine and gold layers and the job journals, plus the gold database name."""

    silver: str
    quarantine: str
    gold: str
    journals: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def under(cls, root: str, database: str = DEFAULT_DATABASE) -> Warehouse:
        """Return a warehouse whose four directories are directly under ``root``."""
        return cls(
            *(
                join_path(root, layer)
                for layer in ("silver", "quarantine", "gold", "journals")
            ),
            database,
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty temporary warehouse scoped to the Spark application."""
        return cls.under(
            new_scratch_path(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}",
        )

    def register(self, spark: SparkSession, tables: Collection[TableSchema]) -> None:
        """Register the gold tables in ``tables``, and their current date partitions, in the catalog."""
        if gold_tables := [table for table in schemas.GOLD_TABLES if table in tables]:
            register_tables(spark, self.gold, self.database, gold_tables)


def load_from_model(
    model: OrderModel, warehouse: Warehouse, tables: Collection[TableSchema]
) -> None:
    """Load only the given silver and gold tables from ``model``, cleansing each raw table once."""
    spark = create_modelling_session(model.spark)
    model = OrderModel(spark, model.folder)

    def cleanse_table(rules: TableRules) -> DataFrame:
        return cluster_by_partition(
            rules.winners(model.checked(rules)), rules.silver.partition_column
        )

    def write_silver_table(rules: TableRules) -> None:
        with scratch_scope(spark):
            ParquetTable(spark, warehouse.silver, rules.silver).overwrite(
                cleanse_table(rules), arranged=True
            )

    def get_silver_df(rules: TableRules) -> DataFrame:
        return (
            read_silver(spark, warehouse.silver, rules)
            if rules.silver in tables
            else cleanse_table(rules)
        )

    run_concurrently(
        spark,
        *(
            partial(write_silver_table, rules)
            for rules in ALL_RULES
            if rules.silver in tables
        ),
    )
    if any(table in tables for table in schemas.GOLD_TABLES):
        write_gold(spark, get_silver_df, warehouse.gold, tables)
