"""Register external tables in the Spark catalog and query them with read-only SQL."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.parquet import COMPRESSION

DEFAULT_DATABASE = "gold"
_current_database_lock = threading.Lock()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: TableSchema) -> str:
    """Return the database-qualified table name for use in SQL."""
    return f"{_quote_identifier(database)}.{table.name}"


def _register_table(
    spark: SparkSession, root: str, database: str, table: TableSchema
) -> None:
    name = table_name(database, table)
    location = files.qualify_path(spark, files.join_path(root, table.name))
    if spark.catalog.tableExists(name):
        metadata = dict(
            row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        )
        if location not in (metadata["Location"], unquote(metadata["Location"])):
            registered_location = files.qualify_path(spark, metadata["Location"])
            if registered_location != location:
                raise ValueError(
                    f"{name} is already registered at {registered_location}, not at {location}"
                )
    partition_clause = (
        f"PARTITIONED BY ({table.partition_column})" if table.partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet OPTIONS (compression '{COMPRESSION}') "
        f"{partition_clause} LOCATION {_quote_literal(location)}"
    )
    if table.partition_column:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_tables(
    spark: SparkSession, root: str, database: str, tables: Iterable[TableSchema]
) -> None:
    """Register the tables under ``root`` as external tables if needed, and sync their partition metadata.

    The database uses a separate directory because dropping a database deletes its location.
    """
    db_location = files.qualify_path(spark, files.join_path(root, "_database"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(db_location)}"
    )
    run_concurrently(
        spark,
        *(partial(_register_table, spark, root, database, table) for table in tables),
    )


def run_sql(
    spark: SparkSession,
    sql_text: str,
    database: str = DEFAULT_DATABASE,
    **parameters: Any,
) -> DataFrame:
    """Run a read-only query with ``database`` as the current database, binding ``:name`` markers to ``parameters``.

    The SQL is wrapped in parentheses, where Spark's grammar only allows queries, so DDL and DML
    statements fail to parse.
    """
    with _current_database_lock:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(_quote_identifier(database))
        try:
            return spark.sql(f"(\n{sql_text.strip().rstrip(';')}\n)", parameters)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
