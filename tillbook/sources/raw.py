"""Raw tables stored at ``<folder>/<table>.parquet``, as either a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TableSchema
from tillbook.sources.files import join_path


def raw_path(folder: str, table: TableSchema) -> str:
    """Return the path of a raw table."""
    return join_path(folder, f"{table.name}.parquet")


def read_raw(spark: SparkSession, folder: str, table: TableSchema) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(raw_path(folder, table))
