"""Parsing and auditing of uploaded CSV files, stored one file per row in the ``content`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.plans.silver import ALL_RULES
from tillbook.schemas import TableSchema


def filter_known_tables(uploads: DataFrame) -> DataFrame:
    """Keep only the files uploaded for tables that have cleansing rules."""
    return uploads.filter(F.col("table_name").isin([rules.name for rules in ALL_RULES]))


def _with_header(uploads: DataFrame) -> DataFrame:
    """Split each file into its ``header`` (null for an empty file) and data ``records``."""
    split_files = uploads.withColumn("all_records", csv_text.records(F.col("content")))
    return split_files.select(
        "file_id",
        "table_name",
        csv_text.parse_header(F.get("all_records", 0)).alias("header"),
        F.expr("slice(all_records, 2, size(all_records)) AS records"),
    )


def parse_upload_rows(uploads: DataFrame, table: TableSchema) -> DataFrame:
    """Parse a table's files into its schema's columns as strings, mapping fields by each file's header."""
    return (
        _with_header(uploads.filter(F.col("table_name") == table.name))
        .selectExpr(
            "file_id",
            "records",
            f"{csv_text.column_positions('header', table.columns)} AS positions",
        )
        .selectExpr("file_id", "positions", "explode_outer(records) AS record")
        .filter("record IS NOT NULL")
        .withColumn("fields", csv_text.parse_fields(F.col("record")))
        .selectExpr(
            "file_id", *csv_text.project_columns("fields", "positions", table.columns)
        )
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each file's header against its schema and count records whose field count differs from the header's."""
    schema_branches = " ".join(
        f"WHEN '{rules.name}' THEN array{tuple(rules.raw.columns)}"
        for rules in ALL_RULES
    )
    ragged_records = F.filter(
        "records",
        lambda record: F.size(csv_text.parse_fields(record)) != F.size("header"),
    )
    status_expr = """CASE
        WHEN header IS NULL THEN 'empty'
        WHEN missing_columns > 0 THEN 'missing'
        WHEN size(header) > size(declared) THEN 'extra'
        WHEN header <> declared THEN 'reordered'
        ELSE 'exact' END"""
    return (
        _with_header(filter_known_tables(uploads))
        .withColumns(
            {
                "declared": F.expr(f"CASE table_name {schema_branches} END"),
                "ragged": F.size(ragged_records),
            }
        )
        .selectExpr(
            "*",
            "size(array_except(declared, coalesce(header, array()))) AS missing_columns",
        )
        .selectExpr(
            "file_id",
            "table_name",
            f"{status_expr} AS header_status",
            "missing_columns",
            "CAST(size(records) AS bigint) AS record_count",
            "CAST(ragged AS bigint) AS ragged_records",
        )
    )
