"""Helpers for comparing Spark results with each other and with the library's SQL definitions run in DuckDB."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook import definitions, schemas
from tillbook.session import run_concurrently
from tillbook.sources.catalog import table_name


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


_shared_connection = cache(connect)


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Return the result of the SQL definition ``name``. Steps are cached, so the data in ``folder`` must not change."""
    connection = _shared_connection(folder)
    for step, sql in definitions.resolve_steps(name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return connection.table(name).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with flattened structs and timezone-naive UTC timestamps."""
    table = (data if isinstance(data, pa.Table) else data.toArrow()).flatten()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _sort_table(_to_normalized_arrow(actual))
    expected = _sort_table(_to_normalized_arrow(expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-12, atol=1e-12, err_msg=name
            )
        elif not left.equals(right):
            row_index = next(i for i in range(len(left)) if left[i] != right[i])
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_gold_matches_definitions(
    spark: SparkSession, database: str, folder: str, *, delivered: bool = False
) -> None:
    """Assert that all ten registered gold tables match their SQL definitions on ``folder``, before or after deliveries."""
    actual_tables = run_concurrently(
        spark,
        *(
            spark.table(table_name(database, table)).toArrow
            for table in schemas.GOLD_TABLES
        ),
    )
    for table, actual in zip(schemas.GOLD_TABLES, actual_tables):
        name = "silver_date_dim" if table == schemas.DIM_DATE else table.name
        assert_same_rows(
            actual, run_sql_definition(folder, f"merged_{name}" if delivered else name)
        )
