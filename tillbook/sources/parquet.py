"""Parquet write settings for stored, staged and scratch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

# Opaque IDs make up most of a table's size and compress poorly with Spark's default codec.
COMPRESSION = "zstd"
# A task reads whole row groups and must be able to sort them in memory, at ten times their on-disk size.
ROW_GROUP_BYTES = 16 << 20


def parquet_writer(
    df: DataFrame, compression: str | None = COMPRESSION
) -> DataFrameWriter:
    """Return a writer with the codec and row group size set, or with session defaults if ``compression`` is None."""
    if not compression:
        return df.write
    return df.write.option("compression", compression).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
