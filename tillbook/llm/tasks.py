"""Helpers for running NumPy and Arrow code on size-bounded batch slices inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.worker_memory import tidy_memory
from tillbook.sources.files import write_bytes_atomically
from tillbook.sources.scratch import new_app_scoped_path

Columns = Mapping[str, Any]

# Sized so that a slice and its temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12


@cache
def _distribute_library(sc: SparkContext) -> None:
    """Ship the library through shared storage so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_app_scoped_path(spark, 'library')}.zip"
    write_bytes_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _prepare_arrow_task(spark: SparkSession, ddl: str) -> pa.Schema:
    _distribute_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution must not resize."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for tasks by converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def split_batch(data: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about ``SLICE_BYTES`` of string and binary data. An oversized row gets its own slice."""
    for batch in data.to_batches() if isinstance(data, pa.Table) else [data]:
        row_sizes = np.full(batch.num_rows, SLICE_BYTES // SLICE_ROWS)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        byte_offsets = np.append(0, np.cumsum(row_sizes))
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + SLICE_BYTES, "right"
                )
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return a DataFrame of the rows it yields."""
    schema = _prepare_arrow_task(df.sparkSession, ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with tidy_memory():
            yield from (
                _to_record_batch(columns, schema)
                for batch in batches
                for columns in func(batch)
            )

    return df.mapInArrow(process_partition, ddl)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch slice and return a DataFrame of the resulting rows."""
    return map_batches(df, lambda batch: map(func, split_batch(batch)), ddl)


def map_groups(
    dfs: Sequence[DataFrame], key: str, func: Callable[..., Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame or each cogroup of two. The caller must bound the group size."""
    schema = _prepare_arrow_task(dfs[0].sparkSession, ddl)

    def process_group(*tables):
        with tidy_memory():
            return pa.Table.from_batches([_to_record_batch(func(*tables), schema)])

    grouped, *other_grouped = (df.groupBy(key) for df in dfs)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: process_group(left, right), ddl
        )
    return grouped.applyInArrow(lambda table: process_group(table), ddl)


def batch_udf_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    **inputs: Column,
) -> Column:
    """Build a struct column by applying ``func`` to slices of ``inputs``. Only those columns are serialized to Python."""
    schema = _prepare_arrow_task(spark, ddl)
    input_names = list(inputs)

    def compute(*arrays: pa.Array) -> pa.Array:
        with tidy_memory():
            slices = split_batch(pa.record_batch(list(arrays), names=input_names))
            return pa.concat_batches(
                [_to_record_batch(func(batch), schema) for batch in slices]
            ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return F.arrow_udf(compute, StructType.fromDDL(ddl)).asNondeterministic()(
        *inputs.values()
    )


def nest_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Undo ``nest_columns`` and add ``columns``, replacing any original columns with the same names."""
    added_names = {name.lower() for name in df.select(*columns).columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names), *columns
    )


def add_text_columns(
    documents: DataFrame, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, replacing any existing columns with the same names."""
    result = batch_udf_column(
        documents.sparkSession,
        lambda batch: func(batch["text"]),
        ddl,
        text=sanitize_text(),
    )
    return unnest_columns(nest_columns(documents, result.alias("result")), "result.*")
