"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives lost executors, cuts lineage, lets each reader prune columns, and has a
known size from which Spark decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.files import ManagedFolder, join_path
from tillbook.sources.parquet import COMPRESSION, parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_BYTES = 1 << 20

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_session_dir(spark: SparkSession, shared_dir: str) -> str:
    folder = ManagedFolder(spark, shared_dir, "tillbook")
    folder.remove_at_exit()
    return folder.path


def new_app_scoped_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application exits."""
    return join_path(
        _get_session_dir(spark, get_shared_dir(spark)), f"{label}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path cleaned up with the innermost ``scratch_scope``, or at application exit if there is none."""
    scope_dir = _current_scratch_scope.get()
    return (
        join_path(scope_dir, f"{label}-{uuid.uuid4().hex}")
        if scope_dir
        else new_app_scoped_path(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. DataFrames that read them must be consumed inside it."""
    with temporary_path(spark) as path:
        token = _current_scratch_scope.set(path)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


@contextmanager
def temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path that is cleaned up when the block exits."""
    folder = ManagedFolder(spark, get_shared_dir(spark), "tillbook")
    try:
        yield join_path(folder.path, "table")
    finally:
        folder.remove()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that a shuffle costs less than the extra passes needed to avoid it."""
    return estimate_size_bytes(df) <= SMALL_BYTES


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = COMPRESSION
) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    parquet_writer(df, compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame,
    path: str | None = None,
    compression: str | None = COMPRESSION,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return materialize(observed, path, compression), observation.get


def materialize_bucketed(df: DataFrame, num_buckets: int, column: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``column``, so that joins and aggregations on that column avoid a shuffle.

    Each task writes one file per bucket it has rows for. The table is only briefly registered in the catalog.
    """
    spark = df.sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    parquet_writer(df).bucketBy(num_buckets, column).saveAsTable(
        name, "parquet", path=new_scratch_path(spark, "buckets")
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
