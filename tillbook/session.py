"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. Jobs, especially streaming micro-batches, run the same
# stages repeatedly, so the codegen cache is enlarged and identical stages share generated code.
# Partition discovery is capped at a few tasks instead of one task per date partition.
# The Spark UI is disabled because jobs run unattended; use the event log to inspect stages.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a session builder with the project defaults. Resource sizing is left to the cluster configuration."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` overridden by ``settings``. ``spark`` is not modified."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static and application-level configs cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Derive a session that deletes shuffle files after each action instead of waiting for garbage collection."""
    return session_with(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
