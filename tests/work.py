"""Collect Spark task metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TaskMetrics:
    scanned_rows: int
    shuffled_rows: int
    written_rows: int
    shuffled_bytes: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with the block's task metrics from Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_tasks = status_store.taskList(stage_id, 0, 10_000)
        for metrics in (
            stage_tasks.apply(index).taskMetrics().get()
            for index in range(stage_tasks.size())
        ):
            read_metrics = (
                metrics.inputMetrics().recordsRead(),
                metrics.shuffleReadMetrics().recordsRead(),
            )
            write_metrics = (
                metrics.outputMetrics().recordsWritten(),
                metrics.shuffleWriteMetrics().bytesWritten(),
            )
            tasks.append(TaskMetrics(*read_metrics, *write_metrics))
