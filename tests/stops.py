"""Fault injection for testing job recovery."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillbook.sources import files

MAX_RESTARTS = 50


def run_with_failure_at_each_step(job: Callable[[], object], runs: int = 1) -> int:
    """Retry a job until it completes, injecting one failure after each step executes but before it is committed.

    Failures are injected only into the first ``runs`` runs of each journal. Returns the number of restarts.
    """
    original_publish = files.publish_text
    published = []
    failed_paths = set()

    def publish_on_second_attempt(spark: SparkSession, path: str, text: str) -> None:
        journal_dir = Path(path).parents[1]
        if (
            path not in failed_paths
            and published.count((journal_dir, "finished.done")) < runs
        ):
            failed_paths.add(path)
            raise RuntimeError("planned stop")
        original_publish(spark, path, text)
        published.append((journal_dir, Path(path).name))

    with patch.object(files, "publish_text", publish_on_second_attempt):
        for restarts in range(MAX_RESTARTS):
            try:
                job()
                return restarts
            except Exception as error:
                if "planned stop" not in str(error):
                    raise
    raise AssertionError("the job never finished")
