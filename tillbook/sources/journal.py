"""Durable tracking of completed job steps, so that a restarted job can skip them."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources import files
from tillbook.sources.parquet import parquet_writer

T = TypeVar("T")
log = logging.getLogger(__name__)


class Journal:
    """Progress of a single job run, stored as one marker file per completed step in a directory under ``root``.

    A marker is written after its step completes, so steps must be idempotent in case they are interrupted.
    Only one process may use a given root at a time.
    """

    def __init__(self, spark: SparkSession, root: str, run_number: int):
        self.spark = spark
        self.root = root
        self.number = run_number
        self._folder = files.join_path(root, f"{run_number:08d}")
        self._staged_here: dict[str, files.ManagedFolder] = {}

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Journal | None:
        """Return the most recent run, finished or not, or ``None`` if there are no runs."""
        run_numbers = [
            int(name) for name in files.list_names(spark, root) if name.isdigit()
        ]
        return cls(spark, root, max(run_numbers)) if run_numbers else None

    @classmethod
    def due(cls, spark: SparkSession, root: str) -> list[Journal]:
        """Return the runs interrupted since the last finished one, oldest first, followed by a new run."""
        latest = cls.latest(spark, root)
        runs = [cls(spark, root, latest.number + 1 if latest else 0)]
        while (
            runs[0].number
            and not (previous_run := cls(spark, root, runs[0].number - 1)).is_finished
        ):
            if not files.exists(spark, previous_run._folder):
                break
            runs.insert(0, previous_run)
        return runs

    def _marker(self, step: str) -> str:
        return files.join_path(self._folder, f"{step}.done")

    def is_done(self, step: str) -> bool:
        """Return whether ``step`` has completed in this run."""
        return files.exists(self.spark, self._marker(step))

    def once(self, step: str, action: Callable[[], T]) -> T:
        """Run ``action`` unless ``step`` is already complete. Return its result, which must be JSON-serializable."""
        if self.is_done(step):
            log.info("run %d: %s was already complete", self.number, step)
            return json.loads(files.read_text(self.spark, self._marker(step)))
        result = action()
        files.publish_text(self.spark, self._marker(step), json.dumps(result))
        log.info("run %d: %s is complete", self.number, step)
        return result

    def stage(self, step: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Stage the output of ``build_df`` once, so that a restart reads the same rows even if the inputs change."""

        def write() -> dict:
            df = build_df()
            folder = self._staged_here[step] = files.ManagedFolder(
                self.spark, self._folder, step
            )
            parquet_writer(df).parquet(folder.path, mode="append")
            return {"folder": folder.name, "schema": df.schema.jsonValue()}

        metadata = self.once(step, write)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(files.join_path(self._folder, metadata["folder"]))

    def staged_folder(self, step: str) -> str:
        """Return the output directory of a completed ``stage`` step."""
        return files.join_path(
            self._folder,
            json.loads(files.read_text(self.spark, self._marker(step)))["folder"],
        )

    def release(self, step: str) -> None:
        """Delete staged data that is no longer needed. Data staged before a restart is not deleted."""
        if step in self._staged_here:
            self._staged_here.pop(step).remove()

    @property
    def is_finished(self) -> bool:
        """Whether the whole run is complete."""
        return self.is_done("finished")

    def finish(self, retained_steps: Collection[str] = ()) -> None:
        """Mark the run complete and delete its staged data, keeping ``retained_steps`` until the application exits."""
        self.once("finished", lambda: None)
        for step in self._staged_here.keys() & set(retained_steps):
            self._staged_here.pop(step).remove_at_exit()
        for step in list(self._staged_here):
            self.release(step)
