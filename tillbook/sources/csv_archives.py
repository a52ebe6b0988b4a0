"""I/O for CSV datasets with headers and a very large number of small partitions.

Spark's writer commits partition directories sequentially, and on a mounted file system it may
spawn a process per file to set permissions. On such file systems, each task commits its own files instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import session_with
from tillbook.sources import files
from tillbook.sources.csv_folders import WRITE_OPTIONS, write_csv_folder
from tillbook.sources.scratch import materialize_with_metrics, temporary_path

FILE_NAME = "part-00000.csv"
TASKS_PER_CORE = 4


def _publish(
    prefix: str, header: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write records presorted by partition value. Skip and yield partitions that contain other data files."""
    records = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    for partition_value, group in groupby(records, itemgetter(0)):
        folder = Path(prefix + partition_value)
        folder.mkdir(parents=True, exist_ok=True)
        if any(
            path.name != FILE_NAME and path.name[0] not in "._"
            for path in folder.iterdir()
        ):
            yield pa.record_batch({"name": [partition_value]})
            continue
        temp_path = folder / f".{uuid.uuid4().hex}.draft"
        with temp_path.open("w", encoding="utf-8", newline="") as stream:
            stream.write(f"{header}\n")
            stream.writelines(f"{record}\n" for _, record in group)
        temp_path.replace(folder / FILE_NAME)


def write_subfolders(df: DataFrame, folder: str, partition_column: str) -> None:
    """Overwrite the partitions in ``df``. ``partition_column`` must hold strings that are safe as directory names."""
    spark = df.sparkSession
    scheme, _, path = files.qualify_path(spark, folder).partition(":")
    if scheme != "file":
        write_csv_folder(df, folder, partition_column)
        return
    columns = [name for name in df.columns if name != partition_column]
    records = df.select(
        partition_column, F.to_csv(F.struct(*columns), WRITE_OPTIONS).alias("record")
    )
    repartitioned = records.repartition(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism, partition_column
    )
    publish = partial(
        _publish, files.join_path(path, f"{partition_column}="), ",".join(columns)
    )
    skipped = (
        repartitioned.sortWithinPartitions(partition_column)
        .mapInArrow(publish, "name string")
        .toDF(partition_column)
    )
    with temporary_path(spark) as temp_path:
        skipped_partitions, metrics = materialize_with_metrics(
            skipped, temp_path, folders="count(*)"
        )
        if metrics["folders"]:
            write_csv_folder(
                df.join(skipped_partitions, partition_column, "left_semi"),
                folder,
                partition_column,
            )


def small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned to list and read thousands of small files per task."""
    listing_parallelism = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    return session_with(spark, settings)
