"""Read, write and merge plain Parquet tables with a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.changes import (
    ADDED,
    CHANGE,
    KeySet,
    added_rows,
    difference,
    apply_removals,
)
from tillbook.operators.rows import summarize
from tillbook.schemas import TableSchema
from tillbook.session import session_with
from tillbook.sources import files
from tillbook.sources.journal import Journal
from tillbook.sources.parquet import parquet_writer
from tillbook.sources.scratch import (
    estimate_size_bytes,
    is_small,
    materialize,
    new_scratch_path,
)

# The value of a partition column. Its string form must be valid in a directory name.
PartitionValue = date | int | str

SINGLE_TASK_MAX_BYTES = 128 << 20
# Maximum compressed input that a task can sort by partition in memory.
REWRITE_TASK_BYTES = 16 << 20
SMALL_FILES_PER_PARTITION = 8
# A partition's rows in a file chunk get a dedicated file if they reach the minimum count or fraction of the partition.
ROWS_PER_CHUNK = 500_000
DEDICATED_FILE_MIN_ROWS = 20_000
DEDICATED_FILE_MIN_FRACTION = 0.25


def create_empty_df(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in schema.types.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job report. Reading it launches no tasks."""
    schema = TableSchema("literal", ddl)
    return schema.conform(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=schema.columns)
        )
    )


def rebalance_by_partition(rows: DataFrame, partition_column: str) -> DataFrame:
    """Shuffle rows by the partition column so that each partition is written to few files.

    Rebalancing splits a partition that is too large for one task. It would also coalesce all partitions of a
    small table into one task, so a table estimated to fit in one task is repartitioned across the cores instead.
    """
    if estimate_size_bytes(rows) <= SINGLE_TASK_MAX_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return rows.hint("rebalance", partition_column)


def create_sort_session(spark: SparkSession) -> SparkSession:
    """Derive a session from ``spark`` with input splits small enough to sort in memory."""
    size_configs = {
        "maxPartitionBytes": REWRITE_TASK_BYTES,
        "openCostInBytes": REWRITE_TASK_BYTES // 64,
    }
    return session_with(
        spark,
        {f"spark.sql.files.{name}": str(size) for name, size in size_configs.items()},
    )


def rebalance_scattered_rows(scan_df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance a direct file scan by partition. In large inputs, already clustered rows skip the shuffle."""
    if is_small(scan_df):
        return rebalance_by_partition(scan_df, partition_column)
    chunk_id_expr = f"xxhash64(_metadata.file_name, _metadata.row_index DIV {ROWS_PER_CHUNK}, {partition_column}) AS _piece"
    chunked_df = scan_df.selectExpr("*", chunk_id_expr)
    counts_df = summarize(chunked_df, [partition_column, "_piece"], _rows="count(*)")
    fractions_df = counts_df.selectExpr(
        "*", f"_rows / sum(_rows) OVER (PARTITION BY {partition_column}) AS _share"
    )
    large_chunks = KeySet(
        materialize(
            fractions_df.filter(
                f"_rows >= {DEDICATED_FILE_MIN_ROWS} OR _share >= {DEDICATED_FILE_MIN_FRACTION}"
            )
        ),
        "_piece",
    )
    return (
        large_chunks.pick(chunked_df)
        .drop("_piece")
        .unionByName(
            rebalance_by_partition(
                large_chunks.drop(chunked_df).drop("_piece"), partition_column
            )
        )
    )


def cluster_by_partition(rows: DataFrame, partition_column: str | None) -> DataFrame:
    """Cluster rows that may be nearly sorted, such as exports. In large inputs, only scattered rows are shuffled."""
    if partition_column is None:
        return rows
    if is_small(rows):
        return rebalance_by_partition(rows, partition_column)
    path = new_scratch_path(rows.sparkSession, "unarranged")
    materialized_df = materialize(rows, path)
    return rebalance_scattered_rows(
        create_sort_session(rows.sparkSession)
        .read.schema(materialized_df.schema)
        .parquet(path),
        partition_column,
    )


def get_changes_step(schema: TableSchema) -> str:
    """Return the name of the journal step that stages a table's change set."""
    return f"{schema.name}-changes"


class ParquetTable:
    """A Parquet table defined by ``schema`` and stored in its own directory under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: TableSchema):
        self.spark = spark
        self.schema = schema
        self.path = files.join_path(root, schema.name)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return (
            self.spark.read.schema(self.schema.ddl)
            .parquet(self.path)
            .selectExpr(*self.schema.columns)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if files.exists(self.spark, self.path)
            else create_empty_df(self.spark, self.schema)
        )

    def _folder_name(self, partition: PartitionValue) -> str:
        return f"{self.schema.partition_column}={partition}"

    def folder_of(self, partition: PartitionValue) -> str:
        """Return the path of a partition's directory."""
        return files.join_path(self.path, self._folder_name(partition))

    def listed_parts(self) -> list[str]:
        """List the partition values that have a directory, as sorted strings. Some partitions may be empty."""
        prefix = self._folder_name("")
        names = files.list_names(self.spark, self.path)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def last_day(self) -> date | None:
        """Return the date of the latest non-empty partition without reading earlier ones."""
        non_empty_dates = (
            day
            for day in reversed(self.listed_parts())
            if not self.read_parts([day]).isEmpty()
        )
        return next(map(date.fromisoformat, non_empty_dates), None)

    def parts_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the sorted, distinct partition values in ``rows``."""
        return sorted(
            partition
            for (partition,) in rows.select(self.schema.partition_column)
            .distinct()
            .collect()
        )

    def _stored_folders(self, parts: Iterable[PartitionValue]) -> list[str]:
        return files.existing_paths(
            self.spark, self.path, map(self._folder_name, parts)
        )

    def read_parts(self, parts: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing or opening any other partition directory."""
        if not (partition_paths := self._stored_folders(parts)):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema.ddl).option("basePath", self.path)
        return reader.parquet(*partition_paths).selectExpr(*self.schema.columns)

    def rows_matching(self, keys: KeySet) -> DataFrame:
        """Scan the table for rows that match ``keys``."""
        return keys.pick(self.read_or_empty())

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str,
        arranged: bool = False,
        **metrics: str,
    ) -> dict[str, Any]:
        partition_column = self.schema.partition_column
        observation = Observation()
        rows = rows.select(*self.schema.columns)
        if partition_column and not arranged:
            rows = rebalance_by_partition(rows, partition_column)
        if metrics:
            rows = rows.observe(
                observation,
                *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()),
            )
        writer = parquet_writer(self.schema.conform(rows)).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode=mode, partitionBy=partition_column)
        return observation.get if metrics else {}

    def overwrite(
        self, rows: DataFrame, *, arranged: bool = False, **metrics: str
    ) -> dict[str, Any]:
        """Overwrite the table, even if ``rows`` is empty, and return named SQL aggregates observed during the write.

        Set ``arranged`` to skip the shuffle when each task already holds rows from only a few partitions.
        """
        return self._write(rows, "overwrite", "static", arranged, **metrics)

    def append(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Append rows as new files. Not idempotent: repeating the call writes duplicates."""
        self._write(rows, "append", "static", arranged)

    def overwrite_partition(self, partition: PartitionValue, rows: DataFrame) -> None:
        """Overwrite one partition, even if ``rows`` is empty."""
        output_df = rows.select(
            *(
                name
                for name in self.schema.columns
                if name != self.schema.partition_column
            )
        )
        parquet_writer(output_df).parquet(self.folder_of(partition), mode="overwrite")

    def overwrite_parts(
        self,
        rows: DataFrame,
        parts: Collection[PartitionValue] = (),
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate any remaining ``parts``, leaving all others unchanged."""
        self._write(rows, "overwrite", "dynamic", arranged)
        for partition in set(parts).difference(self.parts_of(rows)) if parts else ():
            self.overwrite_partition(
                partition, create_empty_df(self.spark, self.schema)
            )

    def merge(
        self, journal: Journal, build_changes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Apply the change set from ``build_changes`` once per journal run, rewriting only the affected partitions.

        The changes and those partitions' retained rows are staged first, so an interrupted overwrite
        loses no data: the restart overwrites from the staged rows. Returns the change set.
        """
        table_name = self.schema.name
        changes_df = journal.stage(get_changes_step(self.schema), build_changes)
        journal.once(
            f"{table_name}-published", lambda: self._publish(journal, changes_df)
        )
        journal.release(f"{table_name}-contents")
        journal.release(f"{table_name}-kept")
        return changes_df

    def restate(
        self,
        journal: Journal,
        build_restatement: Callable[[], tuple[DataFrame, DataFrame]],
    ) -> DataFrame:
        """Merge the diff between the existing rows and replacement rows returned by ``build_restatement``."""

        def build_changes() -> DataFrame:
            existing_df, replacement_df = build_restatement()
            return difference(existing_df, self.schema.conform(replacement_df))

        return self.merge(journal, build_changes)

    def _publish(self, journal: Journal, changes_df: DataFrame) -> None:
        if self.schema.partition_column is None:
            if not changes_df.isEmpty():
                self._publish_whole(journal, changes_df)
        elif parts := self.parts_of(changes_df):
            self._publish_parts(journal, changes_df, parts)

    def _publish_whole(self, journal: Journal, changes_df: DataFrame) -> None:
        """Stage the table's full contents and move the files into place, so rows are written only once."""
        step = f"{self.schema.name}-contents"
        added_df = added_rows(changes_df)
        journal.stage(
            step,
            lambda: apply_removals(
                self.read_or_empty(), changes_df, self.schema.key
            ).unionByName(added_df),
        )
        journal.once(
            f"{step}-cleared",
            lambda: self.overwrite(create_empty_df(self.spark, self.schema)),
        )
        files.move_files(self.spark, journal.staged_folder(step), self.path)

    def _arranged_additions(self, journal: Journal, changes_df: DataFrame) -> DataFrame:
        partition_column = self.schema.partition_column
        if is_small(changes_df):
            return rebalance_by_partition(added_rows(changes_df), partition_column)
        staging_path = journal.staged_folder(get_changes_step(self.schema))
        staged_df = (
            create_sort_session(self.spark)
            .read.schema(changes_df.schema)
            .parquet(staging_path)
        )
        return rebalance_scattered_rows(
            staged_df.filter(f"{CHANGE} = '{ADDED}'"), partition_column
        ).drop(CHANGE)

    def _publish_parts(
        self, journal: Journal, changes_df: DataFrame, parts: Collection[PartitionValue]
    ) -> None:
        """Rewrite ``parts``. Retained rows are already clustered, so they are shuffled only to compact small files."""
        retained_step = f"{self.schema.name}-kept"
        insert_only_step = f"{self.schema.name}-all-new"
        if journal.is_done(insert_only_step) or not (
            journal.is_done(retained_step) or self._stored_folders(parts)
        ):
            # A restart must not mistake this write's output for existing rows to retain.
            journal.once(insert_only_step, lambda: None)
            self.overwrite_parts(
                self._arranged_additions(journal, changes_df), arranged=True
            )
            return
        existing_df = self.read_parts(parts)
        retained_df = journal.stage(
            retained_step,
            lambda: apply_removals(existing_df, changes_df, self.schema.key),
        )
        full_task_count = estimate_size_bytes(retained_df) // REWRITE_TASK_BYTES
        if full_task_count and len(
            existing_df.inputFiles()
        ) <= full_task_count + SMALL_FILES_PER_PARTITION * len(parts):
            unshuffled_df = (
                create_sort_session(self.spark)
                .read.schema(retained_df.schema)
                .parquet(journal.staged_folder(retained_step))
            )
            self.overwrite_parts(
                unshuffled_df.unionByName(
                    self._arranged_additions(journal, changes_df)
                ),
                parts,
                arranged=True,
            )
        elif is_small(changes_df):
            self.overwrite_parts(retained_df.unionByName(added_rows(changes_df)), parts)
        else:
            compacted_df = rebalance_by_partition(
                retained_df, self.schema.partition_column
            )
            self.overwrite_parts(
                self._arranged_additions(journal, changes_df).unionByName(compacted_df),
                parts,
                arranged=True,
            )
