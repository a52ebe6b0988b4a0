"""Base class and shared helpers for live views.

Late or corrected rows must be processed however late they arrive, so there is no watermark for evicting
state. State is therefore stored in plain Parquet tables partitioned by date. Each batch looks up its
IDs in a narrow index, then reads and rewrites only the affected partitions. Its steps
are journaled by batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.incremental import Offer
from tillbook.operators.changes import KeySet
from tillbook.operators.validation import TableRules
from tillbook.schemas import RAW_ORDER_ITEMS, TableSchema
from tillbook.sources.files import join_path
from tillbook.sources.indexed_tables import IndexedTable, bucket_of
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillbook.sources.tables import ParquetTable


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: TableSchema,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema.ddl)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def prepare_upsert_candidates(
    table: IndexedTable, rules: TableRules, raw_df: DataFrame
) -> Offer:
    """Prepare valid rows for a silver upsert. The lowest tie-break value per key wins, regardless of arrival order."""
    return Offer(table, materialize(rules.valid(rules.check(raw_df))), rules.tie_break)


class StaticInput:
    """A lookup table that is static while a view runs, bucketed by ``key_column`` so small batches read few buckets."""

    def __init__(self, rows: DataFrame, key_column: str):
        self._bucket = f"{bucket_of(key_column)} AS bucket"
        bucketed_df = rows.selectExpr("*", self._bucket)
        schema = TableSchema(
            "fixed",
            ", ".join(map(" ".join, bucketed_df.dtypes)),
            partition_column="bucket",
        )
        self._table = ParquetTable(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "input"), schema
        )
        self._table.overwrite(bucketed_df)

    def rows_matching(self, keys: KeySet) -> DataFrame:
        """Return the rows that match ``keys``, reading only their buckets."""
        return keys.pick(
            self._table.read_parts(
                self._table.parts_of(keys.rows.selectExpr(self._bucket))
            )
        )


class LiveView(ABC):
    """A materialized view maintained from streams of raw rows. Its tables and checkpoint are stored in ``folder``.

    ``follows`` lists the raw source tables in the order their streams must be passed.
    """

    follows: tuple[TableSchema, ...] = (RAW_ORDER_ITEMS,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def over(cls, spark: SparkSession, raw_root: str, folder: str) -> LiveView:
        """Create a view backed by ``folder``, loading any static inputs from the tables under ``raw_root``."""
        return cls(spark, folder)

    def _table(self, schema: TableSchema) -> ParquetTable:
        return ParquetTable(self.spark, self.folder, schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to ``update``."""
        (stream_df,) = streams
        return stream_df

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Replaying a batch is idempotent."""
        journal = Journal(self.spark, join_path(self.folder, "journal"), batch_id)
        if not journal.is_finished:
            with scratch_scope(self.spark):
                self.apply(batch_df, journal)
            journal.finish()

    @abstractmethod
    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Merge a micro-batch into the stored tables, skipping steps already recorded in ``journal``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's contents as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger_options`` are passed to the stream writer."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.update)
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
