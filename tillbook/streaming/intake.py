"""Live views for ingesting raw order lines and monitoring their reject rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.incremental import LINE_IDS, SilverBatch
from tillbook.operators.changes import KeySet
from tillbook.operators.rows import summarize
from tillbook.operators.validation import REASON
from tillbook.plans.silver import LINES
from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources.files import join_path
from tillbook.sources.indexed_tables import IndexedTable
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import ParquetTable
from tillbook.streaming.views import LiveView, prepare_upsert_candidates

REJECT_RATES = TableSchema(
    "reject_rates",
    "restaurant_id string, app_name string, raw_rows bigint, rejected_rows bigint, missing_user_rows bigint, "
    "reject_pct double",
    key=("restaurant_id", "app_name"),
)


class LiveSilverLines(LiveView):
    """The silver order lines and their quarantine table.

    Silver uses the batch job's layout, so the modelling job can read it. A batch rewrites only affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.silver = IndexedTable(
            spark, join_path(folder, "silver"), LINES.silver, *LINE_IDS
        )
        quarantine_schema = LINES.quarantine.plus(
            "batch_id bigint", partition_column="batch_id"
        )
        self.quarantine = ParquetTable(
            spark, join_path(folder, "quarantine"), quarantine_schema
        )

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Upsert valid rows into silver and write rejected rows to the batch's quarantine partition."""
        run_concurrently(
            self.spark,
            lambda: SilverBatch(
                journal, prepare_upsert_candidates(self.silver, LINES, batch_df)
            ),
            lambda: self.quarantine.overwrite_partition(
                journal.number, LINES.rejected(LINES.check(batch_df))
            ),
        )

    def read(self) -> DataFrame:
        return self.silver.read_or_empty()


class RejectMonitor(LiveView):
    """Reject rates per restaurant and app. There are few counters, so they are kept in Spark's state store."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rates = self._table(REJECT_RATES)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Compute running row counts and the reject rate per restaurant and app."""
        (lines_df,) = streams
        counts_df = summarize(
            LINES.check(lines_df),
            REJECT_RATES.key,
            raw_rows="count(*)",
            rejected_rows=f"count_if({REASON} <> '')",
            missing_user_rows="count_if(user_id IS NULL)",
        )
        return counts_df.selectExpr("*", "100 * rejected_rows / raw_rows AS reject_pct")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances if the batch is evaluated, so materialize it even on a replay.
        with scratch_scope(self.spark):
            super().update(materialize(batch_df), batch_id)

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Upsert the totals for the groups updated in this batch."""
        self._rates.restate(
            journal,
            lambda: (
                self._rates.rows_matching(KeySet(batch_df, *REJECT_RATES.key)),
                batch_df,
            ),
        )

    def read(self) -> DataFrame:
        return self._rates.read_or_empty()
