"""A live view of call metrics computed from the booking service's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.scheduled_calls import call_status_table, merge_call_status
from tillbook.operators.changes import SIGN, KeySet
from tillbook.operators.rows import summarize
from tillbook.plans import calls
from tillbook.schemas import CALL_RESPONSES, LISTING_RESPONSES, TableSchema
from tillbook.sources.indexed_tables import bucket_of
from tillbook.sources.journal import Journal
from tillbook.sources.raw import read_raw
from tillbook.streaming.views import StaticInput, LiveView

CALL_METRICS = TableSchema(
    "call_metrics",
    "organization string, event_type string, total_scheduled_calls bigint, completed_calls bigint, "
    "completed_calls_percentage double, bucket int",
    key=("organization", "event_type"),
    partition_column="bucket",
)
_BUCKET_EXPR = f"{bucket_of('organization')} AS bucket"


class CallMetrics(LiveView):
    """Completion metrics per organization and event type, counting each call once in its latest status."""

    follows = (CALL_RESPONSES,)

    def __init__(
        self, spark: SparkSession, folder: str, listing_responses_df: DataFrame
    ):
        super().__init__(spark, folder)
        self._listed = StaticInput(
            calls.listed_types(calls.parse_listings(listing_responses_df)), "run_id"
        )
        self._metrics = self._table(CALL_METRICS)

    @classmethod
    def over(cls, spark: SparkSession, raw_root: str, folder: str) -> CallMetrics:
        return cls(spark, folder, read_raw(spark, raw_root, LISTING_RESPONSES))

    def apply(self, batch_df: DataFrame, journal: Journal) -> None:
        """Merge the responses into the call status table and update the counts incrementally."""
        listed_types_df = self._listed.rows_matching(KeySet(batch_df, "run_id"))
        changes_df = merge_call_status(
            call_status_table(self.spark, self.folder),
            journal,
            batch_df,
            listed_types_df,
        )

        def build_restatement() -> tuple[DataFrame, DataFrame]:
            """Return the existing and updated metrics, subtracting old call statuses and adding new ones."""
            deltas_df = changes_df.selectExpr(
                *CALL_METRICS.key,
                _BUCKET_EXPR,
                f"{SIGN} AS total_scheduled_calls",
                f"IF({calls.IS_COMPLETED}, {SIGN}, 0) AS completed_calls",
            )
            existing_df = KeySet(changes_df, *CALL_METRICS.key).pick(
                self._metrics.read_parts(self._metrics.parts_of(deltas_df))
            )
            counts_df = summarize(
                existing_df.select(*deltas_df.columns).unionByName(deltas_df),
                [*CALL_METRICS.key, "bucket"],
                total_scheduled_calls="sum(total_scheduled_calls)",
                completed_calls="sum(completed_calls)",
            )
            return existing_df, calls.with_completion_rate(
                counts_df.filter("total_scheduled_calls > 0")
            )

        self._metrics.restate(journal, build_restatement)

    def read(self) -> DataFrame:
        return self._metrics.read_or_empty().drop("bucket")
