"""Track the backlog of quarantined order lines.

A case opens when a line is rejected before any valid version of it has arrived, and closes when a later
delivery contains one. It never reopens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import utc_date
from tillbook.operators.changes import KeySet, added_rows, removed_rows
from tillbook.operators.rows import summarize
from tillbook.operators.validation import REASON
from tillbook.plans.silver import LINES
from tillbook.schemas import TableSchema
from tillbook.sources.files import join_path
from tillbook.sources.indexed_tables import IndexedTable
from tillbook.sources.journal import Journal
from tillbook.sources.tables import ParquetTable

CASES = TableSchema(
    "cases",
    "lineitem_id string, opened_on date, mended_on date, rejected_rows bigint, reject_reason string",
    key=("lineitem_id",),
)
# State of every line seen: the first batch with a valid row, and the batches in which it was rejected.
# Corrections affect recent orders, so both tables are partitioned by order month.
LINE_STATES = TableSchema(
    "standings",
    "lineitem_id string, accepted_on date, rejections array<struct<batch:date,rows:bigint,reason:string>>, month date",
    key=("lineitem_id",),
    partition_column="month",
)
# Sentinel date for the full export, which precedes every delivery, and for the month of an unparseable timestamp.
_MIN_DATE_SQL = "DATE '0001-01-01'"


def _standings(raw_df: DataFrame) -> DataFrame:
    """Return one validation state row per line and batch."""
    is_rejected_sql = f"{REASON} <> ''"
    batches_df = summarize(
        LINES.check(raw_df).filter("lineitem_id IS NOT NULL"),
        [
            "lineitem_id",
            f"{'landed_on' if 'landed_on' in raw_df.columns else _MIN_DATE_SQL} AS batch",
        ],
        accepted=f"bool_or(NOT {is_rejected_sql})",
        rows=f"count_if({is_rejected_sql})",
        reason=f"min({REASON}) FILTER (WHERE {is_rejected_sql})",
        month=f"coalesce(max(trunc({utc_date('creation_time_utc')}, 'month')), {_MIN_DATE_SQL})",
    )
    return batches_df.selectExpr(
        "lineitem_id",
        "IF(accepted, batch, NULL) AS accepted_on",
        "IF(rows > 0, array(struct(batch, rows, reason)), array()) AS rejections",
        "month",
    )


def _merge_line_states(states_df: DataFrame) -> DataFrame:
    """Merge states into one row per line. The merge is commutative, associative and idempotent."""
    return summarize(
        states_df,
        ["lineitem_id"],
        accepted_on="min(accepted_on)",
        rejections="sort_array(array_distinct(flatten(collect_list(rejections))))",
        month="max(month)",
    )


def _cases(states_df: DataFrame) -> DataFrame:
    prior_rejections_sql = "filter(rejections, it -> accepted_on IS NULL OR it.batch < accepted_on) AS held"
    return (
        states_df.selectExpr("*", prior_rejections_sql)
        .filter("size(held) > 0")
        .selectExpr(
            "lineitem_id",
            f"nullif(array_min(held).batch, {_MIN_DATE_SQL}) AS opened_on",
            "accepted_on AS mended_on",
            "aggregate(held, 0L, (total, it) -> total + it.rows) AS rejected_rows",
            "array_max(held).reason AS reject_reason",
            "month",
        )
    )


class QuarantineBacklog:
    """Stores quarantine cases under ``folder``, along with the per-line state needed to update them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._standings = IndexedTable(spark, folder, LINE_STATES)
        self._cases = ParquetTable(
            spark, folder, CASES.plus("month date", partition_column="month")
        )

    def record(self, raw_df: DataFrame) -> None:
        """Ingest the full export of order lines, or complete deliveries with their ``landed_on`` date.

        Batches may arrive individually, together, more than once or out of order. An interrupted call is completed first.
        """
        for journal in Journal.due(self.spark, join_path(self.folder, "journal")):
            self._record(raw_df, journal)
            journal.finish()

    def _record(self, raw_df: DataFrame, journal: Journal) -> None:
        def prepare_upsert() -> tuple[DataFrame, DataFrame]:
            incoming_df = journal.stage("incoming", lambda: _standings(raw_df))
            existing_df = self._standings.rows_matching(
                KeySet(incoming_df, "lineitem_id")
            )
            return existing_df, _merge_line_states(existing_df.unionByName(incoming_df))

        changes_df = self._standings.restate(journal, prepare_upsert)
        self._cases.restate(
            journal,
            lambda: (_cases(removed_rows(changes_df)), _cases(added_rows(changes_df))),
        )

    def cases(self) -> DataFrame:
        """Return all cases. ``opened_on`` is null for the full export, and ``mended_on`` is null for open cases."""
        return CASES.conform(self._cases.read_or_empty())
