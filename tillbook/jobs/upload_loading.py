"""Load uploaded CSV files exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.rows import summarize, union_all
from tillbook.operators.validation import TableRules
from tillbook.plans.silver import ALL_RULES
from tillbook.plans.uploads import filter_known_tables, parse_upload_rows
from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources.files import join_path
from tillbook.sources.journal import Journal
from tillbook.sources.tables import ParquetTable

LEDGER = TableSchema(
    "ledger",
    "file_id bigint, table_name string, outcome string, record_count bigint, passed_rows bigint, "
    "quarantined_rows bigint",
    key=("file_id",),
)
_FILE_DEDUP_KEY = ["table_name", "fingerprint"]


class UploadLoader:
    """Manages the loaded tables, their quarantine tables and the ledger of processed files under ``folder``.

    Each run checkpoints its file list first and then writes one ``load_id`` partition of every table,
    the ledger last. A restart retries the unfinished writes for the same list, so no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._ledger = self._by_load(folder, LEDGER.plus("fingerprint string"))

    def _by_load(self, root: str, schema: TableSchema) -> ParquetTable:
        return ParquetTable(
            self.spark, root, schema.plus("load_id int", partition_column="load_id")
        )

    def passed(self, rules: TableRules) -> ParquetTable:
        """Return the table of typed rows that passed validation. Rows are not deduplicated by key."""
        return self._by_load(
            join_path(self.folder, "passed"), rules.silver.plus("file_id bigint")
        )

    def quarantine(self, rules: TableRules) -> ParquetTable:
        """Return the table of rejected rows, with their file ID, rejection reasons and raw text."""
        return self._by_load(
            join_path(self.folder, "quarantine"),
            rules.quarantine.plus("file_id bigint"),
        )

    def ledger(self) -> DataFrame:
        """Return one row per processed file: either loaded, with its row counts, or skipped as a duplicate."""
        return LEDGER.conform(self._ledger.read_or_empty())

    def load(self, uploads_df: DataFrame) -> None:
        """Process uploads not yet in the ledger. On restart, ``uploads_df`` must include the interrupted run's files."""
        for journal in Journal.due(self.spark, join_path(self.folder, "journal")):
            self._load(filter_known_tables(uploads_df), journal)
            journal.finish()

    def _load(self, uploads_df: DataFrame, journal: Journal) -> None:
        processed_df = self._ledger.read_or_empty().filter(
            f"load_id < {journal.number}"
        )
        (min_landed_micros,) = (
            uploads_df.join(processed_df, "file_id", "left_anti")
            .selectExpr("unix_micros(min(landed_at))")
            .first()
        )
        if min_landed_micros is None:
            return
        # This predicate is pushed down to the scan, which can then skip the contents of files that landed earlier.
        uploads_df = uploads_df.filter(
            f"landed_at >= timestamp_micros({min_landed_micros})"
        )
        metadata_df = uploads_df.selectExpr(
            "file_id", "table_name", "landed_at", "sha2(content, 256) AS fingerprint"
        )
        pending_df = journal.stage(
            "pending", lambda: metadata_df.join(processed_df, "file_id", "left_anti")
        )
        deduplicated_df = summarize(
            pending_df,
            _FILE_DEDUP_KEY,
            file_id="min(struct(landed_at, file_id)).file_id",
        )
        already_loaded_df = processed_df.filter("outcome = 'loaded'")
        ids_to_load_df = journal.stage(
            "originals",
            lambda: deduplicated_df.join(
                already_loaded_df, _FILE_DEDUP_KEY, "left_anti"
            ).select("file_id"),
        )
        files_to_load_df = uploads_df.join(ids_to_load_df, "file_id", "left_semi")
        run_concurrently(
            self.spark,
            *(
                partial(self._load_table, files_to_load_df, rules, journal)
                for rules in ALL_RULES
            ),
        )
        journal.once(
            "ledger", lambda: self._record(pending_df, ids_to_load_df, journal.number)
        )

    def _load_table(
        self, uploads_df: DataFrame, rules: TableRules, journal: Journal
    ) -> None:
        def write_partitions() -> None:
            checked_df = journal.stage(
                f"{rules.name}-checked",
                lambda: rules.check(parse_upload_rows(uploads_df, rules.raw)),
            )
            self.passed(rules).overwrite_partition(
                journal.number, rules.valid(checked_df)
            )
            self.quarantine(rules).overwrite_partition(
                journal.number, rules.rejected(checked_df)
            )

        journal.once(f"{rules.name}-written", write_partitions)
        journal.release(f"{rules.name}-checked")

    def _record(
        self, pending_df: DataFrame, loaded_ids_df: DataFrame, load_id: int
    ) -> None:
        """Record the load's files in the ledger, with row counts read back from the written tables."""
        written_df = union_all(
            table.read()
            .filter(f"load_id = {load_id}")
            .selectExpr("file_id", f"{passed} AS passed")
            for rules in ALL_RULES
            for table, passed in (
                (self.passed(rules), True),
                (self.quarantine(rules), False),
            )
        )
        counts_df = summarize(
            written_df.unionByName(loaded_ids_df, allowMissingColumns=True),
            ["file_id"],
            outcome="'loaded'",
            record_count="count(passed)",
            passed_rows="count_if(passed)",
            quarantined_rows="count_if(NOT passed)",
        )
        entries_df = pending_df.join(counts_df, "file_id", "left").fillna(
            {
                "outcome": "skipped",
                "record_count": 0,
                "passed_rows": 0,
                "quarantined_rows": 0,
            }
        )
        self._ledger.overwrite_partition(load_id, entries_df)
