"""Jobs that archive the booking service's responses as CSV and maintain each call's current status."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.changes import KeySet
from tillbook.operators.rows import summarize
from tillbook.plans import calls
from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.csv_archives import small_file_session, write_subfolders
from tillbook.sources.csv_folders import READ_OPTIONS, write_csv_folder
from tillbook.sources.indexed_tables import IndexedTable
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from tillbook.sources.tables import create_empty_df

log = logging.getLogger(__name__)

CALL_LOG = TableSchema(
    "call_log",
    "timestamp string, run_id bigint, response_id bigint, position int, "
    + ", ".join(f"{name} string" for name in calls.CALL_FIELDS),
)
RUN_METRICS = TableSchema(
    "call_metrics",
    "run_id bigint, timestamp string, total_scheduled_calls bigint, completed_calls bigint, "
    "completed_calls_percentage double",
)
SKIPPED_RESPONSES = TableSchema(
    "skipped_responses",
    "timestamp string, run_id bigint, kind string, response_id bigint, problem string",
)
_RUN_PARTITION_SQL = "concat(coalesce(timestamp, 'unlisted'), '_', run_id) AS run"
_DAY_PARTITION_SQL = "coalesce(left(timestamp, 10), 'unlisted') AS day"


def _parse_once(kind: str, responses: DataFrame) -> DataFrame:
    parsed_df, metrics = materialize_with_metrics(
        responses, responses="count(*)", unusable="count(problem)"
    )
    log.info(
        "skipping %d of %d %s responses",
        metrics["unusable"],
        metrics["responses"],
        kind,
    )
    return parsed_df


def _read_csv_folders(
    spark: SparkSession, folders: list[str], export: TableSchema
) -> DataFrame:
    # Every file gets a new parser, whose default buffers are far larger than a run's export.
    reader = spark.read.options(
        recursiveFileLookup=True, inputBufferSize=16_384, maxColumns=256
    )
    return export.conform(
        reader.csv(folders, schema=export.ddl, header=True, **READ_OPTIONS)
    )


def _union_other_runs(
    export: TableSchema, rows: DataFrame, runs: DataFrame, folder: str
) -> DataFrame:
    """Union ``rows`` with other runs' stored rows from the same day partitions. No other partition is read."""
    spark = rows.sparkSession
    incoming_runs_df = runs.union(rows.select(runs.columns)).distinct()
    partitions = [
        f"day={day}"
        for (day,) in incoming_runs_df.selectExpr(_DAY_PARTITION_SQL)
        .distinct()
        .collect()
    ]
    if not (existing_paths := files.existing_paths(spark, folder, partitions)):
        return rows
    return rows.unionByName(
        _read_csv_folders(spark, existing_paths, export).join(
            incoming_runs_df, "run_id", "anti"
        )
    )


@contextmanager
def _stage_day_partitions(
    export: TableSchema, rows: DataFrame, runs: DataFrame, output: str
) -> Iterator[DataFrame]:
    """Yield the new contents of the day partitions for ``runs``, staged until the ``with`` block has written them.

    Partitions left partially overwritten by an interrupted export are first rewritten from its staged data.
    """
    spark = rows.sparkSession
    folder = files.join_path(output, export.name)
    *interrupted_journals, journal = Journal.due(
        spark, files.join_path(output, "_journals", export.name)
    )
    for interrupted_journal in interrupted_journals:
        if interrupted_journal.is_done("days"):
            staged_df = spark.read.schema(export.ddl).parquet(
                interrupted_journal.staged_folder("days")
            )
            write_csv_folder(
                staged_df.selectExpr("*", _DAY_PARTITION_SQL),
                folder,
                partition_column="day",
            )
        interrupted_journal.finish()
    yield journal.stage("days", lambda: _union_other_runs(export, rows, runs, folder))
    journal.finish()


def _overwrite_runs(
    export: TableSchema, rows: DataFrame, runs: DataFrame, output: str, daily: bool
) -> None:
    """Overwrite the given ``runs`` in one export. A partition that becomes empty is left with a header-only CSV."""
    spark = rows.sparkSession
    folder = files.join_path(output, export.name)
    partition_column, partition_sql, write = (
        ("day", _DAY_PARTITION_SQL, write_csv_folder)
        if daily
        else ("run", _RUN_PARTITION_SQL, write_subfolders)
    )
    rows = export.conform(rows)
    export_exists = files.exists(spark, folder)
    with (
        _stage_day_partitions(export, rows, runs, output)
        if daily and export_exists
        else nullcontext(rows)
    ) as output_df:
        if export_exists:
            for (partition_value,) in (
                runs.selectExpr(partition_sql)
                .subtract(output_df.selectExpr(partition_sql))
                .toLocalIterator()
            ):
                if files.exists(
                    spark,
                    partition_path := files.join_path(
                        folder, f"{partition_column}={partition_value}"
                    ),
                ):
                    write_csv_folder(create_empty_df(spark, export), partition_path)
        write(
            output_df.selectExpr("*", partition_sql),
            folder,
            partition_column=partition_column,
        )


def export_calls(
    listing_responses_df: DataFrame,
    call_responses_df: DataFrame,
    output: str,
    *,
    daily: bool = False,
) -> DataFrame:
    """Add runs to the CSV archive in ``output``, and return their metrics, one row per run.

    ``call_log``, ``call_metrics`` and ``skipped_responses`` each get a ``run=<timestamp>_<run_id>`` partition
    for every run that has such rows. Re-exporting a run overwrites only its own files.

    With many accounts, this produces many small files. A ``daily`` archive uses ``day=<date>`` partitions instead,
    each rewritten together with the rows of that day's other runs. If a rewrite is interrupted, the next export
    restores those rows. The two layouts must not be mixed in one archive.
    """
    spark = listing_responses_df.sparkSession
    metrics_path = new_scratch_path(spark, "metrics")
    with scratch_scope(spark):
        listings_df, responses_df = run_concurrently(
            spark,
            partial(_parse_once, "listing", calls.parse_listings(listing_responses_df)),
            partial(_parse_once, "call", calls.parse_call_responses(call_responses_df)),
        )
        calls_df = calls.extract_calls(responses_df, calls.listed_types(listings_df))
        runs_df = listings_df.select("run_id", "timestamp")
        exports = {
            CALL_LOG: calls_df,
            RUN_METRICS: materialize(
                calls.run_metrics(calls_df, listings_df), metrics_path
            ),
            SKIPPED_RESPONSES: calls.invalid_responses(listings_df, responses_df).join(
                runs_df, "run_id", "left"
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(_overwrite_runs, export, df, runs_df, output, daily)
                for export, df in exports.items()
            ),
        )
    return exports[RUN_METRICS]


def read_export(
    spark: SparkSession, archive_path: str, export: TableSchema
) -> DataFrame:
    """Read one export from an archive, across all runs."""
    folder = files.join_path(archive_path, export.name)
    if not files.exists(spark, folder):
        return create_empty_df(spark, export)
    return _read_csv_folders(spark, [folder], export).fillna("")


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count the records and completed calls in each run's stored metrics and call log."""
    session = small_file_session(spark)

    def summarize_export(
        export: TableSchema, kind: str, completed_calls_sql: str
    ) -> DataFrame:
        group_keys = ["run_id", f"'{kind}' AS export_kind", "timestamp"]
        export_df = read_export(session, archive_path, export)
        return summarize(
            export_df,
            group_keys,
            record_count="count(*)",
            completed_calls=completed_calls_sql,
        )

    metrics_df = summarize_export(RUN_METRICS, "metrics", "sum(completed_calls)")
    path = new_scratch_path(spark, "contents")
    summary_df = materialize(
        metrics_df.union(
            summarize_export(CALL_LOG, "calls", f"count_if({calls.IS_COMPLETED})")
        ),
        path,
    )
    return spark.read.schema(summary_df.schema).parquet(path)


def call_status_table(spark: SparkSession, folder: str) -> IndexedTable:
    """Return the current call status table under ``folder``, partitioned by the date each call was last seen."""
    return IndexedTable(spark, folder, calls.STORED_CALL_STATUS)


def merge_call_status(
    table: IndexedTable,
    journal: Journal,
    call_responses_df: DataFrame,
    listed_types_df: DataFrame,
) -> DataFrame:
    """Upsert responses into a ``call_status_table`` once per journal run, and return the change set.

    ``listed_types_df`` is the result of ``calls.listed_types``. Responses may arrive out of order or more than once.
    """

    def prepare_upsert() -> tuple[DataFrame, DataFrame]:
        calls_df = calls.extract_calls(
            calls.parse_call_responses(call_responses_df), listed_types_df
        )
        incoming_df = materialize(
            calls.latest_status(calls.to_status_records(calls_df))
        )
        existing_df = table.rows_matching(KeySet(incoming_df, "event_id"))
        return existing_df, calls.latest_status(existing_df.unionByName(incoming_df))

    with scratch_scope(table.spark):
        return table.restate(journal, prepare_upsert)
