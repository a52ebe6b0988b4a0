"""Raw to silver: cast and validate the CSV exports, quarantine invalid rows, and account for every input row."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.steps import StepRunner, run_step
from tillbook.operators.validation import RAW_TEXT, REASON, TableRules
from tillbook.plans.silver import ALL_RULES
from tillbook.session import run_concurrently
from tillbook.sources.csv_folders import read_csv_folder
from tillbook.sources.files import join_path
from tillbook.sources.scratch import materialize_with_metrics, scratch_scope
from tillbook.sources.tables import (
    ParquetTable,
    cluster_by_partition,
    create_literal_df,
)

log = logging.getLogger(__name__)

ROW_COUNTS_SCHEMA = "table_name string, raw_rows bigint, valid_rows bigint, quarantined_rows bigint, duplicate_rows bigint"


def cleanse_table(
    raw_df: DataFrame, rules: TableRules, silver_path: str, quarantine_path: str
) -> tuple[int, int, int, int]:
    """Overwrite one silver table and its quarantine table, parsing the input once.

    Returns the raw, valid, quarantined and duplicate row counts. Valid and quarantined rows are counted on write.
    """
    spark = raw_df.sparkSession

    def write_table(table: ParquetTable, df: DataFrame) -> int:
        df = cluster_by_partition(df, table.schema.partition_column)
        return table.overwrite(df, arranged=True, written="count(*)")["written"]

    with scratch_scope(spark):
        checked_df, metrics = materialize_with_metrics(
            rules.check(raw_df), rows="count(*)", passed=f"count_if({REASON} = '')"
        )
        # Only rejected rows have raw text. Revalidating it is cheaper than reading every row to find them.
        rejected_df = rules.check(
            checked_df.filter(f"{REASON} <> ''").select(f"{RAW_TEXT}.*")
        )
        valid_count, quarantined_count = run_concurrently(
            spark,
            partial(
                write_table,
                ParquetTable(spark, silver_path, rules.silver),
                rules.winners(checked_df),
            ),
            partial(
                write_table,
                ParquetTable(spark, quarantine_path, rules.quarantine),
                rejected_df,
            ),
        )
    log.info(
        "%s: %d raw rows, %d valid, %d quarantined",
        rules.name,
        metrics["rows"],
        valid_count,
        quarantined_count,
    )
    return (
        metrics["rows"],
        valid_count,
        quarantined_count,
        metrics["passed"] - valid_count,
    )


def raw_to_silver(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    quarantine_path: str,
    step: StepRunner = run_step,
) -> DataFrame:
    """Cleanse the three CSV folders under ``raw_path``, overwrite previous output, and return row counts per table."""

    def read_and_cleanse(rules: TableRules) -> tuple[int, int, int, int]:
        raw_df = read_csv_folder(
            spark, join_path(raw_path, rules.name), rules.raw.columns
        )
        return cleanse_table(raw_df, rules, silver_path, quarantine_path)

    steps = (
        partial(step, f"silver-{rules.name}", partial(read_and_cleanse, rules))
        for rules in ALL_RULES
    )
    counts = run_concurrently(spark, *steps)
    return create_literal_df(
        spark,
        [(rules.name, *row) for rules, row in zip(ALL_RULES, counts)],
        ROW_COUNTS_SCHEMA,
    )
