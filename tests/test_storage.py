"""Tests for Parquet tables, journals, scratch storage and the catalog."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import ParseException

from tests.rows import list_data_files, day_at, values
from tests.stops import run_with_failure_at_each_step
from tests.work import recorded_tasks
from tillbook.operators.changes import KeySet, difference
from tillbook.schemas import TableSchema
from tillbook.session import run_concurrently
from tillbook.sources.catalog import register_tables, run_sql
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
    temporary_path,
)
from tillbook.sources.tables import ParquetTable, create_empty_df, create_literal_df

VISITS = TableSchema(
    "visits", "id string, amount int, day date", key=("id",), partition_column="day"
)
BEFORE = [("edited", 1, day_at(1)), ("moved", 2, day_at(2)), ("still", 3, day_at(0))]
AFTER = [
    ("edited", 9, day_at(1)),
    ("moved", 2, day_at(3)),
    ("new", 4, day_at(3)),
    ("still", 3, day_at(0)),
]


def visits(spark, rows):
    return create_literal_df(spark, rows, VISITS.ddl)


def make_change_set_fn(table: ParquetTable, rows):
    return lambda: difference(table.read(), visits(table.spark, rows))


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    parquet_table = ParquetTable(spark, str(tmp_path / "it's gold"), VISITS)
    parquet_table.overwrite(visits(spark, BEFORE))
    return parquet_table


@pytest.fixture
def database(spark, table):
    register_tables(spark, str(Path(table.path).parent), "shop", [VISITS])
    yield "shop"
    spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_overwrite_with_empty_df_leaves_readable_empty_table(spark, table):
    table.overwrite(create_empty_df(spark, VISITS))
    assert values(table.read()) == []


def test_merge_recovers_from_failures_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    files_before = list_data_files(table.path)
    assert run_with_failure_at_each_step(
        lambda: table.merge(
            Journal(spark, str(tmp_path), 0), make_change_set_fn(table, AFTER)
        )
    )
    assert values(table.read()) == AFTER
    assert {
        Path(name).parent.name for name in files_before & list_data_files(table.path)
    } == {f"day={day_at(0)}"}


def test_merge_recovers_partially_written_partitions(
    spark, table, tmp_path, monkeypatch
):
    def clear_partition_and_fail(df, partitions):
        table.overwrite_partition(day_at(0), create_empty_df(spark, VISITS))
        raise RuntimeError("planned stop")

    expected = [*BEFORE, ("too", 5, day_at(0))]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned stop"
    ):
        patch.setattr(table, "overwrite_parts", clear_partition_and_fail)
        table.merge(
            Journal(spark, str(tmp_path), 0), make_change_set_fn(table, expected)
        )
    table.merge(
        Journal(spark, str(tmp_path), 0),
        Mock(side_effect=AssertionError("changes were staged before")),
    )
    assert values(table.read()) == expected


def test_unpartitioned_merge_recovers_from_failures_and_moves_staged_files(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), replace(VISITS, partition_column=None))
    table.overwrite(visits(spark, BEFORE))
    journal = Journal(spark, str(tmp_path / "journal"), 0)
    assert (
        run_with_failure_at_each_step(
            partial(table.merge, journal, make_change_set_fn(table, AFTER))
        )
        >= 3
    )
    assert values(spark.read.parquet(table.path)) == AFTER
    assert not list_data_files(journal.staged_folder("visits-contents"))


def test_journal_resumes_unfinished_runs_and_deletes_staged_data(spark, tmp_path):
    (first_run,) = Journal.due(spark, str(tmp_path))
    assert first_run.once("count", lambda: [1, 2]) == [1, 2]
    assert first_run.stage("passing", lambda: spark.range(3)).count() == 3
    resumed_run, next_run = Journal.due(spark, str(tmp_path))
    assert resumed_run.once("count", lambda: "again") == [1, 2]
    assert next_run.once("count", lambda: "again") == "again"
    assert [journal.number for journal in Journal.due(spark, str(tmp_path))] == [
        0,
        1,
        2,
    ]
    first_run.finish()
    assert [journal.number for journal in Journal.due(spark, str(tmp_path))] == [1, 2]
    assert not list_data_files(tmp_path)


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert checkpoint_dir in materialize(spark.range(3)).inputFiles()[0]
    with temporary_path(spark) as path:
        assert path.startswith(checkpoint_dir)
        assert materialize(spark.range(3), path).count() == 3
    assert not Path(path).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark, "table")


def test_run_concurrently_preserves_session_config(spark):
    assert run_concurrently(spark, lambda: spark.conf.getAll) == [spark.conf.getAll]


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_reregistering_syncs_added_and_removed_partitions(spark, table, database):
    assert values(run_sql(spark, "SELECT * FROM visits;", database)) == BEFORE
    table.overwrite(visits(spark, AFTER))
    register_tables(spark, f"{Path(table.path).parent}/", database, [VISITS])
    assert (
        values(run_sql(spark, "SELECT * FROM visits -- all of them", database)) == AFTER
    )
    assert values(
        run_sql(spark, "SELECT id FROM visits WHERE day = :on", database, on=day_at(1))
    ) == [("edited",)]


def test_dropping_database_preserves_data_files(spark, table, database):
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert values(table.read()) == BEFORE


def test_registering_existing_table_at_different_location_raises(
    spark, database, tmp_path
):
    with pytest.raises(ValueError, match="already registered"):
        register_tables(spark, str(tmp_path / "elsewhere"), database, [VISITS])


@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE visits",
        "CREATE TABLE copy AS SELECT * FROM visits",
        "WITH old AS (SELECT * FROM visits) INSERT INTO visits SELECT * FROM old",
        "SELECT 1); DROP TABLE visits; (SELECT 1",
    ],
)
def test_run_sql_rejects_write_statements(spark, database, text):
    with pytest.raises(ParseException):
        run_sql(spark, text, database)
    assert spark.catalog.currentDatabase() == "default"


def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.tables.REWRITE_TASK_BYTES", 2000)
    monkeypatch.setattr("tillbook.operators.changes.MAX_BROADCAST_BYTES", 1000)
    unchanged_rows = [
        (f"old{index}", index, day_at(index % 2)) for index in range(5000)
    ]
    new_rows = [(f"new{index}", index, day_at(index % 2)) for index in range(100)]
    table.overwrite(visits(spark, unchanged_rows + BEFORE))
    changes = difference(visits(spark, BEFORE), visits(spark, new_rows + AFTER))
    with recorded_tasks(spark) as tasks:
        assert run_with_failure_at_each_step(
            lambda: table.merge(Journal(spark, str(tmp_path), 0), lambda: changes)
        )
    assert values(table.read()) == sorted(unchanged_rows + new_rows + AFTER)
    assert sum(task.shuffled_rows for task in tasks) < len(unchanged_rows) / 2


def test_retried_write_of_new_partitions_does_not_duplicate_rows(
    spark, table, tmp_path
):
    expected = [*BEFORE, ("too", 5, day_at(9))]
    assert run_with_failure_at_each_step(
        lambda: table.merge(
            Journal(spark, str(tmp_path), 0), make_change_set_fn(table, expected)
        )
    )
    assert values(table.read()) == expected
