"""Tests for the call log and its jobs. All responses and addresses are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.comparison import assert_same_rows, run_sql_definition
from tests.rows import make_call_response, frame, hour_at, make_listing_response, values
from tests.work import recorded_tasks
from tillbook.jobs.scheduled_calls import (
    CALL_LOG,
    summarize_archive,
    call_status_table,
    export_calls,
    merge_call_status,
    read_export,
)
from tillbook.plans import calls
from tillbook.schemas import CALL_RESPONSES, LISTING_RESPONSES
from tillbook.sources.csv_archives import write_subfolders
from tillbook.sources.csv_folders import write_csv_folder
from tillbook.sources.journal import Journal
from tillbook.sources.raw import read_raw

EXPECTED_ERRORS = {
    ' {\n"collection" : [ ] } ': None,
    '{"collection":[{"uri":"a"}],"pagination":{"count":1}}': None,
    None: "no body",
    "": "malformed body",
    "<html>": "malformed body",
    '{"collection":[{"uri":"a"}]': "malformed body",
    '{"collection":[{"uri":"a"}],"pagination":{"cou': "malformed body",
    '{"collection":[{"uri":"a"}]} trailing': "malformed body",
    '{"collection":[]},{"collection":[]}': "malformed body",
    '{"collection":[{"uri":"a"}]}],"x":[1': "malformed body",
    '{"collection":[{"uri":"a"}]}],"complete":true} junk': "malformed body",
    '{}],"parts":[{},{"collection":[]}': "malformed body",
    "{'collection':[]}": "malformed body",
    '[{"collection":[]}]': "malformed body",
    "{}": "no collection",
    '{"collection":null}': "no collection",
}


def read_csv_rows(csv_dir: Path) -> list[dict]:
    return [
        row
        for path in csv_dir.rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]


def test_body_must_be_single_json_object_with_collection(spark):
    responses_df = frame(
        spark,
        CALL_RESPONSES,
        [
            make_call_response(response_id, body=body)
            for response_id, body in enumerate(EXPECTED_ERRORS)
        ],
    )
    actual = values(
        calls.parse_call_responses(responses_df),
        "response_id",
        "problem",
        "collection IS NOT NULL",
    )
    assert actual == [
        (response_id, error, error is None)
        for response_id, error in enumerate(EXPECTED_ERRORS.values())
    ]


def test_defaults_missing_fields_and_preserves_duplicates(spark):
    populated_call = {
        "uri": "c1",
        "status": "active",
        "location": {"email": "guest@mail.example"},
    }
    responses = [
        make_call_response(
            1, populated_call, None, {"status": None, "location": None}, populated_call
        ),
        make_call_response(2, populated_call, requested_type="T1"),
    ]
    listed_types_df = calls.listed_types(
        calls.parse_listings(
            frame(
                spark, LISTING_RESPONSES, [make_listing_response(1, "t1", "t1", None)]
            )
        )
    )
    call_log_df = calls.extract_calls(
        calls.parse_call_responses(frame(spark, CALL_RESPONSES, responses)),
        listed_types_df,
    )
    assert values(call_log_df, "position", "event_id", "status", "invitee_email") == [
        (1, "c1", "active", "guest@mail.example"),
        (3, "", "N/A", "N/A"),
        (4, "c1", "active", "guest@mail.example"),
    ]


@pytest.mark.parametrize("daily", [False, True])
def test_export_writes_timestamped_calls_run_metrics_and_skipped_responses(
    spark, tmp_path, daily
):
    listings_df = frame(
        spark,
        LISTING_RESPONSES,
        [
            make_listing_response(1, "t1"),
            make_listing_response(2),
            make_listing_response(3, "t1", status_code=503),
        ],
    )
    call_records = [
        {"status": "completed"},
        *[{"status": "Completed", "uri": 'a,"b"\nc'}] * 31,
    ]
    responses_df = frame(
        spark,
        CALL_RESPONSES,
        [
            make_call_response(1, *call_records),
            make_call_response(2, body="<html>"),
            make_call_response(3, *call_records, run_id=3),
        ],
    )
    export_calls(listings_df, responses_df, str(tmp_path), daily=daily)
    assert values(
        export_calls(listings_df, responses_df, f"{tmp_path}/", daily=daily)
    ) == [
        (1, "2024-01-01_01-00-00", 32, 1, 3.12),
        (2, "2024-01-01_02-00-00", 0, 0, 0),
        (3, "2024-01-01_03-00-00", 0, 0, 0),
    ]
    log_rows = read_csv_rows(tmp_path / "call_log")
    assert [row["timestamp"] for row in log_rows] == ["2024-01-01_01-00-00"] * 32
    assert {row["event_id"] for row in log_rows} == {"", 'a,"b"\nc'}
    assert len(read_csv_rows(tmp_path / "call_metrics")) == 3
    assert sorted(
        row["problem"] for row in read_csv_rows(tmp_path / "skipped_responses")
    ) == ["malformed body", "status 503"]


def test_run_overwrites_only_its_own_archive_partition(spark, tmp_path):
    def export_run(run_id: int, *uris: str) -> set[Path]:
        listings_df = frame(
            spark,
            LISTING_RESPONSES,
            [make_listing_response(run_id, "t1", run_at=hour_at(5))],
        )
        responses_df = frame(
            spark,
            CALL_RESPONSES,
            [
                make_call_response(
                    run_id, *({"uri": uri} for uri in uris), run_id=run_id
                )
            ],
        )
        export_calls(listings_df, responses_df, str(tmp_path))
        return set(tmp_path.rglob("*.csv"))

    edge_case_uri = ' Zoë, "x"\r\n '
    first_run_files = export_run(1, edge_case_uri, "")
    assert first_run_files < export_run(2, "old") and first_run_files < export_run(
        2, "new"
    )
    assert values(
        read_export(spark, str(tmp_path), CALL_LOG), "run_id", "event_id"
    ) == [(1, ""), (1, edge_case_uri), (2, "new")]
    assert first_run_files < export_run(2)
    assert {row["run_id"] for row in read_csv_rows(tmp_path / "call_log")} == {"1"}
    assert {
        path.parent.relative_to(tmp_path).as_posix()
        for path in export_run(3)
        if path.parent.name.endswith("_3")
    } == {"call_metrics/run=2024-01-01_05-00-00_3"}


def test_daily_archive_preserves_same_day_runs_and_other_partitions(spark, tmp_path):
    def export_run(run_id: int, hour_offset: int, *uris: str) -> list[tuple]:
        listings_df = frame(
            spark,
            LISTING_RESPONSES,
            [make_listing_response(run_id, "t1", run_at=hour_at(hour_offset))],
        )
        responses_df = frame(
            spark,
            CALL_RESPONSES,
            [
                make_call_response(
                    run_id, *({"uri": uri} for uri in uris), run_id=run_id
                )
            ],
        )
        export_calls(listings_df, responses_df, str(tmp_path), daily=True)
        return values(read_export(spark, str(tmp_path), CALL_LOG), "run_id", "event_id")

    edge_case_uri = ' Zoë, "x"\r\n '
    first_run_rows = export_run(1, 5, edge_case_uri, "")
    assert first_run_rows == [(1, ""), (1, edge_case_uri)]
    assert export_run(2, 6, "old") == [*first_run_rows, (2, "old")]
    assert export_run(2, 6, "new") == [*first_run_rows, (2, "new")]
    first_day_files = set(tmp_path.rglob("*.csv"))
    assert export_run(3, 30, "next day") == [
        *first_run_rows,
        (2, "new"),
        (3, "next day"),
    ]
    assert export_run(3, 30) == [*first_run_rows, (2, "new")]
    assert first_day_files < set(tmp_path.rglob("*.csv"))
    assert sorted(
        row["run_id"]
        for row in read_csv_rows(tmp_path / "call_metrics" / "day=2024-01-01")
    ) == ["1", "2"]


def test_failure_during_daily_partition_overwrite_loses_no_runs(spark, tmp_path):
    def export_run(run_id: int, hour_offset: int) -> None:
        listings_df = frame(
            spark,
            LISTING_RESPONSES,
            [make_listing_response(run_id, "t1", run_at=hour_at(hour_offset))],
        )
        responses_df = frame(
            spark,
            CALL_RESPONSES,
            [make_call_response(run_id, {"uri": f"c{run_id}"}, run_id=run_id)],
        )
        export_calls(listings_df, responses_df, str(tmp_path), daily=True)

    def clear_partition_and_fail(
        df, folder: str, partition_column: str | None = None
    ) -> None:
        if partition_column:
            write_csv_folder(
                df.drop(partition_column).limit(0), f"{folder}/day=2024-01-01"
            )
        raise RuntimeError("planned stop")

    export_run(1, 5)
    with patch(
        "tillbook.jobs.scheduled_calls.write_csv_folder", clear_partition_and_fail
    ):
        with pytest.raises(RuntimeError, match="planned stop"):
            export_run(2, 6)
    assert read_csv_rows(tmp_path / "call_log") == []
    export_run(3, 30)
    assert sorted(row["event_id"] for row in read_csv_rows(tmp_path / "call_log")) == [
        "c1",
        "c2",
        "c3",
    ]
    assert sorted(
        row["run_id"] for row in read_csv_rows(tmp_path / "call_metrics")
    ) == ["1", "2", "3"]


@pytest.mark.parametrize(
    "stretches", [[(80, 120), (40, 79), (0, 39)], [(0, 70), (30, 120), (0, 70)]]
)
def test_status_upsert_is_order_independent_and_idempotent(
    spark, awkward, tmp_path, stretches
):
    table = call_status_table(spark, str(tmp_path))
    listed_types_df = calls.listed_types(
        calls.parse_listings(read_raw(spark, awkward, LISTING_RESPONSES))
    )
    for batch_id, (first_id, last_id) in enumerate(stretches):
        responses_df = read_raw(spark, awkward, CALL_RESPONSES).filter(
            f"response_id BETWEEN {first_id} AND {last_id}"
        )
        merge_call_status(
            table,
            Journal(spark, str(tmp_path / "journal"), batch_id),
            responses_df,
            listed_types_df,
        )
    assert_same_rows(
        calls.CALL_STATUS.conform(table.read()),
        run_sql_definition(awkward, "upsert_call_status"),
    )


def test_archive_writes_one_file_per_run_and_reads_multiple_files_per_task(
    spark, tmp_path
):
    session = spark.newSession()
    run_count = 40 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    listings_df = frame(
        session,
        LISTING_RESPONSES,
        [make_listing_response(run_id) for run_id in range(run_count)],
    )
    export_calls(listings_df, frame(session, CALL_RESPONSES, []), str(tmp_path))
    assert [path.name for path in (tmp_path / "call_metrics").glob("*/*")] == [
        "part-00000.csv"
    ] * run_count
    with recorded_tasks(spark) as tasks:
        actual = values(
            summarize_archive(session, str(tmp_path)), "run_id", "record_count"
        )
    assert actual == [(run_id, 1) for run_id in range(run_count)]
    assert len(tasks) < run_count / 2


def test_csv_writers_produce_identical_bytes_and_overwrite_each_others_partitions(
    spark, tmp_path
):
    output_dir, texts = tmp_path / "50% of it's calls", [
        ' Zoë, "x"\r\n ',
        "",
        None,
        " padded ",
        "#",
        "back\\slash",
        "a\rb",
    ]
    df = spark.createDataFrame(
        [(text, text, str(run_id)) for run_id, text in enumerate(texts)],
        ["first", "last", "run"],
    )

    def read_output_files() -> list[tuple[str, bytes]]:
        return sorted(
            (path.parent.name, path.read_bytes()) for path in output_dir.rglob("*.csv")
        )

    write_subfolders(df, str(output_dir), "run")
    initial_files = read_output_files()
    write_csv_folder(
        df.selectExpr("'old' AS first", "last", "run"), str(output_dir), "run"
    )
    write_subfolders(df, str(output_dir), "run")
    assert read_output_files() == initial_files and len(initial_files) == len(texts)
