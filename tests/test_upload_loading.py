"""Tests for exactly-once loading of uploaded files."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.rows import frame, read_rows, values
from tests.stops import run_with_failure_at_each_step
from tests.test_csv import parse_records_as_dicts
from tillbook.jobs.queries import csv_resumable_load
from tillbook.jobs.upload_loading import UploadLoader
from tillbook.operators.validation import REASON
from tillbook.plans.silver import ALL_RULES
from tillbook.schemas import UPLOADED_FILES
from tillbook.sources.raw import read_raw


def expected_ledger(spark, input_dir: str) -> list[tuple]:
    """Build the expected ledger by parsing the files sequentially with Python's CSV reader."""
    ledger = []
    files = sorted(
        read_rows(input_dir, UPLOADED_FILES),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    for rules in ALL_RULES:
        first_id_by_content = {}
        for file in (file for file in files if file["table_name"] == rules.name):
            if (
                first_id_by_content.setdefault(file["content"], file["file_id"])
                != file["file_id"]
            ):
                ledger.append((file["file_id"], rules.name, "skipped", 0, 0, 0))
        rows = [
            row | {"file_id": file_id}
            for content, file_id in first_id_by_content.items()
            for row in parse_records_as_dicts(content)
        ]
        checked_df = rules.check(frame(spark, rules.raw.plus("file_id bigint"), rows))
        outcome_counts = Counter(values(checked_df, "file_id", f"{REASON} = ''"))
        for file_id in first_id_by_content.values():
            valid_count = outcome_counts[file_id, True]
            rejected_count = outcome_counts[file_id, False]
            ledger.append(
                (
                    file_id,
                    rules.name,
                    "loaded",
                    valid_count + rejected_count,
                    valid_count,
                    rejected_count,
                )
            )
    return sorted(ledger)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_incremental_load_produces_expected_ledger(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert values(csv_resumable_load(spark, input_dir)) == expected_ledger(
        spark, input_dir
    )


def test_failures_and_reruns_do_not_lose_or_duplicate_rows(spark, awkward, tmp_path):
    loader = UploadLoader(spark, str(tmp_path))
    uploads_df = read_raw(spark, awkward, UPLOADED_FILES)
    assert run_with_failure_at_each_step(lambda: loader.load(uploads_df)) >= 5
    loader.load(uploads_df)

    expected = expected_ledger(spark, awkward)
    assert values(loader.ledger()) == expected
    for rules in ALL_RULES:
        table_entries = [entry for entry in expected if entry[1] == rules.name]
        assert loader.passed(rules).read().count() == sum(
            valid_count for *_, valid_count, _ in table_entries
        )
        assert loader.quarantine(rules).read().count() == sum(
            rejected_count for *_, rejected_count in table_entries
        )
