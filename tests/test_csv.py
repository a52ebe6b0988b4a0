"""Tests for CSV uploads and folders, using Python's csv module and round trips. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.awkward import to_csv_text
from tests.comparison import assert_same_rows
from tests.rows import (
    to_arrow_table,
    frame,
    line,
    option,
    read_rows,
    make_upload,
    values,
)
from tillbook.plans import queries
from tillbook.plans.silver import ALL_RULES
from tillbook.plans.uploads import audit_uploads, parse_upload_rows
from tillbook.schemas import RAW_OPTIONS, RAW_ORDER_ITEMS, UPLOADED_FILES, TableSchema
from tillbook.sources.csv_folders import read_csv_folder, write_csv_folder

DECLARED_COLUMNS = {rules.name: rules.raw.columns for rules in ALL_RULES}
UPLOADED_LINES = TableSchema("uploaded_lines", f"file_id bigint, {RAW_ORDER_ITEMS.ddl}")
TEXTS = st.none() | st.text(' ,"\\\r\n\t#a\N{STEAMING BOWL}', min_size=1, max_size=6)
OPTION_ROWS = st.lists(
    st.fixed_dictionaries(dict.fromkeys(RAW_OPTIONS.columns, TEXTS)),
    min_size=20,
    max_size=30,
)


def parse_header_and_records(content: str) -> tuple[list[str], list[list[str]]]:
    reader = csv.reader(
        io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    header, *records = [record for record in reader if record] or [[]]
    return [name.strip(" ").lower() for name in header], records


def parse_records_as_dicts(content: str) -> list[dict]:
    header, records = parse_header_and_records(content)
    return [
        {name: field or None for name, field in reversed(list(zip(header, record)))}
        for record in records
    ]


def compute_expected_audit(upload: dict) -> tuple:
    (header, records), expected_columns = (
        parse_header_and_records(upload["content"]),
        DECLARED_COLUMNS[upload["table_name"]],
    )
    missing_column_count = len(set(expected_columns) - set(header))
    header_issues = {
        "empty": not header,
        "missing": missing_column_count,
        "extra": len(header) > len(expected_columns),
        "reordered": header != expected_columns,
    }
    status = next(
        (issue for issue, detected in header_issues.items() if detected), "exact"
    )
    ragged_row_count = sum(len(record) != len(header) for record in records)
    return (
        upload["file_id"],
        upload["table_name"],
        status,
        missing_column_count,
        len(records),
        ragged_row_count,
    )


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def folder(request, test_data) -> str:
    return (
        str(test_data / request.param)
        if request.param == "sf0.01"
        else request.getfixturevalue(request.param)
    )


def test_uploaded_lines_match_python_csv_reader(spark, folder):
    expected = [
        row | {"file_id": upload["file_id"]}
        for upload in read_rows(folder, UPLOADED_FILES)
        if upload["table_name"] == "order_items"
        for row in parse_records_as_dicts(upload["content"])
    ]
    assert_same_rows(
        queries.csv_order_items(spark, folder), to_arrow_table(UPLOADED_LINES, expected)
    )


def test_audit_matches_python_csv_reader(spark, folder):
    expected = [
        compute_expected_audit(upload)
        for upload in read_rows(folder, UPLOADED_FILES)
        if upload["table_name"] in DECLARED_COLUMNS
    ]
    assert values(queries.csv_file_audit(spark, folder)) == sorted(expected)


@given(OPTION_ROWS, st.permutations(RAW_OPTIONS.columns))
def test_upload_round_trip_preserves_arbitrary_text(spark, rows, columns):
    uploads_df = frame(
        spark,
        UPLOADED_FILES,
        [make_upload(1, to_csv_text(rows, columns), RAW_OPTIONS.name)],
    )
    assert_same_rows(
        parse_upload_rows(uploads_df, RAW_OPTIONS).drop("file_id"),
        to_arrow_table(RAW_OPTIONS, rows),
    )


@given(rows=OPTION_ROWS)
def test_folder_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv_folder(frame(spark, RAW_OPTIONS, [*rows, {}]), path)
    assert_same_rows(
        read_csv_folder(spark, path, RAW_OPTIONS.columns),
        to_arrow_table(RAW_OPTIONS, [*rows, {}]),
    )


def test_long_field_is_not_truncated(spark):
    note = 'a "long", note\n' * 50_000
    uploads_df = frame(
        spark,
        UPLOADED_FILES,
        [make_upload(1, to_csv_text([line(item_name=note)], RAW_ORDER_ITEMS.columns))],
    )
    assert values(
        parse_upload_rows(uploads_df, RAW_ORDER_ITEMS), "item_name", "item_quantity"
    ) == [(note, "1")]


def test_duplicate_header_names_resolve_to_first_column(spark):
    uploads_df = frame(
        spark,
        UPLOADED_FILES,
        [make_upload(1, '" ORDER_ID ",order_id,user_id\nfirst,second,""')],
    )
    assert values(
        parse_upload_rows(uploads_df, RAW_ORDER_ITEMS), "order_id", "user_id"
    ) == [("first", None)]


def test_malformed_quoting_does_not_raise_or_affect_other_files(spark):
    files = [
        make_upload(1, 'order_id\n"never closed\nx"y,"'),
        make_upload(2, "order_id\nsound"),
    ]
    uploads_df = frame(spark, UPLOADED_FILES, files)
    assert (2, "sound") in values(
        parse_upload_rows(uploads_df, RAW_ORDER_ITEMS), "file_id", "order_id"
    )
    assert len(values(audit_uploads(uploads_df))) == 2


def test_folder_reader_resolves_columns_from_each_file_header(spark, tmp_path):
    columns = RAW_OPTIONS.columns
    assert values(read_csv_folder(spark, str(tmp_path), columns)) == []
    (tmp_path / "plain.csv").write_bytes(
        to_csv_text([option("a")], columns, "\n").encode()
    )
    (tmp_path / "turned round.csv").write_bytes(
        to_csv_text([option("b")], columns[::-1]).encode("utf-8-sig")
    )
    (tmp_path / "wide.csv.gz").write_bytes(
        gzip.compress(to_csv_text([option("c")], ["x", "y", *columns]).encode())
    )
    (tmp_path / "narrow.csv").write_text(
        "\n LINEITEM_ID ,Option_Price\nd,2\n\ne\nf,3,surplus"
    )
    multiline_header_csv = to_csv_text(
        [option("g")], [columns[0], "till\nnote", *map(str, range(70)), *columns[1:]]
    )
    (tmp_path / "two header lines.csv").write_bytes(
        multiline_header_csv.replace("order_id", '"order_id"').encode("utf-8-sig")
    )
    (tmp_path / "header.csv").write_text(",".join(columns))
    (tmp_path / "void.csv").write_text("")
    narrow_rows = [
        {"lineitem_id": lineitem_id, "option_price": price}
        for lineitem_id, price in (("d", "2"), ("e", None), ("f", "3"))
    ]
    expected = to_arrow_table(
        RAW_OPTIONS, [option("a"), option("b"), option("c"), option("g"), *narrow_rows]
    )
    assert_same_rows(read_csv_folder(spark, str(tmp_path), columns), expected)
