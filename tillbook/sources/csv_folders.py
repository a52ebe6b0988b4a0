"""Read and write directories of CSV files with header rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.session import session_with

READ_OPTIONS = {"multiLine": True, "escape": '"'}
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class _Layout(NamedTuple):
    """Positions of the requested columns in a file, and whether a line feed in its header breaks CRLF detection."""

    positions: tuple[int, ...]
    hidden_crlf: bool


def _read_records(
    spark: SparkSession, folder: str, num_fields: int, **options
) -> DataFrame:
    field_names = [f"field_{index}" for index in range(num_fields)]
    df = spark.read.csv(
        folder,
        schema=", ".join(f"{name} string" for name in field_names),
        **READ_OPTIONS,
        **options,
    )
    return df.selectExpr(
        "_metadata.file_path AS file", f"array({', '.join(field_names)}) AS fields"
    )


def _detect_layouts(
    spark: SparkSession, folder: str, columns: Sequence[str], num_fields: int = 64
) -> dict[str, _Layout]:
    """Detect each file's layout from its header. Like Spark's file index, the result has one entry per file.

    Each file is read by its own task. A limit stops the task after the first record, which an observation captures.
    """
    session = session_with(spark, _ONE_FILE_PER_TASK)
    trimmed_name = f"""btrim(name, '{csv_text.BYTE_ORDER_MARK} "\\r')"""
    headers = _read_records(session, folder, num_fields, header=False).selectExpr(
        "file",
        f"transform(fields, name -> lower({trimmed_name})) AS header",
        "endswith(concat_ws('', fields), '\\r') AS hidden_crlf",
    )
    # An observation needs at least one task, so add a dummy row in case the directory has no records.
    observation = Observation()
    dummy_row = session.range(1, numPartitions=1).selectExpr("NULL", "NULL", "NULL")
    headers.union(dummy_row).observe(
        observation,
        F.expr(
            f"collect_list(struct(file, {csv_text.column_positions('header', columns)}, hidden_crlf)) AS layouts"
        ),
        F.expr(
            f"bool_or(size(array_compact(slice(header, {num_fields // 2}, {num_fields}))) > 0) AS may_be_wider"
        ),
    ).limit(1).write.format("noop").mode("overwrite").save()
    metrics = observation.get
    if metrics["may_be_wider"]:
        return _detect_layouts(spark, folder, columns, 4 * num_fields)
    return {
        file: _Layout(tuple(positions), crlf)
        for file, positions, crlf in reversed(metrics["layouts"])
        if file
    }


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings, resolving them by name against each file's header.

    Spark binds CSV fields by position, which would silently misalign values in files with a
    different column order. Missing columns are null and extra columns are dropped.
    """
    layouts = _detect_layouts(spark, folder, columns)
    layout_counts = Counter(
        [layout.positions for layout in layouts.values()] or [(-1,) * len(columns)]
    )
    ((default_positions, _),), num_fields = (
        layout_counts.most_common(1),
        max(0, *map(max, layout_counts)) + 1,
    )
    df = _read_records(spark, folder, num_fields, header=True)
    if crlf_files := [file for file, layout in layouts.items() if layout.hidden_crlf]:
        is_crlf = F.col("file").isin(crlf_files)
        df = df.filter(~is_crlf).union(
            _read_records(
                spark, folder, num_fields, header=True, lineSep="\r\n"
            ).filter(is_crlf)
        )
    positions = f"array({', '.join(map(str, default_positions))})"
    if overrides := {
        file: layout.positions
        for file, layout in layouts.items()
        if layout.positions != default_positions
    }:
        lookup = pa.table(
            {
                "file": list(overrides),
                "positions": pa.array(overrides.values(), pa.list_(pa.int32())),
            }
        )
        df = df.join(spark.createDataFrame(lookup), "file", "left")
        positions = f"coalesce(positions, {positions})"
    return df.selectExpr(*csv_text.project_columns("fields", positions, columns))


def write_csv_folder(
    df: DataFrame, folder: str, partition_column: str | None = None, **options: str
) -> None:
    """Write CSV files with headers, preserving values exactly, including leading and trailing whitespace.

    Overwrites ``folder``, or only the partitions present in ``df`` if ``partition_column`` is set.
    Extra ``options``, such as ``compression``, are passed to the writer.
    """
    writer = df.write
    if partition_column:
        writer = df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        )
    writer.options(
        partitionOverwriteMode="dynamic", header=True, **WRITE_OPTIONS, **options
    ).csv(folder, "overwrite")
