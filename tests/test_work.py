"""Tests that incremental jobs scale with the affected data and that skewed keys do not overload a task."""

from __future__ import annotations

import pytest

from tests.awkward import to_csv_text
from tests.rows import frame, line, option, values
from tests.work import recorded_tasks
from tillbook import schemas
from tillbook.reports.customers import card_groups
from tillbook.sources.csv_folders import read_csv_folder

# Two high-volume days unaffected by later rows, and one low-volume day.
BUSY_DAY_ORDERS = 6000
HISTORY = [
    line(f"l{n}", f"o{n}", n % 2, user_id=f"busy{n}")
    for n in range(2 * BUSY_DAY_ORDERS)
] + [line("quiet", "quiet", 5)]


def test_header_detection_reads_one_record_per_file(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(
            to_csv_text(HISTORY[:500], schemas.RAW_ORDER_ITEMS.columns)
        )
    with recorded_tasks(spark) as tasks:
        read_csv_folder(spark, str(tmp_path), schemas.RAW_ORDER_ITEMS.columns)
    assert max(task.scanned_rows for task in tasks) == 1


def test_skewed_card_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    customer_count = 30_000
    scaled_down_conf = {
        "shuffle.partitions": 16,
        "autoBroadcastJoinThreshold": -1,
        "files.minPartitionNum": 16,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in scaled_down_conf.items():
        session.conf.set(f"spark.sql.{key}", value)
    lines_df = session.range(customer_count).selectExpr(
        "md5(string(id)) AS user_id",
        "IF(id % 3 = 0, 'courtesy', string(id)) AS printed_card_number",
        "1 AS net_revenue",
    )
    with recorded_tasks(spark) as tasks:
        groups = values(card_groups(lines_df), "group_customers", "user_id")
    assert max(size for size, _ in groups) == customer_count // 3
    assert max(task.shuffled_rows for task in tasks) < customer_count / 5
