"""Tests for the backlog of quarantined order lines. The invalid values are synthetic."""

from __future__ import annotations

from functools import partial

from tests.rows import day_at, frame, line, values
from tests.stops import run_with_failure_at_each_step
from tillbook.jobs.quarantine_backlog import QuarantineBacklog
from tillbook.schemas import ITEM_DELIVERIES, RAW_ORDER_ITEMS

nobodys = partial(line, user_id=None)
negative = partial(line, item_price="-1")
EXPORT = [
    *map(nobodys, ["open", "open", "mended", "both", " "]),
    line("both"),
    line("sound"),
]
DELIVERIES = {
    1: [negative("open"), negative("sound"), negative("late"), nobodys("late")],
    2: [line("mended", on=40), negative("mended"), line("late")],
    3: [negative("mended")],
}


def test_cases_open_and_close_once_despite_reordering_replays_and_failures(
    spark, tmp_path
):
    backlog = QuarantineBacklog(spark, str(tmp_path))

    def record_deliveries(*day_offsets: int) -> None:
        rows = [
            row | {"landed_on": day_at(offset)}
            for offset in day_offsets
            for row in DELIVERIES[offset]
        ]
        backlog.record(frame(spark, ITEM_DELIVERIES, rows))

    backlog.record(frame(spark, RAW_ORDER_ITEMS, EXPORT))
    initial_cases = values(backlog.cases(), "lineitem_id", "mended_on", "rejected_rows")
    assert initial_cases == [("mended", None, 1), ("open", None, 2)]
    record_deliveries(3, 1)
    assert run_with_failure_at_each_step(partial(record_deliveries, 1, 2))
    assert values(backlog.cases()) == [
        ("late", day_at(1), day_at(2), 2, "missing user_id"),
        ("mended", None, day_at(2), 1, "missing user_id"),
        ("open", None, None, 3, "negative item_price"),
    ]
