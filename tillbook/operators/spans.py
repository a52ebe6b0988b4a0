"""Daily time series stored as spans: one row per unchanged interval, from ``valid_from`` through ``valid_to``.

Window and shuffle costs then scale with the number of changes rather than keys times days. Spans
are exploded into daily rows as the last step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_literal
from tillbook.operators.rows import summarize

MAX_BROADCAST_DAYS = 100_000
BLOCK_DAYS = 32
# Small enough for a task to sort its rows by date in memory.
DAILY_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> list[date]:
        """Return every date in the period."""
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def broadcast(self, daily_df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame with a few fixed-width rows per day, unless the period is too long."""
        return F.broadcast(daily_df) if len(self) <= MAX_BROADCAST_DAYS else daily_df


def _day_window_spec(keys: Sequence[str], date_col: str) -> str:
    return (f"PARTITION BY {', '.join(keys)} " if keys else "") + f"ORDER BY {date_col}"


def running_spans(
    changes: DataFrame, keys: Sequence[str], end_date: date, **aggregates: str
) -> DataFrame:
    """Accumulate dated ``changes`` into spans that are valid until the key's next change, or through ``end_date``.

    ``changes`` has a ``day`` column and a bounded number of rows per key and day, so window size is
    bounded by the date range. ``aggregates`` maps output columns to the SQL aggregates to accumulate.
    """
    window_spec = _day_window_spec(keys, "day")
    end_sql = date_literal(end_date)
    running_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    spans = changes.filter(f"day <= {end_sql}").selectExpr(
        *keys,
        "day AS valid_from",
        f"coalesce(date_sub(lead(day) OVER ({window_spec}), 1), {end_sql}) AS valid_to",
        *(
            f"{aggregate} {running_window} AS {name}"
            for name, aggregate in aggregates.items()
        ),
    )
    return spans.filter("valid_from <= valid_to")


def explode_days(spans: DataFrame, date_col: str = "day") -> DataFrame:
    """Explode each span into one row per day, without a shuffle."""
    return spans.selectExpr(
        "*", f"explode(sequence(valid_from, valid_to)) AS {date_col}"
    )


def repartition_by_day_blocks(spans: DataFrame, key: str) -> DataFrame:
    """Split materialized ``spans`` into blocks of days and repartition them so that each task covers few dates.

    Blocks are distributed evenly across partitions in date order, and large blocks are split by ``key``.
    The exploded daily rows can then be written partitioned by date without another shuffle.
    """
    first_block, last_block = (
        f"int(floor(unix_date({name}) / {BLOCK_DAYS}))"
        for name in ("valid_from", "valid_to")
    )
    segments = spans.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    ).selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        f"greatest(valid_from, date_from_unix_date(_block * {BLOCK_DAYS})) AS valid_from",
        f"least(valid_to, date_from_unix_date((_block + 1) * {BLOCK_DAYS} - 1)) AS valid_to",
    )
    if not (
        block_sizes := summarize(
            segments, ["_block"], days="sum(datediff(valid_to, valid_from) + 1)"
        ).collect()
    ):
        return spans
    blocks, sizes = zip(*sorted(block_sizes))
    *offsets, total_rows = accumulate(sizes, initial=0)
    spark = spans.sparkSession
    num_tasks = max(
        ceil(total_rows / DAILY_ROWS_PER_TASK),
        min(spark.sparkContext.defaultParallelism, len(blocks)),
    )
    block_ranges = spark.createDataFrame(
        pa.table({"_block": blocks, "_start": offsets, "_size": sizes})
    )
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64({key}), _size)) DIV {ceil(total_rows / num_tasks)})"
    )
    assigned = segments.join(F.broadcast(block_ranges), "_block").select(
        *spans.columns, partition_id.alias("_task")
    )
    return (
        assigned.repartitionById(num_tasks, "_task")
        .drop("_task")
        .sortWithinPartitions(key)
    )


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_cols: Sequence[str],
    end_date: date | None = None,
) -> DataFrame:
    """Fill each key's date gaps with rows whose ``amount_cols`` are zero, extending through ``end_date`` if given.

    ``daily_df`` must have one row per key and day.
    """
    end_sql = date_literal(end_date) if end_date else date_col
    spans = daily_df.selectExpr(
        *keys,
        *amount_cols,
        f"{date_col} AS valid_from",
        f"coalesce(date_sub(lead({date_col}) OVER ({_day_window_spec(keys, date_col)}), 1), {end_sql}) AS valid_to",
    )
    zero_fill_exprs = (
        f"IF({date_col} = valid_from, {name}, 0) AS {name}" for name in amount_cols
    )
    return explode_days(spans, date_col).selectExpr(*keys, date_col, *zero_fill_exprs)
