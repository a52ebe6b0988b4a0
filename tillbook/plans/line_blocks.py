"""Line and order facts for large inputs, computed on bucketed data to minimize shuffling.

Input lines are clustered by date and the fact tables are partitioned by date. Shuffling the few pricing
columns to each line's date avoids shuffling full lines by line key, then by order, then by date again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.key_filter import BloomFilter
from tillbook.operators.rows import summarize
from tillbook.plans import facts
from tillbook.sources.scratch import (
    estimate_size_bytes,
    is_small,
    materialize_bucketed,
    materialize_with_metrics,
)
from tillbook.sources.tables import REWRITE_TASK_BYTES, rebalance_by_partition

BLOCK = "_block"
# Small enough for a task to sort several blocks in memory.
BLOCK_LINES = 250_000
MAX_ORDER_ROWS = 250_000
_ORDER_BUCKETS = 1024
# Allow a bucketed join when the data is bucketed by only one of the join keys.
BLOCK_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class LineBlocks:
    """Lines and their priced options, both bucketed by ``BLOCK``: the date, salted by order on high-volume dates."""

    lines: DataFrame
    options: DataFrame

    @staticmethod
    def suit(lines: DataFrame, options: DataFrame) -> bool:
        """Return whether ``lines`` is large enough to bucket and no single order would skew its block's task."""
        if is_small(lines):
            return False
        order_ids = lines.select("order_id").union(options.select("order_id"))
        bucket_sizes = summarize(
            order_ids, [f"pmod(xxhash64(order_id), {_ORDER_BUCKETS})"], size="count(*)"
        )
        (excess_rows,) = bucket_sizes.selectExpr(
            f"max(size) - sum(size) / {_ORDER_BUCKETS}"
        ).first()
        return (excess_rows or 0) <= MAX_ORDER_ROWS

    @classmethod
    def of(cls, lines: DataFrame, options: DataFrame) -> LineBlocks:
        """Materialize silver ``lines`` and ``options`` by block. Each ``lines`` partition should hold few dates."""
        daily_counts, metrics = materialize_with_metrics(
            summarize(lines, ["order_date"], size="count(*)"), total="sum(size)"
        )
        num_buckets = max(
            (metrics["total"] or 0) // BLOCK_LINES,
            lines.sparkSession.sparkContext.defaultParallelism,
        )
        skewed_dates = daily_counts.filter(f"size > {BLOCK_LINES}").selectExpr(
            "order_date", f"ceil(size / {BLOCK_LINES}) AS _shares"
        )
        block_expr = f"shiftleft(bigint(unix_date(order_date)), 32) + pmod(xxhash64(order_id), nvl(_shares, 1)) AS {BLOCK}"
        lines_with_block = lines.join(
            F.broadcast(skewed_dates), "order_date", "left"
        ).selectExpr(*lines.columns, block_expr)
        bucketed_lines = materialize_bucketed(lines_with_block, num_buckets, BLOCK)

        # Hash collisions are harmless: the option is also copied to a block where it matches no line.
        line_hash = f"xxhash64({', '.join(facts.LINE_KEY)})"
        block_lookup = bucketed_lines.selectExpr(
            BLOCK, f"{line_hash} AS _line"
        ).distinct()
        priced_options = options.filter("option_price <> 0").select(
            *facts.LINE_KEY, "option_price", "option_quantity"
        )
        options_with_block = priced_options.join(
            block_lookup.hint("merge"), F.expr(f"{line_hash} = _line")
        ).drop("_line")
        return cls(
            bucketed_lines,
            materialize_bucketed(
                options_with_block.repartition(num_buckets, BLOCK), num_buckets, BLOCK
            ),
        )

    def _priced(self, lines: DataFrame) -> DataFrame:
        return facts.line_facts(lines, self.options.hint("merge"), BLOCK)

    def line_facts(self) -> DataFrame:
        """Return the line facts with their ``BLOCK``, clustered for a date-partitioned write."""
        return self._priced(self.lines)

    def order_facts(self) -> DataFrame:
        """Return the order facts, clustered by date. Only orders that span multiple dates need a shuffle."""
        multi_date_filter = BloomFilter.of_repeats(
            self.lines.select(BLOCK, "order_id").distinct(), ["order_id"]
        )
        shuffled_orders = rebalance_by_partition(
            facts.order_facts(self._priced(multi_date_filter.candidates(self.lines))),
            "order_date",
        )
        return facts.order_facts(
            self._priced(multi_date_filter.others(self.lines)), BLOCK
        ).unionByName(shuffled_orders)


def with_first_order_date(options: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a partition date to materialized ``options``: the earliest ``order_date`` for their ``order_id`` hash.

    For large inputs, the dates are shuffled to the options' partitions to avoid shuffling the options.
    """
    order_hash = "xxhash64(order_id) AS _order"
    first_dates = summarize(lines, [order_hash], order_date="min(order_date)")
    if is_small(options):
        return (
            options.selectExpr("*", order_hash)
            .join(first_dates, "_order", "left")
            .drop("_order")
        )
    # Use several buckets per input partition so that few buckets receive rows from more than one.
    num_buckets = (
        4 * estimate_size_bytes(options) // REWRITE_TASK_BYTES
        + options.sparkSession.sparkContext.defaultParallelism
    )
    options_with_partition_id = options.selectExpr("*", "spark_partition_id() AS _lot")
    bucketed_options = materialize_bucketed(
        options_with_partition_id, num_buckets, "_lot"
    ).selectExpr("*", order_hash)
    date_lookup = (
        bucketed_options.select("_lot", "_order")
        .distinct()
        .join(first_dates.hint("merge"), "_order")
        .repartition(num_buckets, "_lot")
    )
    return bucketed_options.join(
        date_lookup.hint("merge"), ["_lot", "_order"], "left"
    ).select(*options.columns, "order_date")
