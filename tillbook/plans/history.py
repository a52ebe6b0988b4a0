"""Daily order aggregates, the input to every time series analysis.

Pre-aggregating limits skew: even an account with a third of all orders has at most one row per
calendar day, so windows partitioned by customer or restaurant stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.operators.rows import summarize
from tillbook.operators.spans import Period
from tillbook.sources.scratch import materialize_with_metrics

_EMPTY_HISTORY_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class History:
    """A materialized table with one row per key and ``order_date``, and the period from first to last order."""

    days: DataFrame
    period: Period

    def before_end(self, days: int) -> date:
        """Return the date ``days`` days before the end of the period."""
        return self.period.last - timedelta(days)

    def through(self, as_of: date) -> History:
        """Return the history up to and including the ``as_of`` date."""
        return History(
            self.days.filter(f"order_date <= {date_literal(as_of)}"),
            Period(self.period.first, as_of),
        )


def daily_history(df: DataFrame, keys: Sequence[str], **aggregates: str) -> History:
    """Compute SQL aggregates by ``keys`` and ``order_date``, and materialize the result."""
    daily_df, bounds = materialize_with_metrics(
        summarize(df, [*keys, "order_date"], **aggregates),
        first="min(order_date)",
        last="max(order_date)",
    )
    return History(
        daily_df,
        Period(
            bounds["first"] or _EMPTY_HISTORY_DATE,
            bounds["last"] or _EMPTY_HISTORY_DATE,
        ),
    )


def customer_visits(orders: DataFrame) -> History:
    """Count each customer's ``orders`` by day. Only order headers are required."""
    return daily_history(orders, ["user_id"], orders="count(*)")


def customer_history(orders: DataFrame) -> History:
    """Aggregate each customer's ``orders``, ``net_revenue`` and loyalty programme usage by day."""
    return daily_history(
        orders,
        ["user_id"],
        orders="count(*)",
        net_revenue="sum(net_revenue)",
        is_loyalty="bool_or(is_loyalty)",
    )
