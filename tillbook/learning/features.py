"""Point-in-time customer features and training examples."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_literal
from tillbook.operators.rows import summarize
from tillbook.plans.history import History

# Added to tenure when computing rates, so that a customer's first order does not imply one order per day.
SMOOTHING_DAYS = 30
NUM_TRAINING_CUTOFFS = 3
# Days between the earliest training cutoff and the latest cutoff with a fully observed horizon.
TRAINING_DAYS = 60


def build_customer_features(
    history: History, cutoffs: Sequence[date], horizon_days: int, **extra_aggs: str
) -> DataFrame:
    """Return one row per cutoff and existing customer, with historical features and subsequent orders and spend.

    ``extra_aggs`` maps additional column names to SQL aggregates over each customer's daily history.
    """

    def sum_by_age_sql(measure: str, min_age: int, max_age: int | None = None) -> str:
        in_range = f"age >= {min_age}" + (
            "" if max_age is None else f" AND age <= {max_age}"
        )
        return f"sum(IF({in_range}, {measure}, 0))"

    exploded_df = history.days.selectExpr(
        "*", f"explode(array({', '.join(map(date_literal, cutoffs))})) AS cutoff"
    )
    customers = summarize(
        exploded_df.selectExpr("*", "datediff(cutoff, order_date) AS age"),
        ["user_id", "cutoff"],
        days_idle="min(age) FILTER (WHERE age >= 0)",
        tenure="max(age)",
        order_days="count_if(age >= 0)",
        orders=sum_by_age_sql("orders", 0),
        orders_last_month=sum_by_age_sql("orders", 0, 29),
        orders_last_quarter=sum_by_age_sql("orders", 0, 89),
        spend=sum_by_age_sql("net_revenue", 0),
        spend_last_quarter=sum_by_age_sql("net_revenue", 0, 89),
        later_orders=sum_by_age_sql("orders", -horizon_days, -1),
        later_spend=sum_by_age_sql("net_revenue", -horizon_days, -1),
        **extra_aggs,
    )
    missed_visits = f"days_idle * order_days / (tenure - days_idle + {SMOOTHING_DAYS})"
    return customers.filter("order_days > 0").selectExpr(
        "*",
        f"{missed_visits} AS missed_visits",
        f"datediff(cutoff, {date_literal(history.period.first)}) + 1 AS recorded_days",
        f"{horizon_days} AS follow_up",
    )


def build_training_examples(
    history: History, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features at earlier cutoffs, labelled with outcomes from the ``follow_up`` days observed by ``cutoff``.

    A follow-up may be shorter than the horizon, so two days of history suffice. Orders after ``cutoff`` are never read.
    """
    max_lag = min(
        horizon_days + TRAINING_DAYS, 0.75 * (cutoff - history.period.first).days
    )
    lags = {
        max(1, math.ceil(max_lag * step / NUM_TRAINING_CUTOFFS))
        for step in range(1, NUM_TRAINING_CUTOFFS + 1)
    }
    examples = build_customer_features(
        history.through(cutoff),
        [cutoff - timedelta(lag) for lag in sorted(lags)],
        horizon_days,
    )
    return examples.withColumn(
        "follow_up",
        F.expr(f"least(follow_up, datediff({date_literal(cutoff)}, cutoff))"),
    )
