"""Estimate the effect of an offer on each customer's orders and spend from a randomised controlled trial.

Randomisation makes the comparison causal. Pre-trial customer features are used to model
heterogeneous treatment effects and to reduce variance.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillbook.functions.money import decimals_to_doubles
from tillbook.functions.parsing import trimmed
from tillbook.learning.features import SMOOTHING_DAYS, build_customer_features
from tillbook.learning.regression import estimate_treatment_effect
from tillbook.learning.uplift import with_confidence_intervals
from tillbook.operators.rows import summarize
from tillbook.plans.history import daily_history
from tillbook.sources.scratch import materialize, materialize_with_metrics

EFFECT_MODIFIERS = (
    "log(pace)",
    "log1p(days_idle)",
    "int(missed_visits > 3)",
    "discount_rate",
    "int(is_member)",
)
CONTROLS = (
    "1 / pace",
    "orders_last_month / pace",
    "orders_last_quarter / pace",
    "log(ticket)",
)
# Each outcome is normalised by a per-customer scale, so that high-volume customers do not dominate the fit.
UPLIFT_METRICS = {
    "extra_orders": ("round_orders", "pace"),
    "extra_net_revenue": ("round_net", "pace * ticket"),
}


def _get_valid_assignments(offers: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer and round, dropping missing or conflicting treatment assignments."""
    records = offers.selectExpr(
        f"{trimmed('user_id')} AS user_id",
        "starts_on",
        "ends_on",
        "int(offered) AS toss",
    )
    assignments = summarize(
        records,
        ["user_id", "starts_on", "ends_on"],
        offered="max(toss)",
        clear="min(toss) = max(toss)",
    )
    return assignments.filter("user_id IS NOT NULL AND clear").drop("clear")


def _with_outcomes(assignments: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each round's orders and revenue. Sales are pre-aggregated by day to bound the join fan-out per customer."""
    daily_sales = summarize(
        sales,
        [f"{trimmed('user_id')} AS user_id", "order_date"],
        n="count(*)",
        net="sum(net_revenue)",
    )
    round_filter = "FILTER (WHERE order_date BETWEEN starts_on AND ends_on)"
    return summarize(
        assignments.join(daily_sales, "user_id", "left"),
        assignments.columns,
        round_orders=f"coalesce(sum(n) {round_filter}, 0)",
        round_net=f"coalesce(sum(net) {round_filter}, 0)",
    )


def estimate_offer_effects(
    orders: DataFrame, offers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Estimate an offer's per-round uplift in orders and net revenue for each customer known before the trial.

    ``orders`` is the order fact table; ``offers`` and ``sales`` are the trial's raw tables. Revenue is net of
    the offer's cost. Both estimates have a 95% confidence interval, and a customer is ``worth_targeting``
    only if both intervals are above zero. The estimates are null if there is no usable trial data.
    """
    history = daily_history(
        orders,
        ["user_id"],
        orders="count(*)",
        net_revenue="sum(net_revenue)",
        discounted="count_if(has_discount)",
        is_loyalty="bool_or(is_loyalty)",
    )
    assignments, metrics = materialize_with_metrics(
        _get_valid_assignments(offers), start="min(starts_on)"
    )
    cutoff = (
        min(history.period.last, metrics["start"] - timedelta(1))
        if metrics["start"]
        else history.period.last
    )
    extra_aggs = {
        "discount_rate": "sum(discounted) / (sum(orders) + 1)",
        "is_member": "bool_or(is_loyalty)",
    }
    customers = materialize(
        decimals_to_doubles(
            build_customer_features(history.through(cutoff), [cutoff], 0, **extra_aggs)
        ).selectExpr(
            "*",
            f"1 + 14 * orders / (tenure + {SMOOTHING_DAYS}) AS pace",
            "10 + greatest(spend, 0) / orders AS ticket",
        )
    )
    training_df = materialize(
        _with_outcomes(assignments, sales).join(customers, "user_id")
    )

    columns = []
    for name, (outcome, scale) in UPLIFT_METRICS.items():
        effect = estimate_treatment_effect(
            training_df,
            f"{outcome} / ({scale})",
            "offered - 0.5D",
            EFFECT_MODIFIERS,
            CONTROLS,
            "user_id",
        )
        columns += [
            f"{scale} * {effect.value} AS {name}",
            f"{scale} * {effect.error} AS {name}_error",
        ]
    return with_confidence_intervals(
        customers.selectExpr("user_id", *columns), "extra_orders", "extra_net_revenue"
    )
