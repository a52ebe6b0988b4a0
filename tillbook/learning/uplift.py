"""Estimate the effect of a discount on a customer's orders and spend over the following weeks.

Discounts were not randomly assigned, so a naive comparison would suffer from selection bias. This
module uses a within-customer design instead: each visit's follow-up outcome is regressed on the
discount indicator centered on the customer's own discount rate, its interactions with a few effect
modifiers, and controls known at the time of the visit. The discount terms give the treatment effect.

The estimate is causal only if no unobserved confounder determines which of a customer's visits are
discounted. It is biased towards zero because the follow-up windows of nearby visits overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.functions.money import decimals_to_doubles
from tillbook.learning.features import SMOOTHING_DAYS
from tillbook.learning.regression import estimate_treatment_effect
from tillbook.operators.rows import summarize
from tillbook.plans.history import daily_history
from tillbook.sources.scratch import materialize_with_metrics

FOLLOW_UP_DAYS = 28
# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96
# The effect may vary with customer activity, and differently for loyalty members. Other features are controls only.
_ACTIVITY_FEATURES = ("log1p(pace)", "log1p(days_away)")
EFFECT_MODIFIERS = (
    *_ACTIVITY_FEATURES,
    *(f"int(is_loyalty) * {feature}" for feature in ("1", *_ACTIVITY_FEATURES)),
)
CONTROLS = (
    "1 / pace",
    "log1p(tenure)",
    "recent_orders / pace",
    "log1p(orders)",
    "log1p(lines / orders)",
    "log1p(ticket)",
    "discount_rate",
    "season",
    "season * season",
)


def _build_visit_features(orders: DataFrame, follow_up_days: int) -> DataFrame:
    """Return one row per customer and order date, with features and follow-up outcomes.

    ``pace`` is the expected order count in a follow-up window plus one, and ``ticket`` is the mean gross order
    value plus one. Outcomes are normalized by these so that high-volume shared accounts do not dominate.
    """
    history = daily_history(
        orders,
        ["user_id"],
        orders="count(*)",
        lines="sum(lineitem_count)",
        gross="sum(gross_revenue)",
        net="sum(net_revenue)",
        discounted="int(bool_or(has_discount))",
        is_loyalty="bool_or(is_loyalty)",
    )
    user_window = "PARTITION BY user_id ORDER BY day"
    over_lookback = (
        f"OVER ({user_window} RANGE BETWEEN {follow_up_days} PRECEDING AND 1 PRECEDING)"
    )
    over_follow_up = (
        f"OVER ({user_window} RANGE BETWEEN 1 FOLLOWING AND {follow_up_days} FOLLOWING)"
    )
    over_all_visits = (
        f"OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    has_full_follow_up = f"day + {follow_up_days} < {len(history.period)}"
    tenure = f"day - first(day) OVER ({user_window})"
    return (
        decimals_to_doubles(history.days)
        .selectExpr(
            "*", f"datediff(order_date, {date_literal(history.period.first)}) AS day"
        )
        .selectExpr(
            "*",
            f"day / {len(history.period)} AS season",
            f"{tenure} AS tenure",
            f"coalesce(day - lag(day) OVER ({user_window}), 0) AS days_away",
            f"1 + {follow_up_days} * sum(orders) OVER ({user_window}) / ({tenure} + {SMOOTHING_DAYS}) AS pace",
            f"1 + sum(gross) OVER ({user_window}) / sum(orders) OVER ({user_window}) AS ticket",
            f"coalesce(sum(orders) {over_lookback}, 0) AS recent_orders",
            f"avg(IF({has_full_follow_up}, discounted, NULL)) {over_all_visits} AS discount_rate",
            f"{has_full_follow_up} AS followed_up",
            f"coalesce(sum(orders) {over_follow_up}, 0) AS later_orders",
            f"coalesce(sum(net) {over_follow_up}, 0) AS later_net",
        )
    )


def _estimate_effect_columns(
    visits: DataFrame, name: str, outcome: str, scale: str
) -> list[str]:
    """Return SQL expressions for the per-visit effect of a discount on ``outcome`` and its standard error."""
    effect = estimate_treatment_effect(
        visits.filter("followed_up"),
        f"{outcome} / ({scale})",
        "discounted - discount_rate",
        EFFECT_MODIFIERS,
        CONTROLS,
        cluster="user_id",
    )
    return [
        f"{scale} * {effect.value} AS {name}",
        f"{scale} * {effect.error} AS {name}_error",
    ]


def with_confidence_intervals(customers: DataFrame, *effect_cols: str) -> DataFrame:
    """Replace each ``<effect>_error`` column with ``<effect>_low`` and ``<effect>_high``.

    Also add ``worth_targeting``, which is true when every lower bound is positive.
    """
    bound_exprs = (
        f"{effect} {sign} {CONFIDENCE_Z_SCORE}D * {effect}_error AS {effect}_{suffix}"
        for effect in effect_cols
        for sign, suffix in (("-", "low"), ("+", "high"))
    )
    all_positive = " AND ".join(f"{effect}_low > 0" for effect in effect_cols)
    with_bounds = customers.selectExpr("*", *bound_exprs).drop(
        *(f"{effect}_error" for effect in effect_cols)
    )
    return with_bounds.selectExpr("*", f"({all_positive}) IS TRUE AS worth_targeting")


def estimate_discount_effects(
    orders: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Estimate each customer's incremental orders and net revenue from past discounts and from the next one.

    Revenue is net of the discount itself. Estimates for the next discount include 95% confidence
    intervals, and a customer is ``worth_targeting`` only if both lie above zero. Estimates are null if
    too few customers have both discounted and full-price visits with a complete follow-up window.
    """
    visits, metrics = materialize_with_metrics(
        _build_visit_features(orders, follow_up_days),
        usual_discount="coalesce(try_divide(sum(gross - net), sum(discounted)), 0)",
    )
    order_effect_exprs = _estimate_effect_columns(
        visits, "on_orders", "later_orders", "pace"
    )
    revenue_effect_exprs = _estimate_effect_columns(
        visits, "on_net", "later_net", "pace * ticket"
    )
    next_discount = (
        f"(sum(gross - net) + {metrics['usual_discount']}D) / (sum(discounted) + 1)"
    )
    customers = summarize(
        visits.selectExpr("*", *order_effect_exprs, *revenue_effect_exprs),
        ["user_id"],
        visits="count(*)",
        discounted_visits="sum(discounted)",
        discount_amount="round(sum(gross - net), 2)",
        extra_orders="sum(discounted * on_orders)",
        extra_net_revenue="sum(discounted * on_net) - sum(gross - net)",
        next_extra_orders="max_by(on_orders, day)",
        next_extra_net_revenue=f"max_by(on_net, day) - {next_discount}",
        next_extra_orders_error="max_by(on_orders_error, day)",
        next_extra_net_revenue_error="max_by(on_net_error, day)",
    )
    return with_confidence_intervals(
        customers, "next_extra_orders", "next_extra_net_revenue"
    )
