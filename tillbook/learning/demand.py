"""Forecast daily orders for each restaurant.

A forecast is the restaurant's demand level times the day's seasonal factor. A single restaurant's data is too
noisy to estimate weekday and holiday effects, so the factors are estimated across the whole chain. The level is
an exponentially weighted mean, whose half-life is chosen by backtesting on the last weeks of the training data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.learning.evaluation import Prediction, Score
from tillbook.operators.rows import summarize
from tillbook.operators.spans import Period, fill_missing_days
from tillbook.plans.history import History, daily_history
from tillbook.plans.marts import with_calendar
from tillbook.sources.scratch import materialize, materialize_with_metrics

HORIZON_DAYS = 28
HALF_LIVES = (56, 28, 14, 7)
# Pseudo-count of orders that shrinks each factor towards 1, stabilising estimates for rarely observed holidays.
PRIOR_ORDERS = 20


def _compute_seasonal_factors(
    history: History, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Compute each day's demand relative to an average day, through ``end_date``. Windows run on one row per day."""

    def smoothed_ratio_sql(actual: str, expected: str, partition_key: str) -> str:
        not_null = f"{actual} IS NOT NULL AND {expected} IS NOT NULL"
        totals = (
            f"sum(IF({not_null}, {expr}, 0)) OVER (PARTITION BY {partition_key})"
            for expr in (actual, expected)
        )
        return " / ".join(f"({total} + {PRIOR_ORDERS})" for total in totals)

    daily_orders = summarize(history.days, ["order_date"], orders="sum(orders)")
    filled_df = fill_missing_days(daily_orders, [], "order_date", ["orders"], end_date)
    is_observed = f"order_date <= {date_literal(history.period.last)}"
    four_week_window = (
        "OVER (ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING)"
    )
    holiday_factor = smoothed_ratio_sql("orders", "usual * by_weekday", "holiday")
    return (
        with_calendar(
            filled_df,
            calendar,
            "IF(is_holiday, coalesce(holiday_name, ''), NULL) AS holiday",
        )
        .selectExpr(
            "order_date", "holiday", f"IF({is_observed}, orders, NULL) AS orders"
        )
        .selectExpr("*", "IF(holiday IS NULL, orders, NULL) AS ordinary")
        .selectExpr("*", f"avg(ordinary) {four_week_window} AS usual")
        .selectExpr(
            "*",
            f"{smoothed_ratio_sql('ordinary', 'usual', 'weekday(order_date)')} AS by_weekday",
        )
        .selectExpr(
            "order_date",
            f"by_weekday * IF(holiday IS NULL, 1, {holiday_factor}) AS factor",
        )
    )


def _demand_level_sql(half_life: int, lag_days: int) -> str:
    """Return SQL for a restaurant's seasonally adjusted daily orders as of ``lag_days`` days before the cutoff."""
    weight = f"IF(age >= {lag_days}, pow(0.5, (age - {lag_days}) / {half_life}), 0)"
    return f"try_divide(sum({weight} * orders), sum({weight} * factor))"


def forecast_demand(
    orders: DataFrame,
    calendar: DataFrame,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> Prediction:
    """Forecast daily orders after ``cutoff`` from the orders up to that date.

    The baseline is each restaurant's daily mean over the ``horizon_days`` days ending at the cutoff.
    """
    history = daily_history(orders, ["restaurant_id"], orders="count(*)")
    cutoff = cutoff or history.before_end(horizon_days)
    training_history = history.through(cutoff)
    period = Period(history.period.first, cutoff + timedelta(horizon_days))
    factors = period.broadcast(
        materialize(_compute_seasonal_factors(training_history, calendar, period.last))
    )

    training_df = (
        fill_missing_days(
            training_history.days, ["restaurant_id"], "order_date", ["orders"], cutoff
        )
        .join(factors, "order_date")
        .selectExpr("*", f"datediff({date_literal(cutoff)}, order_date) AS age")
    )
    recent_filter = f"FILTER (WHERE age < {horizon_days})"
    # The backtest error is sum((level * factor - orders)^2), omitting the term that is the same for every half-life.
    levels, backtest_errors = materialize_with_metrics(
        summarize(
            training_df,
            ["restaurant_id"],
            baseline=f"sum(orders) {recent_filter} / {horizon_days}",
            factor_squares=f"sum(factor * factor) {recent_filter}",
            factor_orders=f"sum(factor * orders) {recent_filter}",
            **{f"level_{days}": _demand_level_sql(days, 0) for days in HALF_LIVES},
            **{
                f"trial_{days}": _demand_level_sql(days, horizon_days)
                for days in HALF_LIVES
            },
        ),
        **{
            f"level_{days}": f"coalesce(sum(trial_{days} * (trial_{days} * factor_squares - 2 * factor_orders)), 0)"
            for days in HALF_LIVES
        },
    )
    best_level = min(backtest_errors, key=backtest_errors.get)

    forecast_dates = (
        f"sequence(date_add({date_literal(cutoff)}, 1), {date_literal(period.last)})"
    )
    predictions, errors = materialize_with_metrics(
        levels.selectExpr(
            "restaurant_id",
            "baseline",
            best_level,
            f"explode({forecast_dates}) AS order_date",
        )
        .join(factors, "order_date")
        .join(history.days, ["restaurant_id", "order_date"], "left")
        .selectExpr(
            "restaurant_id",
            "order_date AS forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            f"{best_level} * factor AS predicted_orders",
            "baseline",
        ),
        model="sum(pow(predicted_orders - actual_orders, 2))",
        baseline="sum(pow(baseline - actual_orders, 2))",
    )
    return Prediction(predictions.drop("baseline"), {"squared error": Score(**errors)})
