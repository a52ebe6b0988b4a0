"""Predict each customer's future net spend."""

from __future__ import annotations

from datetime import date

from tillbook.functions.money import decimals_to_doubles
from tillbook.learning.evaluation import Prediction, Score
from tillbook.learning.features import (
    SMOOTHING_DAYS,
    build_customer_features,
    build_training_examples,
)
from tillbook.learning.regression import fit_irls
from tillbook.plans.history import History
from tillbook.sources.scratch import materialize, materialize_with_metrics

HORIZON_DAYS = 90

# Customer tenure plus the smoothing period, capped at the length of the recorded history.
_EXPOSURE_DAYS = f"least(tenure + {SMOOTHING_DAYS}, recorded_days)"
_DAILY_SPEND = f"(spend / {_EXPOSURE_DAYS})"
# Decays from about 1 to 0 once a customer has missed more than three expected visits.
_ACTIVE_PROBABILITY = "(1 / (1 + exp(least(missed_visits, 50) - 3)))"
PRIOR = {
    f"{_DAILY_SPEND} * {_ACTIVE_PROBABILITY}": 1.0,
    _DAILY_SPEND: 0.0,
    f"orders / {_EXPOSURE_DAYS} * {_ACTIVE_PROBABILITY}": 0.0,
}
PRIOR_WEIGHT = 1000


def _robust_step(daily_spend: str) -> tuple[str, str]:
    target = "later_spend / follow_up"
    scale = f"(0.1D + abs({_DAILY_SPEND}))"
    return (
        target,
        f"follow_up / hypot({scale}, ({target} - {daily_spend}) * sqrt(follow_up / {HORIZON_DAYS}))",
    )


def predict_spend(
    history: History, cutoff: date | None = None, horizon_days: int = HORIZON_DAYS
) -> Prediction:
    """Fit daily spend on the history up to ``cutoff``, using follow-ups of any length, and scale it to the horizon.

    High spenders and large residuals are downweighted; otherwise a single shared account or catering order
    would dominate the fit. The baseline predicts the median actual spend for every customer.
    """
    cutoff = cutoff or history.before_end(horizon_days)
    training_df = materialize(
        decimals_to_doubles(build_training_examples(history, cutoff, horizon_days))
    )
    daily_spend = fit_irls(training_df, PRIOR, PRIOR_WEIGHT, _robust_step)
    customers = decimals_to_doubles(
        build_customer_features(history, [cutoff], horizon_days)
    )
    scored_df = customers.selectExpr("*", f"follow_up * {daily_spend} AS prediction")
    predictions, metrics = materialize_with_metrics(
        scored_df.selectExpr(
            "user_id",
            "spend AS clv_at_cutoff",
            "later_spend AS actual_spend",
            "greatest(prediction, 0) AS predicted_spend",
        ),
        median="coalesce(approx_percentile(actual_spend, 0.5), 0)",
    )
    errors = predictions.selectExpr(
        "avg(abs(actual_spend - predicted_spend))",
        f"avg(abs(actual_spend - {metrics['median']}D))",
    ).first()
    return Prediction(predictions, {"mean absolute error": Score(*errors)})
