"""Predict the probability that a customer places no order within the churn window."""

from __future__ import annotations

from datetime import date

from tillbook.learning.evaluation import Prediction, Score, compute_roc_auc
from tillbook.learning.features import build_customer_features, build_training_examples
from tillbook.learning.regression import fit_irls
from tillbook.plans.history import History
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Log odds of no visit in the follow-up window, assuming random visits at roughly the customer's historical rate.
_NO_VISIT_LOG_ODDS = "-log(follow_up * order_days / (tenure + 14))"
_COUNT_FEATURES = (
    "missed_visits",
    "order_days - 1",
    "orders_last_month",
    "orders_last_quarter",
)
PRIOR = {_NO_VISIT_LOG_ODDS: 1.0, "1": 0.0} | {
    f"log1p({feature})": 0.0 for feature in _COUNT_FEATURES
}
PRIOR_WEIGHT = 5


def _sigmoid_sql(log_odds: str) -> str:
    return f"(1 / (1 + exp(-{log_odds})))"


def _newton_step(log_odds: str) -> tuple[str, str]:
    variance = (
        f"greatest({_sigmoid_sql(log_odds)} * (1 - {_sigmoid_sql(log_odds)}), 1e-9)"
    )
    return (
        f"{log_odds} + (int(later_orders = 0) - {_sigmoid_sql(log_odds)}) / {variance}",
        variance,
    )


def predict_churn(
    history: History,
    cutoff: date | None = None,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
) -> Prediction:
    """Fit a logistic regression on the history up to ``cutoff`` and score the customers known by then.

    The follow-up length is a feature, so the model can train on windows truncated by the cutoff
    and extrapolate to the full horizon.

    The default cutoff is the latest date with fully observed outcomes. The baselines are the best
    constant prediction for mean squared error, and ranking by idle days for ROC AUC.
    """
    horizon_days = settings.churn_days + 1
    cutoff = cutoff or history.before_end(horizon_days)
    training_df = materialize(build_training_examples(history, cutoff, horizon_days))
    log_odds = fit_irls(training_df, PRIOR, PRIOR_WEIGHT, _newton_step)
    scored_df = build_customer_features(history, [cutoff], horizon_days).selectExpr(
        "*", f"{_sigmoid_sql(log_odds)} AS prediction"
    )
    predictions, errors = materialize_with_metrics(
        scored_df.selectExpr(
            "user_id",
            "days_idle",
            "later_orders = 0 AS churned",
            "prediction AS churn_probability",
        ),
        model="avg(pow(churn_probability - int(churned), 2))",
        baseline="var_pop(int(churned))",
    )
    auc = compute_roc_auc(
        predictions,
        "churned",
        model="round(churn_probability, 4)",
        baseline="days_idle",
    )
    return Prediction(
        predictions,
        {"mean squared error": Score(**errors), "area under the ROC curve": auc},
    )
