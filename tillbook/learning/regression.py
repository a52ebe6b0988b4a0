"""Low-dimensional regression. Spark aggregates the Gram matrix, and NumPy solves the small linear system.

Unlike Spark's built-in estimators, these accept prior coefficients, so the fit is defined for any number
of rows, and they provide cluster-robust standard errors that allow for multiple rows per customer.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillbook.operators.rows import summarize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 0.02


def weighted_sum_sql(weights: Sequence[float], features: Sequence[str]) -> str:
    """Return SQL for the weighted sum of the feature expressions."""
    return f"({' + '.join(f'({float(weight)}D) * ({feature})' for weight, feature in zip(weights, features))})"


def _compute_gram_matrix(
    df: DataFrame, exprs: Sequence[str], weight: str = "1"
) -> np.ndarray:
    vectors = df.selectExpr(
        f"array({', '.join(f'double({expr})' for expr in exprs)}) AS v",
        f"{weight} AS w",
    )
    sums = {
        f"with_{index}": f"sum(w * value * v[{index}])" for index in range(len(exprs))
    }
    matrix = np.zeros((len(exprs), len(exprs)))
    for index, *products in summarize(
        vectors.selectExpr("*", "posexplode(v) AS (i, value)"), ["i"], **sums
    ).collect():
        matrix[index] = products
    return matrix


def fit_irls(
    df: DataFrame,
    prior: dict[str, float],
    prior_weight: float,
    target_and_weight: Callable[[str], tuple[str, str]],
    max_passes: int = MAX_ITERATIONS,
) -> str:
    """Fit a linear predictor by iteratively reweighted least squares and return it as a SQL expression.

    ``prior`` maps each SQL feature to the coefficient it is regularised towards. ``target_and_weight`` takes
    the name of the current score column and returns SQL for the working response and the row weight.
    """
    features = list(prior)
    prior_coefs = np.array(list(prior.values()), float)
    target, row_weight = target_and_weight("_score")
    coefs = prior_coefs
    for _ in range(max_passes):
        scored_df = df.selectExpr("*", f"{weighted_sum_sql(coefs, features)} AS _score")
        gram = _compute_gram_matrix(scored_df, [*features, target], row_weight)
        regularized_gram = gram[:-1, :-1] + prior_weight * np.eye(len(features))
        step = (
            np.linalg.solve(
                regularized_gram, gram[:-1, -1] + prior_weight * prior_coefs
            )
            - coefs
        )
        coefs = coefs + step / max(1, np.abs(step).max())
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning("the regression had not settled after %d passes", max_passes)
    return weighted_sum_sql(coefs, features)


@dataclass(frozen=True)
class Estimate:
    """SQL expressions for a point estimate and its standard error."""

    value: str
    error: str


def estimate_treatment_effect(
    df: DataFrame,
    outcome: str,
    treatment: str,
    effect_modifiers: Sequence[str],
    controls: Sequence[str],
    cluster: str,
) -> Estimate:
    """Estimate the effect of ``treatment`` on ``outcome`` as a linear function of ``effect_modifiers``, using OLS.

    Standard errors are robust to any dependence between rows in the same ``cluster``. The estimate is null
    unless the treatment varies within more clusters than there are treatment coefficients to fit.
    """
    moderators = ["1", *effect_modifiers]
    features = [
        *(f"({treatment}) * ({moderator})" for moderator in moderators),
        *moderators,
        *controls,
    ]
    gram = _compute_gram_matrix(df, [*features, outcome])
    gram_inv = np.linalg.pinv(gram[:-1, :-1], 1e-12, hermitian=True)
    coefs = gram_inv @ gram[:-1, -1]

    residuals = df.selectExpr(
        "*", f"{outcome} - {weighted_sum_sql(coefs, features)} AS _residual"
    )
    scores = {
        f"score_{index}": f"sum(_residual * ({feature}))"
        for index, feature in enumerate(features)
    }
    clusters = summarize(
        residuals,
        [cluster],
        **scores,
        varies=f"int(min({treatment}) < max({treatment}))",
    )
    score_gram = _compute_gram_matrix(clusters, [*scores, "varies"])
    num_informative = score_gram[-1, -1]
    if num_informative <= len(moderators):
        return Estimate("double(NULL)", "double(NULL)")
    covariance = (
        gram_inv
        @ score_gram[:-1, :-1]
        @ gram_inv
        * num_informative
        / (num_informative - len(moderators))
    )
    variance = " + ".join(
        f"({term}) * {weighted_sum_sql(row, moderators)}"
        for term, row in zip(moderators, covariance)
    )
    return Estimate(
        weighted_sum_sql(coefs, moderators), f"sqrt(greatest({variance}, 0))"
    )
