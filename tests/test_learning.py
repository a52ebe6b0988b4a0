"""Tests for the ML models, using brute-force references where available and holdout metrics otherwise."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql_definition
from tests.rows import day_at, frame, line, values, write_tables
from tillbook.learning import queries
from tillbook.learning.churn import predict_churn
from tillbook.learning.clusters import cluster_customers
from tillbook.learning.demand import forecast_demand
from tillbook.learning.evaluation import Prediction, Score, read_quality_metrics
from tillbook.learning.recommendations import recommend_items
from tillbook.learning.spend import predict_spend
from tillbook.learning.trial import estimate_offer_effects
from tillbook.learning.uplift import estimate_discount_effects
from tillbook.plans.history import customer_history
from tillbook.plans.model import OrderModel
from tillbook.plans.silver import LINES
from tillbook.schemas import PROMOTION_OFFERS, PROMOTION_ORDERS
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import create_literal_df

MODELS = (
    queries.churn_prediction,
    queries.customer_clusters,
    queries.discount_uplift,
    queries.frequent_item_sets,
    queries.future_spend_prediction,
    queries.location_demand_forecast,
    queries.menu_recommendations,
)


@pytest.fixture(scope="module")
def model(spark, test_data) -> OrderModel:
    return OrderModel(spark, str(test_data / "sf0.01"))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        + 1
    ) / 2


def split_orders_at_cutoff(
    data_dir: str, holdout_days: int
) -> tuple[pd.DataFrame, pd.DataFrame, date]:
    orders = run_sql_definition(data_dir, "fact_order").to_pandas()
    cutoff = orders.order_date.max() - timedelta(holdout_days)
    return (
        orders[orders.order_date <= cutoff],
        orders[orders.order_date > cutoff],
        cutoff,
    )


def test_models_beat_baselines_without_a_full_training_horizon(spark, test_data):
    orders = materialize(OrderModel(spark, str(test_data / "sf0.1")).orders)
    ((last_day,),) = values(orders, "max(order_date)")
    churn, spend = (
        predict(
            customer_history(
                orders.where(orders.order_date > last_day - timedelta(days))
            )
        ).quality
        for predict, days in ((predict_churn, 90), (predict_spend, 170))
    )
    assert churn["mean squared error"].model < churn["mean squared error"].baseline
    assert (
        churn["area under the ROC curve"].model
        >= churn["area under the ROC curve"].baseline - 0.05
    )
    assert (
        spend["mean absolute error"].model
        <= 0.9 * spend["mean absolute error"].baseline
    )


def test_reported_quality_metrics_are_persisted(spark):
    Prediction(
        spark.range(1), {"error": Score(0.5, 2), "area": Score(None, None)}
    ).reported("example")
    metrics_df = read_quality_metrics(spark).where(
        "name = 'example' AND scored_at IS NOT NULL"
    )
    assert values(metrics_df, "metric", "model", "baseline") == [
        ("area", None, None),
        ("error", 0.5, 2),
    ]


def test_logs_warning_when_item_or_iteration_limit_is_reached(spark, sample, caplog):
    sample_model = OrderModel(spark, sample)
    recommend_items(sample_model.lines, max_passes=1, max_taste_items=20)
    cluster_customers(sample_model.history, max_passes=0)
    assert [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ] == [
        "only the 20 most bought items shape the tastes",
        "the tastes had not settled after 1 passes",
        "the clusters had not settled after 0 passes",
    ]


def test_recommends_lower_ranked_items_when_top_items_were_already_purchased(spark):
    purchases = {"keen": range(11), "also": range(9), "picky": [0], "odd": [11, 12]}
    rows = [
        line(f"{user}{item}", user_id=user, item_name=f"d{item}")
        for user in purchases
        for item in purchases[user]
    ]
    recommendations = values(
        recommend_items(
            LINES.clean(frame(spark, LINES.raw, rows)), day_at(0), depth=2
        ).rows
    )
    assert Counter(user for user, _, _ in recommendations) == {
        "keen": 2,
        "also": 4,
        "picky": 5,
        "odd": 5,
    }
    assert {item for user, _, item in recommendations if user == "keen"} == {
        "d11",
        "d12",
    }


@pytest.mark.parametrize("name", ["churn", "spend", "demand", "offers"])
def test_orders_after_cutoff_do_not_leak_into_predictions(spark, sample, name):
    sample_model = OrderModel(spark, sample)
    cutoff = date(2025, 3, 1)
    input_df, predict, prediction_column = {
        "churn": (
            sample_model.orders,
            lambda df: predict_churn(customer_history(df), cutoff),
            "churn_probability",
        ),
        "spend": (
            sample_model.orders,
            lambda df: predict_spend(customer_history(df), cutoff),
            "predicted_spend",
        ),
        "demand": (
            sample_model.orders,
            lambda df: forecast_demand(df, sample_model.calendar, cutoff),
            "predicted_orders",
        ),
        "offers": (
            sample_model.lines,
            lambda df: recommend_items(df, cutoff),
            "item_name",
        ),
    }[name]

    def collect_predictions(df) -> list:
        predictions_df = predict(df).rows
        return [
            row[-1]
            for row in values(
                predictions_df, *predictions_df.columns[:2], prediction_column
            )
        ]

    input_df = materialize(input_df)
    assert collect_predictions(input_df) == pytest.approx(
        collect_predictions(input_df.where(input_df.order_date <= cutoff))
    )


def simulate_orders(spark, member_effect: float, non_member_effect: float):
    """Generate synthetic orders where a discount causes an extra order with the given probability.

    Frequent customers receive more discounts, so order rate is a confounder.
    """
    rng, orders = Random(5), []
    for customer in range(2500):
        order_rate, is_member = rng.uniform(0.02, 0.12), customer % 2 == 1
        effect = member_effect if is_member else non_member_effect
        order_offsets = [offset for offset in range(300) if rng.random() < order_rate]
        for offset in order_offsets:
            discounted = rng.random() < 0.05 + 2 * order_rate
            orders.append((str(customer), day_at(offset), discounted, is_member))
            if (
                discounted
                and rng.random() < effect
                and (extra_offset := offset + rng.randint(1, 28)) < 300
            ):
                order_offsets.append(extra_offset)
    orders_df = create_literal_df(
        spark,
        orders,
        "user_id string, order_date date, has_discount boolean, is_loyalty boolean",
    )
    measure_exprs = (
        "1 AS lineitem_count",
        "20 AS gross_revenue",
        "20 - int(has_discount) AS net_revenue",
    )
    return materialize(orders_df.selectExpr("*", *measure_exprs))


def get_flagged_rates_by_membership(effects_df) -> tuple[float, float]:
    (rates,) = values(
        effects_df,
        *(
            f"avg(int(worth_targeting)) FILTER (WHERE user_id % 2 = {parity})"
            for parity in (1, 0)
        ),
    )
    return rates


def test_placebo_discounts_have_low_false_positive_rate(spark, model):
    orders = materialize(model.orders.drop("has_discount", "gross_revenue"))

    def compute_flagged_rate(seed: int) -> float:
        placebo_exprs = (
            f"pmod(xxhash64({seed}, order_id), 5) = 0 AS has_discount",
            "net_revenue AS gross_revenue",
        )
        return values(
            estimate_discount_effects(orders.selectExpr("*", *placebo_exprs)),
            "avg(int(worth_targeting))",
        )[0][0]

    assert (
        np.mean(
            run_concurrently(
                spark, *(partial(compute_flagged_rate, seed) for seed in range(5))
            )
        )
        <= 0.05
    )


def test_uplift_targets_only_the_discount_responsive_group(spark):
    member_rate, non_member_rate = get_flagged_rates_by_membership(
        estimate_discount_effects(simulate_orders(spark, 0.8, 0))
    )
    assert member_rate >= 0.9
    assert non_member_rate <= 0.05


def test_randomized_trial_estimates_treatment_effect_and_identifies_responders(spark):
    rng, offers, sales = Random(6), [], []
    for customer in range(2500):
        for start in range(400, 484, 14):
            offered = rng.random() < 0.5
            offer_period = {"starts_on": day_at(start), "ends_on": day_at(start + 13)}
            offers += [
                offer_period | {"user_id": f" {customer} ", "offered": offered}
            ] * rng.choice([1, 1, 2])
            order_offsets = [start] * rng.randrange(3) + [start + 13] * (
                offered and customer % 2
            )
            order_fields = {"user_id": str(customer), "net_revenue": 20 - 4 * offered}
            sales += [
                order_fields | {"order_date": day_at(offset)}
                for offset in order_offsets
            ]
    offers += [
        offers[0] | {"user_id": None},
        offers[0] | {"offered": None, "ends_on": day_at(999)},
    ]
    trial_dfs = frame(spark, PROMOTION_OFFERS, offers), frame(
        spark, PROMOTION_ORDERS, [*sales, {}, {"user_id": "1"}]
    )
    effects_df = materialize(
        estimate_offer_effects(simulate_orders(spark, 0, 0), *trial_dfs)
    )
    member_rate, non_member_rate = get_flagged_rates_by_membership(effects_df)
    assert member_rate >= 0.9
    assert non_member_rate <= 0.05
    assert values(effects_df, "avg(extra_orders)", "avg(extra_net_revenue) / 20") == [
        pytest.approx((0.5, 0.2), abs=0.05)
    ]


@pytest.mark.parametrize("effect", [0, 0.8])
def test_uplift_recovers_simulated_effect_despite_confounding_by_order_rate(
    spark, effect
):
    ((orders_per_discount, revenue_per_discount),) = values(
        estimate_discount_effects(simulate_orders(spark, effect, effect)),
        "sum(extra_orders) / sum(discounted_visits)",
        "sum(extra_net_revenue) / sum(discounted_visits)",
    )
    assert orders_per_discount == pytest.approx(effect, abs=0.15)
    assert revenue_per_discount == pytest.approx(20 * effect - 1, abs=3)


@pytest.mark.parametrize("query", MODELS)
def test_models_handle_empty_minimal_and_edge_case_inputs(
    spark, empty, awkward, tmp_path, query
):
    minimal_dir = write_tables(
        tmp_path, {LINES.raw: [line("a", "a", 0), line("b", "b", 200, user_id="u2")]}
    )

    def fit(data_dir: str) -> pd.DataFrame:
        return query(spark, data_dir).toPandas()

    empty_result, minimal_result, edge_case_result = run_concurrently(
        spark, *(partial(fit, data_dir) for data_dir in (empty, minimal_dir, awkward))
    )
    assert empty_result.empty
    assert (
        list(empty_result.columns)
        == list(minimal_result.columns)
        == list(edge_case_result.columns)
    )
    assert len(edge_case_result)
    assert np.isfinite(edge_case_result.select_dtypes("number")).all(axis=None)
    assert query is queries.discount_uplift or minimal_result.notna().all(axis=None)
