"""Entry points that fit each model on a folder of raw tables. Holdout metrics are logged and persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.money import decimals_to_doubles
from tillbook.learning.baskets import mine_frequent_item_sets
from tillbook.learning.churn import predict_churn
from tillbook.learning.clusters import cluster_customers
from tillbook.learning.demand import forecast_demand
from tillbook.learning.recommendations import recommend_items
from tillbook.learning.spend import predict_spend
from tillbook.learning.trial import estimate_offer_effects
from tillbook.learning.uplift import estimate_discount_effects
from tillbook.plans.model import OrderModel


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find combinations of menu items that are frequently ordered together."""
    return mine_frequent_item_sets(OrderModel(spark, folder).lines)


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into four clusters for comparison with the rule-based segments."""
    return decimals_to_doubles(cluster_customers(OrderModel(spark, folder).history))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's probability of being flagged as churned in 46 days, holding out the last 46 days."""
    return predict_churn(OrderModel(spark, folder).history).reported("churn")


def future_spend_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's net spend over 90 days, holding out the last 90 days."""
    return predict_spend(OrderModel(spark, folder).history).reported("spend")


def location_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each restaurant's daily orders four weeks ahead, holding out the last four weeks."""
    model = OrderModel(spark, folder)
    return forecast_demand(model.order_headers, model.calendar).reported("demand")


def menu_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five items each customer has not purchased, holding out the last 90 days."""
    return recommend_items(OrderModel(spark, folder).lines).reported("recommendations")


def discount_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's uplift in orders and net revenue from discounts."""
    return estimate_discount_effects(OrderModel(spark, folder).orders)


def promotion_trial_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's uplift in orders and net revenue from an offer, using the randomised trial."""
    model = OrderModel(spark, folder)
    return estimate_offer_effects(
        model.orders,
        model.raw(schemas.PROMOTION_OFFERS),
        model.raw(schemas.PROMOTION_ORDERS),
    )
