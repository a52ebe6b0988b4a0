"""Mapping of gold tables to the plans that build them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import schemas
from tillbook.plans import facts, marts
from tillbook.plans.history import customer_history
from tillbook.plans.snapshot import DEFAULT_SETTINGS, CompactSnapshot, SnapshotSettings
from tillbook.schemas import TableSchema


def order_summaries(
    settings: SnapshotSettings = DEFAULT_SETTINGS,
) -> dict[TableSchema, Callable[[DataFrame], DataFrame]]:
    """Map each gold table that depends only on the order facts to the plan that builds it."""

    def build_snapshot(orders: DataFrame) -> DataFrame:
        return CompactSnapshot.of(customer_history(orders), settings).rows_by_date()

    return {
        schemas.FACT_CUSTOMER_DAILY: build_snapshot,
        schemas.DIM_CUSTOMER: facts.customer_dimension,
        schemas.DIM_RESTAURANT: facts.restaurant_dimension,
        schemas.LOYALTY_IMPACT: marts.loyalty_impact,
        schemas.LOCATION_PERFORMANCE: marts.location_performance,
        schemas.DISCOUNT_EFFECTIVENESS: marts.discount_effectiveness,
    }
