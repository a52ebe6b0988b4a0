"""The daily customer snapshot: lifetime value, recency, frequency, spend trend, tiers, segment and churn flag.

The table has one row per customer and day, but a customer's metrics change only on an order date and
when that order leaves a lookback window. Metrics are therefore computed as spans (validity intervals)
between those events. A tier depends on other customers only through two thresholds per day, which are
also derived from the spans. The daily rows are generated last and are never shuffled or windowed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.functions.money import rounded_ratio
from tillbook.operators.ranking import daily_order_statistics
from tillbook.operators.rows import summarize
from tillbook.operators.spans import (
    Period,
    explode_days,
    repartition_by_day_blocks,
    running_spans,
)
from tillbook.plans.history import History
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class SnapshotSettings:
    """The trailing window covers the snapshot date and the preceding ``lookback_days``; the prior window covers
    the ``lookback_days`` before that. A customer is at risk after more than ``churn_days`` days of inactivity.
    """

    lookback_days: int = 180
    churn_days: int = 45

    def __post_init__(self) -> None:
        if self.lookback_days < 0 or self.churn_days < 0:
            raise ValueError("lookback_days and churn_days cannot be negative")


DEFAULT_SETTINGS = SnapshotSettings()

# High: at most 20% of the other customers rank strictly higher. Medium: at most 80%. Ties share a tier.
TIER_POSITIONS = {
    "high": "(population - 1) * 20 DIV 100",
    "medium": "(population - 1) * 80 DIV 100",
}
# Maps each tier column to the measure it scores. Higher values are better.
TIER_MEASURES = {
    "clv_tier": "clv_to_date",
    "recency_score": "last_order_day",
    "frequency_score": "frequency_trailing",
}
# Required tiers for each segment. All other customers default to REGULAR.
SEGMENTS = {
    "VIP": {"recency_score": "High", "frequency_score": "High", "clv_tier": "High"},
    "New Customer": {"recency_score": "High", "frequency_score": "Low"},
    "Churn Risk": {"recency_score": "Low", "frequency_score": "Low"},
}
REGULAR = "Regular"

_SPEND_CHANGE = rounded_ratio(
    "100 * (monetary_trailing - monetary_prior)", "monetary_prior", 1
)


def _with_spend_change(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "* EXCEPT (monetary_prior)", f"{_SPEND_CHANGE} AS spend_change_pct"
    )


def build_metric_spans(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each customer's metrics as spans, from their first order to the end of the history.

    ``last_order_day`` is in days since the Unix epoch; unlike days since the last order, it is constant within a span.
    """
    trailing_expiry_days = settings.lookback_days + 1
    prior_expiry_days = 2 * settings.lookback_days + 1
    events = history.days.repartition("user_id").selectExpr(
        "*",
        f"""stack(3,
            order_date, 1, 1, 0,
            date_add(order_date, {trailing_expiry_days}), 0, -1, 1,
            date_add(order_date, {prior_expiry_days}), 0, 0, -1) AS (day, to_date, to_trailing, to_prior)""",
    )
    spans = running_spans(
        events,
        ["user_id"],
        history.period.last,
        last_order_day="max(unix_date(order_date))",
        orders_to_date="sum(to_date * orders)",
        clv_to_date="sum(to_date * net_revenue)",
        frequency_trailing="sum(to_trailing * orders)",
        monetary_trailing="sum(to_trailing * net_revenue)",
        monetary_prior="sum(to_prior * net_revenue)",
    )
    return _with_spend_change(spans)


def _with_recency(df: DataFrame, settings: SnapshotSettings) -> DataFrame:
    days_inactive = "unix_date(snapshot_date) - last_order_day"
    return df.selectExpr(
        "*",
        f"{days_inactive} AS days_since_last_order",
        f"{days_inactive} > {settings.churn_days} AS churn_risk",
    )


def metrics_as_of(
    history: History,
    day: date | None = None,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    **extra_aggregations: str,
) -> DataFrame:
    """Compute metrics as of ``day`` (default: the last day) in a single aggregation, without tiers or segment.

    ``extra_aggregations`` maps additional output columns to SQL aggregates over each customer's history to date.
    """
    day = day or history.period.last
    as_of_date = date_literal(day)
    lookback = settings.lookback_days
    metrics = summarize(
        history.through(day).days.selectExpr(
            "*", f"datediff({as_of_date}, order_date) AS age"
        ),
        ["user_id"],
        last_order_day="max(unix_date(order_date))",
        orders_to_date="sum(orders)",
        clv_to_date="sum(net_revenue)",
        frequency_trailing=f"sum(IF(age <= {lookback}, orders, 0))",
        monetary_trailing=f"sum(IF(age <= {lookback}, net_revenue, 0))",
        monetary_prior=f"sum(IF(age > {lookback} AND age <= {2 * lookback}, net_revenue, 0))",
        snapshot_date=as_of_date,
        **extra_aggregations,
    )
    return _with_recency(_with_spend_change(metrics), settings)


def tier_thresholds(spans: DataFrame, period: Period) -> DataFrame:
    """Compute each measure's minimum value for the High and Medium tiers per ``snapshot_date``."""
    amount_column, *count_columns = TIER_MEASURES.values()
    thresholds = daily_order_statistics(
        spans, period, TIER_POSITIONS, amount_column, count_columns
    )
    struct_fields = ", ".join(
        f"{measure}_{tier}"
        for measure in TIER_MEASURES.values()
        for tier in TIER_POSITIONS
    )
    return thresholds.selectExpr(
        "day AS snapshot_date", f"struct({struct_fields}) AS thresholds"
    )


def tier_expressions(thresholds_column: str) -> dict[str, str]:
    """Build the SQL expression for each tier column from a struct column of thresholds."""
    return {
        tier: f"CASE WHEN {measure} >= {thresholds_column}.{measure}_high THEN 'High' "
        f"WHEN {measure} >= {thresholds_column}.{measure}_medium THEN 'Medium' ELSE 'Low' END"
        for tier, measure in TIER_MEASURES.items()
    }


def segment_expression(tier_exprs: Mapping[str, str]) -> str:
    """Build the SQL expression for the RFM segment from the tier expressions."""
    branches = (
        "WHEN "
        + " AND ".join(
            f"{tier_exprs[tier]} = '{level}'" for tier, level in criteria.items()
        )
        + f" THEN '{segment}'"
        for segment, criteria in SEGMENTS.items()
    )
    return f"CASE {' '.join(branches)} ELSE '{REGULAR}' END"


def _with_tiers(df: DataFrame, thresholds: DataFrame, period: Period) -> DataFrame:
    tier_exprs = (
        f"{sql} AS {tier}" for tier, sql in tier_expressions("thresholds").items()
    )
    return (
        df.join(period.broadcast(thresholds), "snapshot_date", "left")
        .selectExpr(*df.columns, *tier_exprs)
        .selectExpr(
            "*",
            f"{segment_expression({tier: tier for tier in TIER_MEASURES})} AS rfm_segment",
        )
    )


def with_tiers_and_segment(metrics: DataFrame, period: Period) -> DataFrame:
    """Add tiers and segment to ``metrics``, which must cover all customers on each of its dates in ``period``."""
    materialized = materialize(metrics)
    spans = materialized.selectExpr(
        "*", "snapshot_date AS valid_from", "snapshot_date AS valid_to"
    )
    return _with_tiers(materialized, tier_thresholds(spans, period), period)


def snapshot_as_of(
    history: History,
    day: date | None = None,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    **extra_aggregations: str,
) -> DataFrame:
    """Return the snapshot as of ``day`` (default: the last day) without computing any other day."""
    day = day or history.period.last
    return with_tiers_and_segment(
        metrics_as_of(history, day, settings, **extra_aggregations), Period(day, day)
    )


@dataclass(frozen=True)
class CompactSnapshot:
    """Materialized spans and daily thresholds from which the snapshot rows for ``period`` are generated."""

    spans: DataFrame
    thresholds: DataFrame
    period: Period
    settings: SnapshotSettings

    @classmethod
    def of(
        cls,
        history: History,
        settings: SnapshotSettings = DEFAULT_SETTINGS,
        start_date: date | None = None,
    ) -> CompactSnapshot:
        """Build the compact snapshot for the full history, or from ``start_date`` onward if given."""
        period = Period(
            max(start_date or date.min, history.period.first), history.period.last
        )
        period_start = date_literal(period.first)
        spans = materialize(
            build_metric_spans(history, settings)
            .filter(f"valid_to >= {period_start}")
            .selectExpr(
                "* EXCEPT (valid_from)",
                f"greatest(valid_from, {period_start}) AS valid_from",
            )
        )
        return cls(spans, materialize(tier_thresholds(spans, period)), period, settings)

    def _graded(self, daily_metrics: DataFrame) -> DataFrame:
        return _with_tiers(
            _with_recency(daily_metrics, self.settings), self.thresholds, self.period
        )

    def rows(self) -> DataFrame:
        """Return one row per customer and day."""
        return self._graded(explode_days(self.spans, "snapshot_date"))

    def rows_by_date(self) -> DataFrame:
        """Return one row per customer and day, clustered for a date-partitioned write."""
        return self._graded(
            explode_days(
                repartition_by_day_blocks(self.spans, "user_id"), "snapshot_date"
            )
        )

    def unshared_rows(self, new: CompactSnapshot) -> tuple[DataFrame, DataFrame]:
        """Return the rows of this snapshot and of ``new``, excluding days where both the span and tiers match."""
        all_spans = self.spans.selectExpr("*", "valid_to AS old_to").unionByName(
            new.spans.selectExpr("*", "valid_to AS new_to"), allowMissingColumns=True
        )
        group_keys = [name for name in self.spans.columns if name != "valid_to"]
        merged_spans = summarize(
            all_spans,
            group_keys,
            valid_to="max(valid_to)",
            old_to="max(old_to)",
            new_to="max(new_to)",
        )
        daily_metrics = explode_days(materialize(merged_spans), "snapshot_date")
        for snapshot, name in (self, "old_limits"), (new, "new_limits"):
            thresholds = snapshot.thresholds.withColumnRenamed("thresholds", name)
            daily_metrics = daily_metrics.join(
                snapshot.period.broadcast(thresholds), "snapshot_date", "left"
            )
        tier_pairs = zip(
            tier_expressions("old_limits").values(),
            tier_expressions("new_limits").values(),
        )
        match_conditions = [
            "snapshot_date <= old_to",
            "snapshot_date <= new_to",
            *map(" = ".join, tier_pairs),
        ]
        unmatched = daily_metrics.filter(
            f"({' AND '.join(match_conditions)}) IS NOT TRUE"
        )
        old_rows, new_rows = (
            unmatched.filter(f"snapshot_date <= {end_column}")
            for end_column in ("old_to", "new_to")
        )
        return self._graded(old_rows), new._graded(new_rows)


def daily_snapshot(
    history: History,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    start_date: date | None = None,
) -> DataFrame:
    """Return the daily snapshot for the full history, or from ``start_date`` onward if given."""
    return CompactSnapshot.of(history, settings, start_date).rows()
