"""Reports on customer behaviour over time.

Window functions run over one customer's daily rows, or over one row per calendar day, so window size
does not grow with order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal, month_index
from tillbook.operators.components import connected_components
from tillbook.operators.rows import summarize
from tillbook.operators.spans import explode_days, fill_missing_days
from tillbook.plans import snapshot
from tillbook.plans.history import History
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.sources.scratch import materialize

CHURN_METRICS = (
    "days_since_last_order",
    "mean_gap_days",
    "spend_change_pct",
    "frequency_trailing",
    "monetary_trailing",
)
LOYALTY_WINDOW_DAYS = 90

_CUSTOMER_WINDOW = "OVER (PARTITION BY user_id ORDER BY order_date)"


def with_next_order_date(daily_activity: DataFrame) -> DataFrame:
    """Add each customer's ``next_order_date``. Input rows must be unique by customer and ``order_date``."""
    return daily_activity.selectExpr(
        "*", f"lead(order_date) {_CUSTOMER_WINDOW} AS next_order_date"
    )


def calendar_activity(history: History, calendar: DataFrame) -> DataFrame:
    """Return each customer's order count and spend for every business calendar date since their first order."""
    period = history.period
    daily_activity = fill_missing_days(
        history.days, ["user_id"], "order_date", ["orders", "net_revenue"], period.last
    )
    calendar_dates = calendar.selectExpr("date_key AS order_date").filter(
        f"order_date BETWEEN {date_literal(period.first)} AND {date_literal(period.last)}"
    )
    return daily_activity.join(
        period.broadcast(calendar_dates), "order_date", "left_semi"
    ).selectExpr(
        "user_id",
        "order_date AS snapshot_date",
        "orders AS daily_order_count",
        "net_revenue AS daily_net_revenue",
    )


def recency(
    visits: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each customer's days since last order and churn flag as of the last day. Requires no price data."""
    days_inactive = f"datediff({date_literal(visits.period.last)}, max(order_date))"
    return summarize(
        visits.days,
        ["user_id"],
        days_since_last_order=days_inactive,
        churn_risk=f"{days_inactive} > {settings.churn_days}",
    )


def loyalty_profile(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate customer count, value, frequency and recency by current segment and loyalty membership."""
    return summarize(
        snapshot.snapshot_as_of(
            history, settings=settings, is_loyalty_member="bool_or(is_loyalty)"
        ),
        ["rfm_segment", "is_loyalty_member"],
        customers="count(*)",
        total_clv="sum(clv_to_date)",
        avg_frequency="avg(frequency_trailing)",
        avg_monetary="CAST(sum(monetary_trailing) AS double) / count(*)",
        avg_days_idle="avg(days_since_last_order)",
        at_risk_customers="count_if(churn_risk)",
    )


def order_intervals(visits: History) -> DataFrame:
    """Summarize the gaps between each customer's order dates, along with the days since their last order."""
    return summarize(
        visits.days.selectExpr(
            "*", f"datediff(order_date, lag(order_date) {_CUSTOMER_WINDOW}) AS gap"
        ),
        ["user_id"],
        order_days="count(*)",
        mean_gap_days="avg(gap)",
        median_gap_days="median(gap)",
        max_gap_days="max(gap)",
        days_since_last_order=f"datediff({date_literal(visits.period.last)}, max(order_date))",
    )


def churn_correlations(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each metric's mean by churn flag and its Pearson correlation with the flag."""
    mean_gap = "try_divide(datediff(max(order_date), min(order_date)), count(*) - 1)"
    latest_metrics = snapshot.metrics_as_of(
        history, settings=settings, mean_gap_days=mean_gap
    ).selectExpr(
        "churn_risk",
        *(f"CAST({metric} AS double) AS {metric}" for metric in CHURN_METRICS),
    )

    def build_stats_expr(metric: str) -> str:
        flag = f"IF({metric} IS NOT NULL, CAST(churn_risk AS int), NULL)"
        pearson = f"try_divide(covar_pop({metric}, {flag}), stddev_pop({metric}) * stddev_pop({flag}))"
        return f"""named_struct(
            'metric', '{metric}',
            'customers', count({metric}),
            'mean_at_risk', avg({metric}) FILTER (WHERE churn_risk),
            'mean_not_at_risk', avg({metric}) FILTER (WHERE NOT churn_risk),
            'correlation', IF(min({metric}) < max({metric}) AND min({flag}) < max({flag}), {pearson}, NULL))"""

    return latest_metrics.selectExpr(
        f"inline(array({', '.join(map(build_stats_expr, CHURN_METRICS))}))"
    )


def churn_events(
    daily_activity: DataFrame,
    end_date: date,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the customer's last activity row before each churn alert, with the ``alert_date`` it was triggered on."""
    return (
        with_next_order_date(daily_activity)
        .selectExpr(
            "*", f"date_add(order_date, {settings.churn_days + 1}) AS alert_date"
        )
        .filter(
            f"alert_date <= {date_literal(end_date)} AND (next_order_date <= alert_date) IS NOT TRUE"
        )
    )


def churn_trend(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily at-risk customers and CLV as running totals of acquisition, churn and win-back events."""
    end_date = history.period.last
    daily_activity = with_next_order_date(history.days).selectExpr(
        "*",
        f"lag(order_date) {_CUSTOMER_WINDOW} IS NULL AS is_first",
        f"sum(net_revenue) {_CUSTOMER_WINDOW} AS clv",
        f"date_add(order_date, {settings.churn_days + 1}) AS alert_date",
    )
    events = daily_activity.selectExpr(
        """stack(3,
            is_first, order_date, 1, 0,
            (next_order_date <= alert_date) IS NOT TRUE, alert_date, 0, 1,
            next_order_date > alert_date, next_order_date, 0, -1) AS (happens, day, joins, risk)""",
        "clv",
    )
    aggregations = {
        "joined": "sum(joins)",
        "newly_at_risk": "count_if(risk = 1)",
        "won_back": "count_if(risk = -1)",
        "value": "sum(risk * clv)",
    }
    daily_changes = summarize(
        events.filter(f"happens AND day <= {date_literal(end_date)}"),
        ["day"],
        **aggregations,
    )
    return fill_missing_days(
        daily_changes, [], "day", list(aggregations), end_date
    ).selectExpr(
        "day AS snapshot_date",
        "sum(joined) OVER (ORDER BY day) AS customers",
        "sum(newly_at_risk - won_back) OVER (ORDER BY day) AS at_risk_customers",
        "sum(value) OVER (ORDER BY day) AS clv_at_risk",
        "newly_at_risk",
        "won_back",
    )


def segment_spans(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and CLV tier.

    While a customer's metrics are constant, only a threshold change can alter their tiers. Each day is
    therefore scored against both its own thresholds and the previous day's, and only the days on
    which the two results differ, or the metrics change, are shuffled.
    """
    period = history.period
    spans = materialize(
        snapshot.build_metric_spans(history, settings).drop(
            "spend_change_pct", "monetary_trailing"
        )
    )
    thresholds = snapshot.tier_thresholds(spans, period).selectExpr(
        "*", "lag(thresholds) OVER (ORDER BY snapshot_date) AS day_before"
    )

    def build_scoring_exprs(thresholds_column: str) -> tuple[str, str]:
        tier_exprs = snapshot.tier_expressions(thresholds_column)
        return snapshot.segment_expression(tier_exprs), tier_exprs["clv_tier"]

    (segment, tier), (prev_segment, prev_tier) = build_scoring_exprs(
        "thresholds"
    ), build_scoring_exprs("day_before")
    change_points = (
        explode_days(spans, "snapshot_date")
        .join(period.broadcast(thresholds), "snapshot_date")
        .filter(
            f"snapshot_date = valid_from OR {tier} <> {prev_tier} OR {segment} <> {prev_segment}"
        )
        .selectExpr(
            "user_id",
            "snapshot_date",
            f"struct({segment} AS rfm_segment, {tier} AS clv_tier) AS grade",
        )
    )
    customer_window = "OVER (PARTITION BY user_id ORDER BY snapshot_date)"
    return (
        change_points.selectExpr(
            "*", f"grade <=> lag(grade) {customer_window} AS continues"
        )
        .filter("NOT continues")
        .selectExpr("*", f"lead(snapshot_date) {customer_window} AS next_start")
        .selectExpr(
            "user_id",
            "snapshot_date AS valid_from",
            f"coalesce(date_sub(next_start, 1), {date_literal(period.last)}) AS valid_to",
            "grade.*",
            "next_start IS NULL AS is_current",
        )
    )


def monthly_transitions(
    history: History, settings: SnapshotSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate segment transitions between consecutive month ends. Only month-end rows are generated and scored."""
    month_ends_in_span = (
        f"{month_index('date_add(valid_to, 1)')} - {month_index('valid_from')}"
    )
    month_ends = (
        snapshot.build_metric_spans(history, settings)
        .filter("last_day(valid_from) <= valid_to")
        .selectExpr("*", f"explode(sequence(0, {month_ends_in_span} - 1)) AS months")
        .selectExpr(
            "user_id",
            "last_day(add_months(valid_from, months)) AS snapshot_date",
            *snapshot.TIER_MEASURES.values(),
        )
    )
    transitions = snapshot.with_tiers_and_segment(
        month_ends, history.period
    ).selectExpr(
        "*",
        "lag(rfm_segment, 1, 'Absent') OVER (PARTITION BY user_id ORDER BY snapshot_date) AS from_segment",
    )
    return summarize(
        transitions,
        ["snapshot_date AS month_end", "from_segment", "rfm_segment AS to_segment"],
        customers="count(*)",
        total_clv="sum(clv_to_date)",
    )


def cohort_curves(history: History) -> DataFrame:
    """Compute retention and CLV per customer by first-order month and month offset, including inactive months."""
    monthly_revenue = summarize(
        history.days,
        ["user_id", "trunc(order_date, 'month') AS month"],
        net="sum(net_revenue)",
    )
    cohort_activity = summarize(
        monthly_revenue.selectExpr(
            "*", "min(month) OVER (PARTITION BY user_id) AS cohort_month"
        ),
        [
            "cohort_month",
            f"{month_index('month')} - {month_index('cohort_month')} AS active_offset",
        ],
        customers="count(*)",
        net="sum(net)",
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY active_offset)"
    last_offset = f"{month_index(date_literal(history.period.last))} - {month_index('cohort_month')}"
    return (
        cohort_activity.selectExpr(
            "*",
            f"first(customers) {cohort_window} AS cohort_size",
            f"sum(net) {cohort_window} AS value",
            f"coalesce(lead(active_offset) {cohort_window} - 1, {last_offset}) AS idle_through",
        )
        .selectExpr(
            "*", "explode(sequence(active_offset, idle_through)) AS month_offset"
        )
        .selectExpr(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "IF(month_offset = active_offset, customers, 0) AS active_customers",
            "IF(month_offset = active_offset, net, 0) AS net_revenue",
            "CAST(value AS double) / cohort_size AS clv_per_customer",
        )
    )


def loyalty_pre_post_comparison(
    history: History, window_days: int = LOYALTY_WINDOW_DAYS
) -> DataFrame:
    """Compare orders and spend before and after the first loyalty order, for members with both windows complete."""
    customer_window = "OVER (PARTITION BY user_id)"
    member_activity = (
        history.days.selectExpr(
            "*",
            f"min(IF(is_loyalty, order_date, NULL)) {customer_window} AS joined_on",
            f"min(order_date) {customer_window} AS first_order",
        )
        .filter(f"datediff(joined_on, first_order) >= {window_days}")
        .filter(f"joined_on <= {date_literal(history.before_end(window_days))}")
        .selectExpr("*", "datediff(order_date, joined_on) AS offset")
    )
    in_pre_window = f"offset BETWEEN -{window_days} AND -1"
    in_post_window = f"offset BETWEEN 1 AND {window_days}"
    return summarize(
        member_activity,
        ["user_id", "joined_on"],
        orders_before=f"sum(IF({in_pre_window}, orders, 0))",
        net_before=f"sum(IF({in_pre_window}, net_revenue, 0))",
        orders_after=f"sum(IF({in_post_window}, orders, 0))",
        net_after=f"sum(IF({in_post_window}, net_revenue, 0))",
    )


def card_groups(priced_lines: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of accounts linked by shared loyalty cards."""
    customer_card_revenue = materialize(
        summarize(
            priced_lines,
            ["user_id AS member", "printed_card_number AS link"],
            net="sum(net_revenue)",
        )
    )
    edges = customer_card_revenue.filter("link IS NOT NULL").select("member", "link")
    # Assign each card to a single holder so that a group's distinct card count is a simple sum.
    card_assignments = summarize(
        edges, ["link"], member="min(member)", cards="1L"
    ).drop("link")
    customer_totals = summarize(
        customer_card_revenue.drop("link").unionByName(
            card_assignments, allowMissingColumns=True
        ),
        ["member"],
        net="sum(net)",
        cards="count(cards)",
    )
    labelled_customers = materialize(
        customer_totals.join(connected_components(edges), "member", "left").selectExpr(
            "member AS user_id", "coalesce(label, member) AS label", "net", "cards"
        )
    )
    group_totals = summarize(
        labelled_customers,
        ["label"],
        group_id="min(user_id)",
        group_customers="count(*)",
        group_cards="sum(cards)",
        group_net_revenue="sum(net)",
    )
    return (
        labelled_customers.select("user_id", "label")
        .join(materialize(group_totals), "label")
        .drop("label")
    )
