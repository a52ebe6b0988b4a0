"""Boundary tests for reports against hand-calculated results. Day 0 is Monday, 1 January 2024."""

from __future__ import annotations

from datetime import date

import pytest

from tests.rows import make_calendar_row, day_at, line, option, values, write_tables
from tillbook import schemas
from tillbook.reports import queries

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_single_line_order(
    user: str, day_offset: int, price: float = 10, **overrides
) -> dict:
    """Build a single-line order with line and order IDs derived from the customer and day offset."""
    return (
        line(
            f"{user}@{day_offset}",
            f"{user}@{day_offset}",
            day_offset,
            user_id=user,
            item_price=str(price),
        )
        | overrides
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        query, lines, *columns, options=(), calendar=(), delivered=()
    ) -> list[tuple]:
        tables = (
            schemas.RAW_ORDER_ITEMS,
            schemas.RAW_OPTIONS,
            schemas.RAW_CALENDAR,
            schemas.ITEM_DELIVERIES,
        )
        data_dir = write_tables(
            tmp_path, dict(zip(tables, (lines, options, calendar, delivered)))
        )
        return values(query(spark, data_dir), *columns)

    return run_report


def test_order_dates_missing_from_calendar_set_date_range_but_produce_no_rows(report):
    lines = [
        make_single_line_order("a", 1),
        make_single_line_order("a", 2, 4),
        make_single_line_order("b", 4),
    ]
    calendar = [make_calendar_row(offset) for offset in (0, 2, 2, 3, 5)]
    actual = report(queries.customer_calendar_activity, lines, calendar=calendar)
    assert actual == [("a", day_at(2), 1, 4), ("a", day_at(3), 0, 0)]


def test_order_intervals_use_distinct_dates_and_exclude_open_interval(report):
    lines = [make_single_line_order("a", offset) for offset in (0, 1, 3, 8, 20)] + [
        line(on=3, user_id="a"),
        make_single_line_order("b", 60),
    ]
    assert report(queries.customer_order_intervals, lines) == [
        ("a", 5, 5, 3.5, 12, 40),
        ("b", 1, None, None, None, 0),
    ]


def test_correlation_requires_two_customers_and_nonzero_variance(report):
    lines = [
        make_single_line_order("idle", 0, 5),
        make_single_line_order("idle", 4, 5),
        make_single_line_order("new", 50),
    ]
    assert report(
        queries.churn_driver_correlations,
        lines,
        "* EXCEPT (correlation)",
        "round(correlation, 9)",
    ) == [
        ("days_since_last_order", 2, 46, 0, 1),
        ("frequency_trailing", 2, 2, 1, 1),
        ("mean_gap_days", 1, 4, None, None),
        ("monetary_trailing", 2, 10, 10, None),
        ("spend_change_pct", 0, None, None, None),
    ]


def test_churn_risk_starts_on_46th_inactive_day_and_resets_on_next_order(report):
    lines = [
        make_single_line_order("late", 0, 7),
        make_single_line_order("late", 47),
        make_single_line_order("timely", 0),
        make_single_line_order("timely", 46),
    ]
    trend = report(queries.daily_churn_trend, lines)
    assert trend[45:] == [
        (day_at(45), 2, 0, 0, 0, 0),
        (day_at(46), 2, 1, 7, 1, 0),
        (day_at(47), 2, 0, 0, 0, 1),
    ]


def test_returning_to_previous_segment_starts_new_span(report):
    assert report(
        queries.segment_history,
        [
            make_single_line_order("a", 0),
            make_single_line_order("b", 2, 15),
            make_single_line_order("a", 4),
        ],
    ) == [
        ("a", day_at(0), day_at(1), "VIP", "High", False),
        ("a", day_at(2), day_at(3), "Regular", "Low", False),
        ("a", day_at(4), day_at(4), "VIP", "High", True),
        ("b", day_at(2), day_at(3), "VIP", "High", False),
        ("b", day_at(4), day_at(4), "Churn Risk", "Low", True),
    ]


def test_segment_transitions_are_counted_only_at_end_of_complete_months(report):
    assert report(
        queries.segment_transitions,
        [
            make_single_line_order("a", 30),
            make_single_line_order("b", 31, 15),
            make_single_line_order("c", 89),
        ],
    ) == [
        (date(2024, 1, 31), "Absent", "VIP", 1, 10),
        (date(2024, 2, 29), "Absent", "VIP", 1, 15),
        (date(2024, 2, 29), "VIP", "Regular", 1, 10),
    ]


def test_cohort_curves_include_months_without_orders(report):
    assert report(
        queries.cohort_value_curves,
        [
            make_single_line_order("a", 0),
            make_single_line_order("b", 30, 20),
            make_single_line_order("a", 60, 5),
        ],
    ) == [
        (JANUARY, 0, 2, 2, 30, 15),
        (JANUARY, 1, 2, 0, 0, 15),
        (JANUARY, 2, 2, 1, 5, 17.5),
    ]


def test_loyalty_before_after_requires_full_90_day_windows_and_excludes_signup_date(
    report,
):
    lines = [
        make_single_line_order("a", offset, price)
        for offset, price in ((0, 1), (1, 2), (90, 4), (92, 8), (181, 16))
    ]
    lines += [
        make_single_line_order("b", 2),
        make_single_line_order("c", 0),
        *(
            make_single_line_order(user, offset, is_loyalty="Y")
            for user, offset in zip("abc", (91, 91, 92))
        ),
    ]
    assert report(queries.loyalty_before_after, lines) == [
        ("a", day_at(91), 2, 6, 2, 24)
    ]


def test_prior_period_revenue_is_null_when_comparison_month_is_missing(report):
    lines = [
        make_single_line_order("a", 0, 1),
        make_single_line_order("a", 31, 2),
        make_single_line_order("a", 91, 4),
        make_single_line_order("a", 366, 8),
    ]
    columns = "net_revenue", "previous_month_revenue", "previous_year_revenue"
    expected = [(1, None, None), (2, 1, None), (4, None, None), (8, None, 1)]
    assert report(queries.location_category_seasonality, lines, *columns) == expected


def test_subtotals_count_multi_category_order_once(report):
    actual = report(
        queries.sales_subtotals,
        [line("a"), line("b", item_category="Sides", item_quantity="2")],
    )
    assert actual == [
        (month, restaurant, *category_totals, 1, 1)
        for month in (None, JANUARY)
        for restaurant in (None, "r1")
        for category_totals in ((None, 30, 3), ("Mains", 10, 1), ("Sides", 20, 2))
    ]


def test_holiday_baseline_uses_non_holidays_within_four_weeks_and_order_date_range(
    report,
):
    lines = [
        make_single_line_order("a", 0, 8),
        make_single_line_order("a", 7, 30),
        make_single_line_order("a", 35, 4),
        make_single_line_order("a", 42, 996),
    ]
    calendar = [make_calendar_row(offset, is_holiday="Y") for offset in (7, 14, 43)]
    assert report(queries.holiday_lift, lines, calendar=calendar) == [
        ("r1", day_at(7), None, 30, 4, 3, 10),
        ("r1", day_at(14), None, 0, 5, 201.6, 0),
    ]


def test_top_items_include_all_ties_at_rank_five(report):
    prices = {"a": 9, "A": 8, "c": 8, "d": 6, "e": 5, "f": 5, "g": 4, None: 99}
    lines = [
        make_single_line_order(str(name), 0, price, item_name=name)
        for name, price in prices.items()
    ]
    expected = [(1, "a"), (2, "A"), (2, "c"), (4, "d"), (5, "e"), (5, "f")]
    assert (
        report(queries.top_items_per_location, lines, "revenue_rank", "item_name")
        == expected
    )


def test_promotion_performance_counts_distinct_orders_and_reorders_within_45_days(
    report,
):
    lines = [
        make_single_line_order("a", 0),
        make_single_line_order("a", 0, lineitem_id="second"),
        make_single_line_order("a", 45),
        make_single_line_order("b", 0),
        make_single_line_order("b", 46),
    ]
    options = [
        option("a@0", "a@0", "-1"),
        option("second", "a@0", "-1", option_quantity="2"),
    ]
    options += [
        option("b@0", "b@0", "-4"),
        option("a@45", "a@45", "-9", option_quantity="0"),
        option("x", "b@0", "-9"),
    ]
    assert report(queries.promotion_performance, lines, options=options) == [
        ("Extras", "Cheese", 4, 7, 2, 2, 23, 1)
    ]


def test_calendar_gaps_include_rejected_days_and_end_at_last_order_date(report):
    calendar = [
        make_calendar_row(1),
        make_calendar_row(2, week="54"),
        make_calendar_row(4),
        make_calendar_row(9),
    ]
    assert report(
        queries.calendar_coverage_gaps,
        [
            make_single_line_order("a", 0),
            make_single_line_order("a", 4),
            make_single_line_order("a", 6, 3),
        ],
        calendar=calendar,
    ) == [
        (day_at(0), day_at(0), 1, 1, 10),
        (day_at(2), day_at(3), 2, 0, 0),
        (day_at(5), day_at(6), 2, 1, 3),
    ]


def test_delivery_audit_compares_each_line_with_its_previous_version(report):
    first_batch = [
        line("old", item_price="11"),
        line("timely", on=9),
        line("late", on=8),
        line("late", on=8),
        line(None),
    ]
    delivered = [row | {"landed_on": day_at(10)} for row in first_batch] + [
        line("old", item_price="11.00", landed_on=day_at(11))
    ]
    assert report(
        queries.delivery_audit,
        [line("old")],
        delivered=[*delivered, {"landed_on": day_at(12)}],
    ) == [
        (day_at(10), 5, 1, 1, 2, 1, 0, 1, day_at(0)),
        (day_at(11), 1, 0, 0, 0, 0, 1, 0, day_at(0)),
        (day_at(12), 1, 1, 0, 0, 0, 0, 0, None),
    ]


def test_orphan_options_report_first_matching_cause(report):
    lines = [
        line("fine"),
        line("moved", "o2"),
        line("moved", user_id=None),
        line(" bad ", user_id=None),
    ]
    options = [
        option(line_id, price="-1.50", option_quantity="2")
        for line_id in ("fine", "moved", "bad", "FINE")
    ]
    assert report(
        queries.orphan_options, lines, "lineitem_id", "amount", "cause", options=options
    ) == [
        ("FINE", -3, "line_unknown"),
        ("bad", -3, "line_rejected"),
        ("moved", -3, "other_order"),
    ]


def test_header_conflicts_count_null_app_name_and_ignore_currency_case(report):
    lines = [
        line("a"),
        line("b", app_name=None),
        line("c", "o2"),
        line("d", "o2", currency="usd"),
        line(None, "o2", 5),
    ]
    assert report(queries.order_header_conflicts, lines) == [("o1", 2, 1, 1, 1, 2, 1)]


@pytest.mark.parametrize(
    ("idle_days", "expected"),
    [
        ((0, 39), [(0, 0, False, 1), (39, 39, False, 1)]),
        ((0, 40), [(0, 1, False, 1), (40, 41, False, 1)]),
        (
            (0, 3, 45, 46, 120),
            [
                (0, 3, False, 2),
                (44, 47, False, 1),
                (44, 47, True, 1),
                (120, 123, True, 1),
            ],
        ),
    ],
)
def test_histogram_bin_width_fits_max_recency_within_40_bins(
    report, idle_days, expected
):
    assert (
        report(
            queries.recency_histogram,
            [
                make_single_line_order(f"u{recency}", 120 - recency)
                for recency in idle_days
            ],
        )
        == expected
    )


def test_restaurants_with_equal_revenue_share_a_quartile(report):
    lines = [
        make_single_line_order(name, 0, price, restaurant_id=name)
        for name, price in zip("abcd", (40, 20, 5, 1))
    ]
    lines.append(make_single_line_order("c", 1, 15, restaurant_id="c", is_loyalty="Y"))
    columns = (
        "revenue_quartile",
        "restaurants",
        "net_revenue",
        "trading_days",
        "orders_per_customer",
        "loyalty_share",
    )
    expected = [(1, 1, 40, 1, 1, 0), (2, 2, 40, 1.5, 1.5, 1 / 3), (4, 1, 1, 1, 1, 0)]
    assert report(queries.location_quartile_profile, lines, *columns) == expected


def test_entire_order_is_attributed_to_channel_and_month_of_first_line(report):
    lines = [
        line("a", on=30, app_name=None),
        line("b", on=31, currency="CAD", is_loyalty="Y"),
    ]
    lines.append(make_single_line_order("x", 31, currency="cad"))
    assert report(
        queries.channel_currency_mix, lines, options=[option("b", price="-2")]
    ) == [
        (JANUARY, None, "USD", 1, 1, 1, 1, 18),
        (FEBRUARY, "Web", "CAD", 1, 1, 0, 0, 10),
    ]


def test_attach_rate_counts_only_paid_add_ons_with_positive_quantity(report):
    options = [
        option("a", option_quantity="3"),
        option("b", price="0"),
        option("c", option_quantity="0"),
        option("x"),
    ]
    assert report(
        queries.add_on_attach_rates, list(map(line, "abcd")), options=options
    ) == [("Mains", "Extras", "Cheese", 1, 3, 3, 4, 0.25)]


def test_price_volume_bridge_rounds_volume_effect_half_up_and_requires_consecutive_months(
    report,
):
    january = [
        make_single_line_order("a", 0, 1),
        make_single_line_order("b", 0, 1.01),
        make_single_line_order("c", 30, 7, item_name="Gone"),
        make_single_line_order("d", 0, 2, item_name=None),
    ]
    february = [
        make_single_line_order("a", 31, 3),
        make_single_line_order("c", 59, 5, item_name="Ox"),
        make_single_line_order("d", 31, 2, item_name=None, item_quantity="3"),
    ]
    options = [option("a@0", "a@0", "-0.50"), option("a@31", "a@31", "0.25")]
    assert report(
        queries.price_volume_bridge,
        [*january, *february, make_single_line_order("a", 91)],
        options=options,
    ) == [("r1", FEBRUARY, 2.0, 2.99, -2, 0.25, 0.5, 3.74)]
