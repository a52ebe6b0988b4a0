"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.rows import day_at, values
from tillbook.operators import changes
from tillbook.operators.components import connected_components
from tillbook.operators.ranking import daily_order_statistics, with_descending_rank
from tillbook.operators.spans import Period, fill_missing_days, running_spans
from tillbook.reports.queries import card_sharing_groups
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import create_literal_df

CENTS = (
    st.integers(-5, 5) | st.integers(100_000, 100_200) | st.integers(-(10**20), 10**20)
)
AMOUNTS = CENTS.map(lambda cents: Decimal(cents).scaleb(-2))
KEY_VALUE_SCHEMA = "id string, value int"


def compute_expected_components(memberships) -> set[frozenset]:
    members_by_link = defaultdict(set)
    for member, link in memberships:
        members_by_link[link].add(member)
    components = set()
    for members in members_by_link.values():
        overlapping = {component for component in components if component & members}
        components = components - overlapping | {frozenset(members.union(*overlapping))}
    return components


@given(st.lists(AMOUNTS, min_size=1, max_size=60))
def test_descending_rank_is_one_plus_count_of_greater_amounts(spark, amounts):
    df = spark.createDataFrame(
        pa.table({"amount": pa.array(amounts, pa.decimal128(38, 2))})
    )
    expected = sorted(
        (amount, 1 + sum(other > amount for other in amounts)) for amount in amounts
    )
    assert values(with_descending_rank(df, "amount", "place")) == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 4), AMOUNTS, st.integers(0, 3)),
        min_size=5,
        max_size=60,
    )
)
def test_daily_order_statistics_match_per_day_sort(spark, span_specs):
    spans = [
        (day_at(start), day_at(start + length), amount, visits)
        for start, length, amount, visits in span_specs
    ]
    df = create_literal_df(
        spark, spans, "valid_from date, valid_to date, amount decimal(38,2), visits int"
    )
    period = Period(day_at(0), day_at(9))
    positions = {"middle": "population DIV 2", "last": "population - 1"}
    expected = []
    for day in period.days():
        if active_measures := [span[2:] for span in spans if span[0] <= day <= span[1]]:
            amounts, visits = (
                sorted(measure, reverse=True) for measure in zip(*active_measures)
            )
            middle = len(active_measures) // 2
            expected.append(
                (
                    day,
                    len(active_measures),
                    amounts[middle],
                    amounts[-1],
                    visits[middle],
                    visits[-1],
                )
            )
    result_df = daily_order_statistics(df, period, positions, "amount", ["visits"])
    statistic_columns = "amount_middle", "amount_last", "visits_middle", "visits_last"
    assert values(result_df, "day", "population", *statistic_columns) == expected


def test_running_spans_end_the_day_before_the_next_change(spark):
    rows = [
        ("a", day_at(0), 1),
        ("a", day_at(3), 2),
        ("a", day_at(3), 4),
        ("a", day_at(9), 8),
        ("b", day_at(5), 1),
    ]
    spans = running_spans(
        create_literal_df(spark, rows, "id string, day date, n int"),
        ["id"],
        day_at(5),
        total="sum(n)",
    )
    assert values(spans) == [
        ("a", day_at(0), day_at(2), 1),
        ("a", day_at(3), day_at(5), 7),
        ("b", day_at(5), day_at(5), 1),
    ]


def test_missing_days_are_filled_with_zeros(spark):
    daily_df = create_literal_df(
        spark, [(day_at(0), 5), (day_at(2), 7)], "day date, n int"
    )
    assert [n for _, n in values(fill_missing_days(daily_df, [], "day", ["n"]))] == [
        5,
        0,
        7,
    ]
    assert [
        n for _, n in values(fill_missing_days(daily_df, [], "day", ["n"], day_at(4)))
    ] == [5, 0, 7, 0, 0]


def test_connected_components_handles_long_chains_and_high_degree_links(spark):
    rng = Random(3)
    chain_edges = {
        (f"c{index + step}", f"chain{index}") for index in range(200) for step in (0, 1)
    }
    star_edges = {(f"s{index}", "shared") for index in range(300)}
    random_edges = {
        (f"m{rng.randrange(150)}", f"k{rng.randrange(150)}") for _ in range(160)
    }
    memberships = sorted(chain_edges | star_edges | random_edges)
    labels = values(
        connected_components(
            materialize(
                create_literal_df(spark, memberships, "member string, link string")
            )
        )
    )
    assert len(dict(labels)) == len(labels)
    assert compute_expected_components(labels) == {
        component
        for component in compute_expected_components(memberships)
        if len(component) > 1
    }


def test_applying_diff_reproduces_new_table(spark):
    old_df = create_literal_df(
        spark, [("same", None), ("edited", 1), ("gone", 2)], KEY_VALUE_SCHEMA
    )
    new_df = create_literal_df(
        spark, [("same", None), ("edited", None), ("come", 3)], KEY_VALUE_SCHEMA
    )
    diff_df = materialize(changes.difference(old_df, new_df))
    assert values(
        changes.apply_removals(old_df, diff_df, ["id"]).unionByName(
            changes.added_rows(diff_df)
        )
    ) == values(new_df)
    assert values(
        changes.with_change_type(new_df, diff_df, ["id"]), "id", "change_type"
    ) == [
        ("come", "inserted"),
        ("edited", "updated"),
        ("same", "unchanged"),
    ]


def test_upsert_replaces_existing_row_only_when_incoming_ranks_strictly_higher(spark):
    existing_df = create_literal_df(
        spark,
        [("beaten", 5), ("tied", 5), ("ahead", 5), ("alone", 5)],
        KEY_VALUE_SCHEMA,
    )
    incoming_df = create_literal_df(
        spark,
        [("beaten", 4), ("beaten", 3), ("tied", 5), ("ahead", 6), ("new", 9)] * 2,
        KEY_VALUE_SCHEMA,
    )
    assert values(
        changes.compute_upsert_changes(existing_df, incoming_df, ["id"], ["value"])
    ) == [
        ("beaten", 3, "added"),
        ("beaten", 5, "removed"),
        ("new", 9, "added"),
    ]


@pytest.mark.parametrize("limit", [0, changes.MAX_BROADCAST_BYTES])
def test_key_set_matches_same_rows_with_and_without_broadcast(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_BYTES", limit)
    keys = changes.KeySet(
        create_literal_df(
            spark, [("a", 0), ("a", 0), (None, 0), ("z", 0)], KEY_VALUE_SCHEMA
        ),
        "id",
    )
    matched_df = keys.pick(
        create_literal_df(
            spark, [("a", 1), ("a", 2), (None, 3), ("", 4), ("b", 5)], KEY_VALUE_SCHEMA
        )
    )
    matched_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == (limit > 0)
    assert values(matched_df, "value") == [(1,), (2,), (3,)]
