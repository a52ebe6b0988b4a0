"""Tests for parsing strings into typed values and for exact rounding. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.rows import values
from tillbook.functions import dates, parsing
from tillbook.functions.money import (
    decimals_to_doubles,
    doubles_to_decimals,
    rounded_ratio,
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def read(spark, sql_expr: str, inputs) -> dict:
    return dict(
        values(
            spark.createDataFrame(pa.table({"text": list(inputs)})),
            "text",
            f"{sql_expr} AS value",
        )
    )


PARSER_CASES = {
    parsing.trimmed: {" a b ": "a b", "\ta\n": "\ta\n", "\xa0": "\xa0"}
    | dict.fromkeys(["", "   ", None]),
    parsing.flag: dict.fromkeys(["TRUE", "true", "1", "Yes", "y"], True)
    | dict.fromkeys(["False", "0", "nO", "N"], False)
    | dict.fromkeys(["T", "2", "unknown", None]),
    parsing.integer: {
        "7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
    }
    | dict.fromkeys(
        [
            "2147483648",
            "+1",
            "1.0",
            "1e2",
            "1\n",
            "1\t",
            "\N{FULLWIDTH DIGIT ONE}",
            "-",
            None,
        ]
    ),
    parsing.price: {
        "5": Decimal("5.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "-0.004": Decimal("0.00"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 50 + "2.5": Decimal("2.50"),
        "99999999.994": Decimal("99999999.99"),
    }
    | dict.fromkeys(
        ["99999999.995", "9" * 50, "+5", ".5", "5.", "1e3", "1,000", "$5", "5\n", None]
    ),
    parsing.instant: {
        "2024-02-29": utc(2024, 2, 29),
        "2024-09-29 03:00:00": utc(2024, 9, 29, 3),
        "2024-01-01T10:00:00.1234569Z": utc(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01T22:30:00-05:00": utc(2024, 1, 2, 3, 30),
        "2024-01-01 01:00:00.5+05:30": utc(2023, 12, 31, 19, 30, 0, 500000),
    }
    | dict.fromkeys(
        [
            "2023-02-29",
            "2024-01-01T24:00:00",
            "2024-01-01T10:00:60",
            "2024-01-01T10:00",
            "2024-01-01Z",
        ]
    )
    | dict.fromkeys(
        [
            "2024-1-1",
            "2024",
            "now",
            "01/02/2024",
            "2024-01-01\n",
            "2024-01-01 10:00:00 UTC",
            None,
        ]
    ),
    parsing.calendar_date: {
        "2024-02-01": date(2024, 2, 1),
        "01-02-2024": date(2024, 2, 1),
    }
    | dict.fromkeys(
        ["31-04-2024", "2024-13-01", "1-2-2024", "2024-02-01 00:00:00", "Total", None]
    ),
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parsers_accept_valid_formats_and_return_null_otherwise(spark, reader):
    assert read(spark, reader("text"), PARSER_CASES[reader]) == PARSER_CASES[reader]


@pytest.mark.parametrize(
    ("function", "late_evening", "before_1970"),
    [
        (dates.utc_date, date(2024, 9, 28), date(1969, 12, 31)),
        (dates.utc_hour, 23, 0),
        (dates.utc_hour_start, utc(2024, 9, 28, 23), utc(1969, 12, 31)),
        (
            lambda timestamp: dates.format_utc(timestamp, "yyyy-MM-dd_HH-mm-ss"),
            "2024-09-28_23-59-59",
            "1969-12-31_00-30-00",
        ),
    ],
)
def test_date_and_hour_functions_use_utc(spark, function, late_evening, before_1970):
    expected = {
        "2024-09-28T23:59:59.999999Z": late_evening,
        "1969-12-31T00:30:00Z": before_1970,
    }
    assert read(spark, function("CAST(text AS timestamp)"), expected) == expected


CENTS = st.integers(-(10**22), 10**22) | st.integers(-1000, 1000)


@given(st.lists(st.tuples(CENTS, CENTS), min_size=30, max_size=60))
@example(
    [
        (1, 200),
        (3, 200),
        (-1, 200),
        (5, 100),
        (25, 100),
        (10**12 - 1, 2 * 10**14),
        (1, 0),
        (1, -1),
        (0, 7),
    ]
)
def test_ratios_are_rounded_once_from_the_exact_quotient(spark, pairs):
    def round_exact(quotient: Fraction, scale: int, half_even: bool) -> Fraction:
        half_up_magnitude = Fraction(
            floor(abs(quotient) * 10**scale + Fraction(1, 2)), 10**scale
        )
        return (
            round(quotient, scale)
            if half_even
            else half_up_magnitude if quotient > 0 else -half_up_magnitude
        )

    modes = [(scale, half_even) for scale in (1, 2) for half_even in (False, True)]
    columns = (
        pa.array(
            [Decimal(cents).scaleb(-2) for cents in operands], pa.decimal128(38, 2)
        )
        for operands in zip(*pairs)
    )
    ratio_exprs = (
        f"{rounded_ratio('top', 'bottom', scale, half_even=half_even)} AS to_{scale}_{half_even}"
        for scale, half_even in modes
    )
    df = spark.createDataFrame(pa.table(list(columns), ["top", "bottom"]))
    for numerator, denominator, *actual in values(df, "top", "bottom", *ratio_exprs):
        assert actual == [
            (
                round_exact(Fraction(numerator) / Fraction(denominator), *mode)
                if denominator > 0
                else None
            )
            for mode in modes
        ]


def test_decimal_to_double_round_trip_preserves_cents(spark):
    amounts = spark.range(20_000).selectExpr(
        "CAST(xxhash64(id) % 999999999999999 * 0.01 AS decimal(38,2)) AS amount"
    )
    assert values(doubles_to_decimals(decimals_to_doubles(amounts))) == values(amounts)
