"""Monetary amounts are summed, compared and rounded as exact decimals, and cast to double only on output.

Floating-point sums depend on the order of addition, so a task retry could otherwise break a tie in a ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(38,2)"
# Amounts below this limit retain cent precision as doubles.
MAX_EXACT_DOUBLE_AMOUNT = 10**13


def _cast_columns(df: DataFrame, source_type: str, target_type: str) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS {target_type}) AS {name}"
                if dtype.startswith(source_type)
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output."""
    return _cast_columns(df, "decimal", "double")


def doubles_to_decimals(df: DataFrame) -> DataFrame:
    """Cast a gold table's double columns back to decimal. Amounts must be below ``MAX_EXACT_DOUBLE_AMOUNT``."""
    return _cast_columns(df, "double", MONEY_TYPE)


def rounded_ratio(
    numerator: str, denominator: str, scale: int, *, half_even: bool = False
) -> str:
    """Return SQL for the exact quotient rounded to ``scale`` (1 or 2) places; null unless the denominator is positive.

    Uses HALF_UP rounding, or HALF_EVEN if ``half_even`` is set. Decimal division followed by ``round``
    would round twice, so the result is derived from integer division and its remainder instead.
    """
    divisor = f"(2 * CAST({denominator} AS {MONEY_TYPE}))"
    dividend = (
        f"(abs(CAST({numerator} AS {MONEY_TYPE})) * {2 * 10**scale} + ({denominator}))"
    )
    remainder = f"({dividend} % {divisor})"
    quotient = f"(({dividend} - {remainder}) / {divisor})"
    if half_even:
        quotient = f"({quotient} - IF({remainder} = 0, {quotient} % 2, 0))"
    unit = f"{10**-scale:.{scale}f}BD"
    signed_result = f"IF(({numerator}) < 0, -{unit}, {unit}) * {quotient}"
    return (
        f"CASE WHEN ({denominator}) > 0 THEN CAST({signed_result} AS {MONEY_TYPE}) END"
    )
