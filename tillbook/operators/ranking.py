"""Exact ranks and order statistics without a global sort in a single task.

Both use histograms. Amounts are first counted by logarithmic bucket, a few percent wide, and then
by exact value within a bucket. A window therefore holds either the buckets (fewer than 6,000 for
any decimal type) or the distinct amounts of one bucket, regardless of how many rows share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.rows import summarize
from tillbook.operators.spans import Period, explode_days, running_spans
from tillbook.sources.scratch import materialize

BUCKETS_PER_LOG_UNIT = 32


def _log_bucket_sql(amount_col: str) -> str:
    return f"CAST(signum({amount_col}) * log1p(abs({amount_col})) * {BUCKETS_PER_LOG_UNIT} AS bigint)"


def _count_greater_sql(value_col: str, *partition_cols: str) -> str:
    """Return window SQL over a histogram that counts the members with a greater value in the same partition."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"sum(members) OVER ({partition_clause} ORDER BY {value_col} DESC {window_frame}) - members"


def with_descending_rank(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows with a strictly greater, non-null ``amount_col``."""
    materialized = materialize(df)
    bucket_counts = summarize(
        materialized, [f"{_log_bucket_sql(amount_col)} AS band"], members="count(*)"
    )
    bucket_offsets = bucket_counts.selectExpr(
        "band", f"{_count_greater_sql('band')} AS ahead_of_band"
    )
    ranks = (
        summarize(materialized, [amount_col], members="count(*)")
        .selectExpr("*", f"{_log_bucket_sql(amount_col)} AS band")
        .join(F.broadcast(bucket_offsets), "band")
        .selectExpr(
            amount_col,
            f"1 + ahead_of_band + {_count_greater_sql(amount_col, 'band')} AS {rank_col}",
        )
    )
    return materialized.join(ranks, amount_col).selectExpr(*df.columns, rank_col)


def _daily_histograms(
    spans: DataFrame, period: Period, value_exprs: Sequence[str]
) -> DataFrame:
    """Count members by day, measure and value, using the start and end dates of their spans."""
    unpivoted = spans.selectExpr(
        "valid_from",
        "valid_to",
        f"posexplode(array({', '.join(value_exprs)})) AS (measure, value)",
    )
    if len(period) == 1:
        return summarize(
            unpivoted, ["valid_from AS day", "measure", "value"], members="count(*)"
        )
    deltas = unpivoted.selectExpr(
        "measure",
        "value",
        "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (day, joined)",
    )
    net_deltas = summarize(
        deltas, ["measure", "value", "day"], joined="sum(joined)"
    ).filter("joined <> 0")
    counts = running_spans(
        net_deltas, ["measure", "value"], period.last, members="sum(joined)"
    )
    return explode_days(counts.filter("members > 0")).select(
        "day", "measure", "value", "members"
    )


def daily_order_statistics(
    spans: DataFrame,
    period: Period,
    positions: Mapping[str, str],
    amount_col: str,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each day's values at the given positions, with that day's members sorted in descending order.

    ``spans`` is a materialized table with one row per member and span. ``positions`` maps names to SQL
    expressions over ``population``, the day's member count; position 0 is the greatest value. ``amount_col``
    is a monetary column and ``count_cols`` are low-cardinality integer columns, which need no bucketing.
    Returns ``day``, ``population`` and a ``<measure>_<position>`` column for each combination.
    """
    histograms = _daily_histograms(
        spans, period, [_log_bucket_sql(amount_col), *count_cols]
    ).repartition("day")
    ranked = histograms.selectExpr(
        "*",
        f"{_count_greater_sql('value', 'day', 'measure')} AS ahead",
        "sum(members) OVER (PARTITION BY day, measure) AS population",
    )

    def value_at_sql(position: str, measure: int, expr: str) -> str:
        return f"max({expr}) FILTER (WHERE measure = {measure} AND ({position}) - ahead BETWEEN 0 AND members - 1)"

    count_aggs = {"population": "max(population)"} | {
        f"{count_col}_{name}": value_at_sql(position, measure, "value")
        for measure, count_col in enumerate(count_cols, start=1)
        for name, position in positions.items()
    }
    lookup_structs = ", ".join(
        f"named_struct('name', '{name}', 'band', {value_at_sql(position, 0, 'value')}, "
        f"'place', {value_at_sql(position, 0, f'({position}) - ahead')})"
        for name, position in positions.items()
    )
    daily_stats = summarize(
        ranked, ["day"], **count_aggs, searches=f"array({lookup_structs})"
    )
    target_buckets = period.broadcast(
        daily_stats.selectExpr("day", *count_aggs, "inline(searches)")
    )

    bucketed = spans.selectExpr(
        "valid_from",
        "valid_to",
        f"{amount_col} AS value",
        f"{_log_bucket_sql(amount_col)} AS band",
    )
    candidates = bucketed.join(target_buckets, "band").filter(
        "day >= valid_from AND day <= valid_to"
    )
    matches = (
        summarize(
            candidates,
            ["day", *count_aggs, "name", "place", "value"],
            members="count(*)",
        )
        .repartition("day")
        .selectExpr("*", f"{_count_greater_sql('value', 'day', 'name')} AS ahead")
        .filter("place >= ahead AND place < ahead + members")
    )
    amount_aggs = {
        f"{amount_col}_{name}": f"max(value) FILTER (WHERE name = '{name}')"
        for name in positions
    }
    return summarize(matches, ["day", *count_aggs], **amount_aggs)
