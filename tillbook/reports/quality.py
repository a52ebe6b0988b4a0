"""Data quality reports on rejected, defaulted and dropped data, and reconciliation of the gold tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillbook.functions.parsing import flag, integer, trimmed
from tillbook.operators.rows import first_per_key, summarize, union_all
from tillbook.operators.spans import fill_missing_days
from tillbook.operators.validation import RAW_TEXT, REASON, REASON_LIST, TableRules
from tillbook.plans import facts
from tillbook.plans.silver import LINES
from tillbook.sources.scratch import materialize

# Columns that cleansing fills with a default, each mapped to its parser (None if any non-blank value is valid).
DEFAULTED_COLUMNS = {
    "order_items": {"is_loyalty": flag, "currency": None, "item_category": None},
    "order_item_options": {"option_group_name": None, "option_quantity": integer},
    "date_dim": {
        "day_of_week": None,
        "month": None,
        "is_weekend": flag,
        "is_holiday": flag,
    },
}
HEADER_COUNTS = {
    "date_values": "order_date",
    "restaurant_values": "restaurant_id",
    "user_values": "user_id",
    "app_values": "coalesce(app_name, '')",
    "currency_values": "currency",
}


def _aggregate_to_rows(df: DataFrame, row_exprs: Iterable[str]) -> DataFrame:
    """Evaluate lists of aliased SQL aggregates in one pass, returning one row per list even if ``df`` is empty."""
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return df.selectExpr(f"array({structs}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def reject_reasons(checked: DataFrame, rules: TableRules) -> DataFrame:
    """Count the rows that fail each validation check, and the rows that fail only that check."""
    return _aggregate_to_rows(
        checked,
        (
            f"'{rules.name}' AS table_name, '{reason}' AS reason, count_if({failure_condition}) AS failed_rows, "
            f"count_if({REASON} = '{reason}') AS sole_reason_rows"
            for reason, failure_condition in rules.checks.items()
        ),
    )


def lost_sales(checked_lines: DataFrame) -> DataFrame:
    """Summarize rejected rows, and the lines and gross sales excluded from revenue, by reject reason combination.

    Rejected lines are deduplicated by ID and do not count as lost if a valid row has the same ID.
    Gross sales include only lines with a valid price and quantity.
    """
    rejected = materialize(LINES.rejected(checked_lines).drop(RAW_TEXT))
    valid_ids = LINES.valid(checked_lines).select("lineitem_id").distinct()
    unmatched = LINES.deduplicate(rejected.filter("lineitem_id IS NOT NULL")).join(
        valid_ids, "lineitem_id", "left_anti"
    )
    lost_lines = unmatched.unionByName(
        rejected.filter("lineitem_id IS NULL")
    ).selectExpr(
        REASON,
        "true AS lost",
        "IF(item_price >= 0 AND item_quantity > 0, item_price * item_quantity, NULL) AS gross",
    )
    return summarize(
        lost_lines.unionByName(
            rejected.selectExpr(REASON, "false AS lost"), allowMissingColumns=True
        ),
        [f"{REASON} AS reject_reasons", f"size({REASON_LIST}) AS reason_count"],
        rejected_rows="count_if(NOT lost)",
        lost_lines="count_if(lost)",
        valued_lines="count(gross)",
        lost_item_gross="coalesce(sum(gross), 0)",
    )


def defaulted_value_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Count the blank and the malformed raw values in each column that has a default."""
    parsers = DEFAULTED_COLUMNS[table_name]

    def build_aggs(column: str) -> str:
        parsed = parsers[column](column) if parsers[column] else column
        return (
            f"'{table_name}' AS table_name, '{column}' AS column_name, count(*) AS raw_rows, "
            f"count(*) - count({column}) AS blank_rows, count({column}) - count({parsed}) AS malformed_rows"
        )

    return _aggregate_to_rows(
        raw.selectExpr(*(f"{trimmed(c)} AS {c}" for c in parsers)),
        map(build_aggs, parsers),
    )


def duplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Find line IDs with multiple valid rows, with their row count, distinct version count and gross amount range."""
    versions = summarize(
        valid_lines, ["lineitem_id", *LINES.tie_break], copies="count(*)"
    )
    return summarize(
        versions,
        ["lineitem_id"],
        copies="sum(copies)",
        versions="count(*)",
        min_item_gross="min(item_price * item_quantity)",
        max_item_gross="max(item_price * item_quantity)",
    ).filter("copies > 1")


def orphaned_options(checked_lines: DataFrame, options: DataFrame) -> DataFrame:
    """Find silver options excluded from revenue because their line is rejected, unknown or part of another order."""
    candidates = checked_lines.selectExpr(
        *LINES.raw.columns, f"{REASON} <> '' AS rejected"
    )
    lines = first_per_key(
        candidates.filter("lineitem_id IS NOT NULL"),
        ["lineitem_id"],
        ["rejected", *LINES.tie_break],
    )
    # Materialize so that skewed join partitions can be split when many options reference the same line.
    line_status = materialize(
        lines.selectExpr("lineitem_id", "rejected", "order_id AS kept_order_id")
    )
    cause = "CASE rejected WHEN false THEN 'other_order' WHEN true THEN 'line_rejected' ELSE 'line_unknown' END"
    return (
        options.join(line_status, "lineitem_id", "left")
        .filter("(NOT rejected AND kept_order_id = order_id) IS NOT TRUE")
        .selectExpr(
            *facts.LINE_KEY,
            "option_group_name",
            "option_name",
            f"{facts.OPTION_AMOUNT} AS amount",
            f"{cause} AS cause",
        )
    )


def header_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting header values, with the distinct count of each header column.

    Conflicts are rare, so the affected orders are identified first and distinct counts are computed only for them.
    """
    headers = materialize(
        summarize(lines, ["order_id", *facts.HEADER_COLUMNS], lines="count(*)")
    )
    conflicting_orders = materialize(
        summarize(headers, ["order_id"], headers="count(*)").filter("headers > 1")
    )
    return summarize(
        headers.join(conflicting_orders, "order_id", "left_semi"),
        ["order_id"],
        lineitem_count="sum(lines)",
        **{name: f"count(DISTINCT {column})" for name, column in HEADER_COUNTS.items()},
    )


def spelling_variants(priced_lines: DataFrame) -> DataFrame:
    """Find item and category names that differ from the most common spelling only in case, whitespace or Unicode form.

    The marts compare strings exactly, so each variant's revenue is reported separately from the canonical spelling.
    """
    names = priced_lines.unpivot(
        "net_revenue", ["item_category", "item_name"], "column_name", "spelling"
    )
    variants = materialize(
        summarize(
            names.filter("spelling IS NOT NULL"),
            ["column_name", "spelling"],
            line_count="count(*)",
            net_revenue="sum(net_revenue)",
        )
    ).selectExpr(
        "*",
        r"trim(regexp_replace(spelling, r'[\s\xA0]+', ' ')) COLLATE UNICODE_CI AS name",
    )
    canonical = summarize(
        variants,
        ["column_name", "name"],
        usual_spelling="min(struct(-line_count, spelling)).spelling",
    )
    return (
        variants.join(canonical, ["column_name", "name"])
        .filter("spelling <> usual_spelling")
        .select(
            "column_name", "spelling", "usual_spelling", "line_count", "net_revenue"
        )
    )


def calendar_gaps(priced_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find date ranges in the order history missing from the date dimension. Windows run on daily aggregates."""
    daily = summarize(
        priced_lines,
        ["order_date AS date_key"],
        lines="count(*)",
        net="sum(net_revenue)",
    )
    missing_dates = fill_missing_days(daily, [], "date_key", ["lines", "net"]).join(
        calendar, "date_key", "left_anti"
    )
    return summarize(
        missing_dates.selectExpr(
            "*", "unix_date(date_key) - row_number() OVER (ORDER BY date_key) AS run"
        ),
        ["run"],
        gap_start="min(date_key)",
        gap_end="max(date_key)",
        gap_days="CAST(count(*) AS int)",
        line_count="sum(lines)",
        net_revenue="sum(net)",
    ).drop("run")


def reconcile_revenue(
    priced_lines: DataFrame, sales: DataFrame, orders: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Reconcile daily net revenue across the line facts, sales mart, order facts and customer snapshot.

    Daily line and order totals may differ, by ``shifted_net``, because an order takes the date of one of its lines.
    """
    sources = {
        "line_net": (priced_lines, "order_date", "net_revenue"),
        "mart_net": (sales, "order_date", "net_revenue"),
        "order_net": (orders, "order_date", "net_revenue"),
        "clv": (snapshot, "snapshot_date", "clv_to_date"),
    }
    daily_totals = union_all(
        summarize(
            df,
            [f"{date_col} AS order_date"],
            source=f"'{name}'",
            total=f"sum({amount_col})",
        )
        for name, (df, date_col, amount_col) in sources.items()
    )
    pivot_exprs = {
        name: f"max(total) FILTER (WHERE source = '{name}')" for name in sources
    }
    zero_fill_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("mart_net", "order_net", "snapshot_gain")
    )
    return (
        summarize(daily_totals, ["order_date"], **pivot_exprs)
        .selectExpr(
            "*",
            "clv - coalesce(lag(clv) OVER (ORDER BY order_date), 0) AS snapshot_gain",
        )
        .filter("line_net IS NOT NULL")
        .selectExpr("order_date", "line_net", *zero_fill_exprs)
        .selectExpr(
            "*",
            "line_net - order_net AS shifted_net",
            "line_net = mart_net AND order_net = snapshot_gain AS balanced",
        )
    )


def delivery_change_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count rejected, duplicate, inserted and updated rows per raw delivery, given the initial silver ``lines``."""
    checked = LINES.check(deliveries)
    version = f"struct({', '.join(LINES.tie_break)})"
    deduped = LINES.deduplicate(LINES.valid(checked), "landed_on").selectExpr(
        "landed_on",
        "lineitem_id",
        "order_date",
        f"{version} AS version",
        f"lag({version}) OVER (PARTITION BY lineitem_id ORDER BY landed_on) AS delivered_before",
    )
    diff = deduped.join(
        lines.selectExpr("lineitem_id", f"{version} AS exported"), "lineitem_id", "left"
    ).selectExpr(
        "landed_on",
        "order_date",
        "true AS kept",
        "version = coalesce(delivered_before, exported) AS same",
    )
    received = checked.selectExpr("landed_on", f"{REASON} <> '' AS rejected")
    return summarize(
        received.unionByName(diff, allowMissingColumns=True),
        ["landed_on"],
        raw_rows="count(rejected)",
        rejected_rows="count_if(rejected)",
        duplicate_rows="count_if(NOT rejected) - count(kept)",
        inserted_lines="count(kept) - count(same)",
        changed_lines="count_if(NOT same)",
        unchanged_lines="count_if(same)",
        late_lines="count_if(same IS NULL AND datediff(landed_on, order_date) > 1)",
        oldest_order_date="min(order_date)",
    )
