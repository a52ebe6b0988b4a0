"""Market basket analysis: find menu items that are frequently ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from tillbook.operators.rows import summarize
from tillbook.schemas import TableSchema
from tillbook.sources.scratch import materialize, materialize_with_metrics
from tillbook.sources.tables import create_empty_df

MIN_BASKETS = 5
MIN_SUPPORT_DENOMINATOR = 500
ITEM_SETS = TableSchema(
    "item_sets",
    "item_names array<string>, set_size int, order_count bigint, support double",
)


def mine_frequent_item_sets(
    lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return the frequent item sets of two or more item names.

    A set must appear in at least ``min_baskets`` orders and have a support of at least ``1 / support_denominator``.
    Infrequent items cannot belong to a frequent set, so they are filtered out before baskets are
    aggregated. This bounds the size of every basket by the number of frequent items.
    """
    items = materialize(
        lines.filter("item_name IS NOT NULL").select("order_id", "item_name").distinct()
    )
    total_orders = items.select("order_id").distinct().count()
    min_count = max(min_baskets, -(-total_orders // support_denominator))
    frequent_items = materialize(
        summarize(items, ["item_name"], baskets="count(*)").filter(
            f"baskets >= {min_count}"
        )
    )
    baskets, metrics = materialize_with_metrics(
        summarize(
            items.join(frequent_items, "item_name", "left_semi"),
            ["order_id"],
            items="collect_list(item_name)",
        )
        .filter("size(items) > 1")
        .select("items"),
        baskets="count(*)",
    )
    if metrics["baskets"] < min_count:
        return create_empty_df(lines.sparkSession, ITEM_SETS)
    # FP-growth rounds minSupport * basket count up, so subtracting 0.5 gives a threshold of exactly min_count.
    model = FPGrowth(minSupport=(min_count - 0.5) / metrics["baskets"]).fit(baskets)
    return model.freqItemsets.filter("size(items) > 1").selectExpr(
        "array_sort(items) AS item_names",
        "size(items) AS set_size",
        "freq AS order_count",
        f"freq / {total_orders} AS support",
    )
