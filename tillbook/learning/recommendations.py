"""Recommend menu items that each customer has not yet purchased.

Customers are clustered by purchase mix, then recommended the most popular items in their cluster that they
have not bought. This avoids scoring every customer-item pair or computing item-item similarities.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.learning.evaluation import Prediction, Score
from tillbook.operators.rows import summarize
from tillbook.plans.history import daily_history
from tillbook.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 90
NUM_RECOMMENDATIONS = 5
NUM_CLUSTERS = 12
MAX_ITERATIONS = 100
# Customers are unit vectors; k-means has converged once no centroid moves farther than this in an iteration.
CONVERGENCE_TOLERANCE = 0.01
# Centroids are broadcast, so clustering uses only this many of the most purchased items. Any item can be recommended.
MAX_CLUSTERING_ITEMS = 1 << 18
# Pseudo-count of customers that smooths each cluster's ranking towards global popularity, stabilising small clusters.
PRIOR_CUSTOMERS = 5
INITIAL_RANKING_DEPTH = 1000
_GLOBAL_CLUSTER_ID = -1


def _cluster_by_purchases(
    purchase_counts: DataFrame, num_clusters: int, max_passes: int, max_items: int
) -> DataFrame:
    """Assign each customer a cluster ID (``taste``) based on their log-scaled purchase counts."""
    spark = purchase_counts.sparkSession
    # Fixed partitioning makes the seeded initialisation, and so the result, depend only on the purchase data.
    partitioned_df = purchase_counts.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id"
    )
    repeated_items = "array_repeat(item_name, int(log2(lines)) + 1)"
    item_lists = summarize(
        partitioned_df, ["user_id"], items=f"flatten(collect_list({repeated_items}))"
    )
    # k-means needs at least k distinct points, so add k dummy customers, each with a unique blank item name.
    item_lists = item_lists.union(
        spark.range(num_clusters, numPartitions=1).selectExpr(
            "string(NULL)", "array(space(id))"
        )
    )
    vectorizer = CountVectorizer(
        inputCol="items", outputCol="counts", vocabSize=max_items
    ).fit(item_lists)
    if (
        purchase_counts.select("item_name").distinct().count() + num_clusters
        > max_items
    ):
        log.warning("only the %d most bought items shape the tastes", max_items)
    counts_df = vectorizer.transform(item_lists.sortWithinPartitions("user_id"))
    vectors = (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(counts_df)
        .select("user_id", "features")
    )
    vectors.persist()
    try:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=4,
            maxIter=max_passes,
            tol=CONVERGENCE_TOLERANCE,
            seed=1,
            predictionCol="taste",
        )
        model = kmeans.fit(vectors)
        if model.summary.numIter >= max_passes:
            log.warning("the tastes had not settled after %d passes", max_passes)
        return materialize(
            model.transform(vectors).filter("user_id IS NOT NULL").drop("features")
        )
    finally:
        vectors.unpersist()


def _score_items(
    purchases: DataFrame, num_clusters: int, num_customers: int
) -> DataFrame:
    """Compute each item's score (``appeal``) per cluster and globally: its buyer count plus a popularity prior."""
    buyer_counts = ", ".join(
        f"count_if(taste = {cluster_id})"
        for cluster_id in range(_GLOBAL_CLUSTER_ID, num_clusters)
    )
    items = summarize(purchases, ["item_name"], buyers=f"array({buyer_counts})")
    cluster_items = items.selectExpr(
        "item_name",
        "buyers[0] AS all_buyers",
        "posexplode(buyers) AS (slot, own_buyers)",
    )
    return cluster_items.selectExpr(
        f"slot + {_GLOBAL_CLUSTER_ID} AS taste",
        "item_name",
        f"own_buyers + {PRIOR_CUSTOMERS} * all_buyers / {max(num_customers, 1)} AS appeal",
    )


def _select_top_unpurchased(
    purchases: DataFrame, item_scores: DataFrame, top_n: int, depth: int
) -> DataFrame:
    """Return the ``top_n`` highest-ranked unpurchased items for each customer and cluster.

    Only the top ``depth`` items are considered. Customers who have bought nearly all of those are retried
    at ten times the depth, until everyone has ``top_n`` recommendations or no items remain.
    """
    ranking, metrics = materialize_with_metrics(
        item_scores.selectExpr(
            "taste",
            "item_name",
            "row_number() OVER (PARTITION BY taste ORDER BY appeal DESC, item_name) AS place",
        ).filter(f"place <= {depth}"),
        deepest="max(place)",
    )
    ranked_purchases = purchases.join(ranking, ["taste", "item_name"], "left")
    ranks_by_customer = summarize(
        ranked_purchases, ["user_id", "taste"], tried="collect_list(place)"
    )
    candidates = ranks_by_customer.selectExpr(
        "user_id",
        "taste",
        f"slice(array_except(sequence(1, size(tried) + {top_n}), tried), 1, {top_n}) AS places",
    )

    def resolve_item_names(df: DataFrame) -> DataFrame:
        exploded_df = df.selectExpr(
            "user_id", "taste", "posexplode(places) AS (offset, place)"
        )
        joined_df = exploded_df.join(ranking, ["taste", "place"])
        return joined_df.selectExpr(
            "user_id", "taste", "offset + 1 AS position", "item_name"
        )

    exceeds_depth = f"array_max(places) > {depth}"
    if metrics["deepest"] != depth:
        return resolve_item_names(candidates)
    candidates, metrics = materialize_with_metrics(
        candidates, unserved=f"count_if({exceeds_depth})"
    )
    if not metrics["unserved"]:
        return resolve_item_names(candidates)
    remaining_df = materialize(
        purchases.join(
            candidates.filter(exceeds_depth), ["user_id", "taste"], "left_semi"
        )
    )
    return resolve_item_names(candidates.filter(f"NOT {exceeds_depth}")).unionByName(
        _select_top_unpurchased(remaining_df, item_scores, top_n, 10 * depth)
    )


def recommend_items(
    lines: DataFrame,
    cutoff: date | None = None,
    top_n: int = NUM_RECOMMENDATIONS,
    num_clusters: int = NUM_CLUSTERS,
    depth: int = INITIAL_RANKING_DEPTH,
    max_passes: int = MAX_ITERATIONS,
    max_taste_items: int = MAX_CLUSTERING_ITEMS,
) -> Prediction:
    """Recommend items from the silver order lines up to ``cutoff``, by default 90 days before the last purchase.

    A hit is a recommended item bought after the cutoff. The baseline recommends the items with the most buyers overall.
    Logs a warning if ``max_passes`` or ``max_taste_items`` is reached.
    """
    history = daily_history(
        lines.filter("item_name IS NOT NULL"),
        ["user_id", "item_name"],
        lines="count(*)",
    )
    cutoff = cutoff or history.before_end(HOLDOUT_DAYS)
    purchase_counts = materialize(
        summarize(
            history.through(cutoff).days, ["user_id", "item_name"], lines="sum(lines)"
        )
    )
    customers = _cluster_by_purchases(
        purchase_counts, num_clusters, max_passes, max_taste_items
    )
    purchases = purchase_counts.join(customers, "user_id").selectExpr(
        "user_id", "item_name", f"explode(array(taste, {_GLOBAL_CLUSTER_ID})) AS taste"
    )
    recommendations = materialize(
        _select_top_unpurchased(
            purchases,
            _score_items(purchases, num_clusters, customers.count()),
            top_n,
            depth,
        )
    )

    holdout_purchases = history.days.filter(f"order_date > {date_literal(cutoff)}")
    hits = recommendations.join(
        holdout_purchases, ["user_id", "item_name"], "left_semi"
    ).selectExpr(
        f"count_if(taste <> {_GLOBAL_CLUSTER_ID})",
        f"count_if(taste = {_GLOBAL_CLUSTER_ID})",
    )
    return Prediction(
        recommendations.filter(f"taste <> {_GLOBAL_CLUSTER_ID}").drop("taste"),
        {"hits": Score(*hits.first())},
    )
