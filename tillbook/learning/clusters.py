"""Cluster customers with k-means.

k-means needs many initialisations to reliably find a good solution, and each would cost dozens of
passes over all customers. Spark therefore aggregates customers into a coarse grid on which the
initialisations are run, and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame

from tillbook.operators.rows import summarize
from tillbook.plans.history import History
from tillbook.plans.snapshot import metrics_as_of
from tillbook.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

NUM_CLUSTERS = 4
FEATURES = {
    "clv_to_date": "log1p(greatest(clv_to_date, 0))",
    "frequency_trailing": "log1p(frequency_trailing)",
    "days_since_last_order": "log1p(days_since_last_order)",
    "is_loyalty_member": "double(is_loyalty_member)",
}
# The grid has at most (2 * 12 + 1)^3 cells each for members and non-members, regardless of the number of customers.
CELLS_PER_STDDEV = 3
MAX_CELL_INDEX = 12
NUM_INITIALIZATIONS = 24
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.005

_FEATURE_COLUMNS = [f"axis_{index}" for index in range(len(FEATURES))]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    cells: np.ndarray, counts: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit weighted k-means from a single k-means++ initialisation and return the centroids."""
    rng = np.random.default_rng(seed)
    centroids, sampling_weights = cells[:0], counts
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = counts * _squared_distances(cells, centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        weights = counts * (labels == np.unique(labels)[:, None])
        previous_centroids = centroids
        centroids = weights @ cells / weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _compute_group_means(
    points: DataFrame, group_keys: list[str], agg_expr: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean point and ``agg_expr`` value, sorted by key. The number of groups must be bounded."""
    means = summarize(
        points,
        group_keys,
        **{column: f"avg({column})" for column in _FEATURE_COLUMNS},
        tally=agg_expr,
    )
    group_stats = np.array(sorted(means.collect()), dtype=float)
    return group_stats[:, len(group_keys) : -1], group_stats[:, -1]


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    cell_indices = (
        f"rint({column} * {CELLS_PER_STDDEV})" for column in _FEATURE_COLUMNS
    )
    grid_keys = [
        f"least(greatest({index}, -{MAX_CELL_INDEX}), {MAX_CELL_INDEX})"
        for index in cell_indices
    ]
    cells, counts = _compute_group_means(points, grid_keys, "count(*)")
    candidates = (
        _fit_weighted_kmeans(cells, counts, num_clusters, seed)
        for seed in range(NUM_INITIALIZATIONS)
    )
    best_centroids = min(
        candidates,
        key=lambda centroids: counts @ _squared_distances(cells, centroids).min(axis=1),
    )
    return best_centroids[best_centroids[:, 0].argsort()]


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    """Return a SQL expression for the index of a point's nearest centroid."""
    distances = [
        " + ".join(
            f"pow({column} - ({coord}D), 2)"
            for column, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distance_array = f"array({', '.join(distances)})"
    return f"int(array_position({distance_array}, array_min({distance_array})) - 1)"


def cluster_customers(
    history: History, num_clusters: int = NUM_CLUSTERS, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster customers on standardised CLV, frequency, recency and membership. Clusters are numbered by CLV.

    The fit converges once almost no customers change cluster. Logs a warning if ``max_passes`` is reached first.
    """
    customers, stats = materialize_with_metrics(
        metrics_as_of(history, is_loyalty_member="bool_or(is_loyalty)").select(
            "user_id", *FEATURES
        ),
        customers="count(*)",
        **{f"mean_{name}": f"avg({sql})" for name, sql in FEATURES.items()},
        **{
            f"spread_{name}": f"IF(min({sql}) < max({sql}), stddev_pop({sql}), 0)"
            for name, sql in FEATURES.items()
        },
    )
    if not stats["customers"]:
        return customers.selectExpr("*", "0 AS cluster")

    def z_score_sql(name: str) -> str:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"spread_{name}"]
        return f"({FEATURES[name]} - {mean}D) / {stddev}D" if stddev else "0D"

    points = customers.selectExpr(
        "*",
        *(
            f"{z_score_sql(name)} AS {column}"
            for name, column in zip(FEATURES, _FEATURE_COLUMNS)
        ),
    )
    centroids = _init_centroids(points, num_clusters)
    means, _ = _compute_group_means(points, [_nearest_centroid_sql(centroids)], "0")
    for _ in range(max_passes):
        old_cluster = _nearest_centroid_sql(centroids)
        new_cluster = _nearest_centroid_sql(means)
        next_means, reassigned = _compute_group_means(
            points, [new_cluster], f"count_if({new_cluster} <> {old_cluster})"
        )
        if reassigned.sum() <= CONVERGENCE_TOLERANCE * stats["customers"]:
            break
        centroids, means = means, next_means
    else:
        log.warning("the clusters had not settled after %d passes", max_passes)
    return points.selectExpr(
        *customers.columns, f"{_nearest_centroid_sql(centroids)} AS cluster"
    )
