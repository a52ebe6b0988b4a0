"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import factorize
from tillbook.llm.stored import Materializer, join_lookup
from tillbook.llm.tasks import Columns, map_groups
from tillbook.operators.rows import summarize

LINKS_PER_TASK = 500_000


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Every node points directly to the smallest node in its tree."""
    while True:
        disjoint = roots[src] != roots[dst]
        if not disjoint.any():
            return
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def _label_components_locally(links: pa.Table) -> Columns:
    endpoints, members = factorize(
        pa.concat_arrays([*links["member"].chunks, *links["other"].chunks])
    )
    roots = np.arange(len(members))
    union_edges(roots, *endpoints.reshape(2, -1))
    return {"member": members, "label": members[roots]}


def label_components(
    links: DataFrame, materializer: Materializer, seed: int = 0
) -> DataFrame:
    """Assign a connected component ``label`` to each node in the (``member``, ``other``) edge list.

    Each iteration contracts every node into its first neighbour in a random order, which shrinks even a
    long chain by a constant factor. Once at most ``LINKS_PER_TASK`` edges remain, a single task finishes labelling.
    """
    edges = materializer(links.filter("member != other").select("member", "other"))
    if edges.rows <= LINKS_PER_TASK:
        dtype = dict(links.dtypes)["member"]
        grouped = edges.frame.selectExpr("*", "true AS rest")
        return materializer(
            map_groups(
                [grouped],
                "rest",
                _label_components_locally,
                f"member {dtype}, label {dtype}",
            )
        ).frame

    neighbours = edges.frame.selectExpr(
        "explode(array(member, other)) AS member", "array(member, other) AS ends"
    )
    neighbours = neighbours.selectExpr("member", "explode(ends) AS other")
    labels = materializer(
        summarize(
            neighbours, ["member"], label=f"min_by(other, xxhash64({seed}, other))"
        )
    )
    contracted = edges.frame
    for _ in range(2):
        relabelled = join_lookup(contracted, labels, ["member"], spread_by="other")
        contracted = relabelled.selectExpr("other AS member", "label AS other")
    contracted = contracted.selectExpr(
        "least(member, other) AS member", "greatest(member, other) AS other"
    )
    final_labels = materializer(
        label_components(contracted.distinct(), materializer, seed + 1).toDF(
            "label", "final_label"
        )
    )
    labelled = join_lookup(
        labels.frame, final_labels, ["label"], "left", spread_by="member"
    )
    return labelled.selectExpr("member", "coalesce(final_label, label) AS label")


def find_component_minimums(
    members: DataFrame, links: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the minimum ``place`` in the component of each ``member`` that has exact duplicates or edges.

    ``members`` has one row per distinct value: ``member``, its row count ``copies`` and its own minimum ``place``.
    """
    labelled = members.join(
        label_components(links, materializer), "member", "left"
    ).filter("copies > 1 OR label IS NOT NULL")
    duplicates = materializer(
        labelled.selectExpr("member", "coalesce(label, member) AS label", "place")
    ).frame
    minimums = materializer(summarize(duplicates, ["label"], place="min(place)"))
    return join_lookup(
        duplicates.drop("place"), minimums, ["label"], spread_by="member"
    ).drop("label")
