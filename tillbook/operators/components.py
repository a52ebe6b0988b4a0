"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Here a link
is a hyperedge: it may connect any number of members and is never expanded into pairwise edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from tillbook.operators.rows import summarize
from tillbook.sources.scratch import materialize, materialize_with_metrics


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label members so that two share a ``label`` if and only if a path of links connects them.

    ``memberships`` is a materialized table of distinct (``member``, ``link``) rows. Isolated members
    are omitted. Each label is an arbitrary member of its component.

    Each iteration orders the members randomly and merges every member into the first one it shares
    a link with. That shrinks the graph by a constant factor, so even a long path converges in a
    logarithmic number of iterations. Both sides of every join are materialized, which lets adaptive
    query execution split a skewed link or member.
    """
    contractions = []
    for seed in count():
        hashed = memberships.selectExpr(
            "link", f"struct(xxhash64({seed}, member) AS lot, member) AS ticket"
        )
        link_stats = summarize(
            hashed, ["link"], ticket="min(ticket)", members="count(*)"
        )
        edges, metrics = materialize_with_metrics(
            link_stats.filter("members > 1").drop("members"), links="count(*)"
        )
        if not metrics["links"]:
            break
        linked = memberships.join(edges, "link")
        mapping = materialize(summarize(linked, ["member"], label="min(ticket).member"))
        contractions.append(mapping)
        memberships = materialize(
            linked.join(mapping, "member")
            .selectExpr("label AS member", "link")
            .distinct()
        )

    labels = memberships.selectExpr("member", "member AS label").filter("false")
    for mapping in reversed(contractions):
        resolved = labels.selectExpr("member AS label", "label AS final_label")
        labels = mapping.join(resolved, "label", "left").selectExpr(
            "member", "coalesce(final_label, label) AS label"
        )
    return labels
