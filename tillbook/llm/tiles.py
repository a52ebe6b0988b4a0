"""Pairwise comparison within buckets of any size, without materializing all pairs.

Each bucket is split into tiles of bounded size. Spark generates the tile pairs, and a task compares
each pair in NumPy, emitting at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.components import union_edges
from tillbook.llm.stored import Materializer, join_lookup
from tillbook.llm.tasks import Columns, map_batches
from tillbook.operators.rows import summarize

# Takes the items of two tiles and yields their boolean match matrix in consecutive chunks of rows.
Comparison = Callable[[pa.StructArray, pa.StructArray], Iterable[np.ndarray]]

CELLS_PER_STEP = 1 << 17


def iter_row_slices(left: pa.Array, right: pa.Array) -> Iterator[slice]:
    """Yield row slices of ``left`` whose comparison matrix with ``right`` has about ``CELLS_PER_STEP`` cells."""
    step = max(1, CELLS_PER_STEP // len(right))
    return (slice(start, start + step) for start in range(0, len(left), step))


def _link_two_tiles(
    left: pa.StructArray, right: pa.StructArray | None, compare: Comparison
) -> Columns:
    is_same_tile = right is None
    items = left if is_same_tile else pa.concat_arrays([left, right])
    copies = (
        items.field("copies").to_numpy()
        if "copies" in items.type.names
        else np.ones(len(items), np.int64)
    )
    roots = np.arange(len(items))
    n_links = np.zeros(len(items), np.int64)
    row_offset = 0
    for matches in compare(left, left if is_same_tile else right):
        src, dst = np.divmod(np.flatnonzero(matches), matches.shape[1])
        src = src + row_offset
        dst = dst if is_same_tile else dst + len(left)
        src, dst = src[src < dst], dst[src < dst]
        row_offset += len(matches)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_edges(roots, src, dst)
    matched = np.flatnonzero(n_links)
    members = items.field("member")
    return {
        "member": members.take(matched),
        "other": members.take(roots[matched]),
        "n_links": n_links[matched],
    }


def link_in_tiles(
    members_df: DataFrame,
    compare: Comparison,
    materialize_temp: Materializer,
    *,
    tile_size: int,
    item_size: str = "1",
    partner_levels: str = "array(level)",
) -> DataFrame:
    """Return edges (``member``, ``other``) with the same connectivity as the ``compare`` matches in each bucket.

    ``members_df`` has a ``bucket``, an integer ``level`` and an ``item`` struct containing ``member``,
    an optional ``copies`` count, and any fields ``compare`` needs. Each tile holds items from one level
    whose ``item_size`` sums to about ``tile_size``. It is compared only with tiles at ``partner_levels``,
    which must not be lower than its own level. Summing ``n_links`` over a member's rows gives the total
    ``copies`` of all the members it matched.
    """
    tile_counts = materialize_temp(
        summarize(
            members_df,
            ["bucket", "level"],
            tiles=f"ceil(sum({item_size}) / {tile_size})",
        )
    )
    joined_df = join_lookup(
        members_df, tile_counts, ["bucket", "level"], spread_by="item.member"
    )
    tile_keys = ["bucket", "level", "pmod(xxhash64(item.member), tiles) AS tile"]
    tiles_df = summarize(joined_df, tile_keys, items="collect_list(item)")

    tile_pairs_df = (
        tile_counts.frame.selectExpr(
            "bucket", "level", "explode(sequence(0, tiles - 1)) AS tile"
        )
        .selectExpr("*", f"explode({partner_levels}) AS other_level")
        .join(
            tile_counts.frame.toDF("bucket", "other_level", "tiles"),
            ["bucket", "other_level"],
        )
        .selectExpr(
            "*",
            "explode(sequence(if(other_level = level, tile, 0), tiles - 1)) AS other_tile",
        )
        .join(tiles_df, ["bucket", "level", "tile"])
        .join(
            tiles_df.toDF("bucket", "other_level", "other_tile", "others"),
            ["bucket", "other_level", "other_tile"],
        )
        .selectExpr(
            "items",
            "if(other_level = level AND other_tile = tile, NULL, others) AS others",
        )
    )

    def link_tile_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        for left, right in zip(batch["items"], batch["others"]):
            yield _link_two_tiles(left.values, right.values, compare)

    member_type = members_df.schema["item"].dataType["member"].dataType.simpleString()
    return map_batches(
        tile_pairs_df,
        link_tile_pairs,
        f"member {member_type}, other {member_type}, n_links long",
    )
