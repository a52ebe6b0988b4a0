"""Split a corpus into deterministic shards of consecutive documents, independent of input partitioning."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.stored import workspace
from tillbook.llm.tasks import (
    Columns,
    map_groups,
    batch_udf_column,
    task_count,
    sanitize_text,
)
from tillbook.operators.rows import summarize

SHARD_BYTES = 8 << 20
DOCUMENT_OVERHEAD_BYTES = 32

# Cap the shard count to bound every per-shard table. Shards grow beyond their target size if needed.
MAX_SHARDS = 1 << 20

_DOC_SORT_KEY = f"coalesce(bigint(doc_id), {np.iinfo(np.int64).min}L)"


def _compute_shard_boundaries(documents: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the minimum id of each shard, using a range-partitioned cumulative sum of text sizes."""
    size_expr = f"sum({DOCUMENT_OVERHEAD_BYTES} + coalesce(octet_length(text), 0))"
    sizes = summarize(
        documents, [f"{_DOC_SORT_KEY} AS id"], size=size_expr
    ).repartitionByRange("id")
    with workspace(documents.sparkSession) as materializer:
        partitioned_sizes = materializer(
            sizes.withColumn("part", F.spark_partition_id())
        ).frame
        partition_offsets = summarize(
            partitioned_sizes, ["part"], size="sum(size)"
        ).selectExpr(
            "part",
            "sum(size) OVER (ORDER BY part) - size AS before",
            f"greatest({shard_bytes}, ceil(sum(size) OVER () / {MAX_SHARDS})) AS shard_bytes",
        )
        shard_assignments = partitioned_sizes.join(
            F.broadcast(partition_offsets), "part"
        ).selectExpr(
            "id",
            "(before + sum(size) OVER (PARTITION BY part ORDER BY id) - size) DIV shard_bytes AS shard",
        )
        return np.sort(
            summarize(shard_assignments, ["shard"], id="min(id)")
            .toArrow()["id"]
            .to_numpy()
        )


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Assign integer ``shard`` ids to partitions round-robin. Hash partitioning on so few keys would cause skew."""
    return df.repartitionById(task_count(df.sparkSession), "shard")


def map_shards(
    documents: DataFrame,
    func: Callable[[int, pa.Table], Columns],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Call ``func`` with each shard's id and its ``doc_id`` and ``text`` columns. Texts are shuffled once.

    Shards and their rows are ordered by ``doc_id``, nulls first, with ties broken by ``text``.
    """
    spark = documents.sparkSession
    shard_boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(documents.select("doc_id", "text"), shard_bytes)
    )

    def assign_shards(rows: pa.RecordBatch) -> Columns:
        return {
            "shard": np.searchsorted(
                shard_boundaries.value, rows["id"].to_numpy(), "right"
            )
            - 1
        }

    def sort_and_apply(rows: pa.Table) -> Columns:
        sorted_rows = rows.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        return func(rows["shard"][0].as_py(), sorted_rows.combine_chunks())

    shard_col = batch_udf_column(
        spark, assign_shards, "shard int", id=F.expr(_DOC_SORT_KEY)
    )["shard"]
    sharded = documents.select(
        shard_col.alias("shard"), F.col("doc_id").cast("long"), sanitize_text()
    )
    return map_groups([repartition_by_shard(sharded)], "shard", sort_and_apply, schema)
