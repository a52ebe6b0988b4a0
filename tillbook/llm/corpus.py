"""Multi-pass corpus reads, each joined to annotations for a subset of the documents.

Small annotation tables are broadcast, which avoids shuffling the text. The first table that is too
large to broadcast triggers a bucketed write of the documents. After that only annotations are
shuffled, so the text is shuffled at most once regardless of how many passes an operator makes.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.stored import MaterializedTable, join_lookup
from tillbook.llm.tasks import task_count, sanitize_text, nest_columns
from tillbook.sources.scratch import new_scratch_path

# Rows that share an id are distinguished by a hash of their text.
DOCUMENT_KEY = ["doc_id", "version"]

# Maximum annotation size per bucket for a shuffle hash join, which avoids sorting the text.
HASHED_BYTES = 64 << 20


def _extract_texts(df: DataFrame) -> DataFrame:
    return (
        df.filter("doc_id IS NOT NULL")
        .withColumn("text", sanitize_text("row.text"))
        .drop("row")
    )


class Corpus:
    """Documents that can be joined to tables with at most one row per ``DOCUMENT_KEY`` and no null ids."""

    def __init__(self, documents: DataFrame):
        self._spark = documents.sparkSession
        self._rows = nest_columns(
            documents, F.col("doc_id").cast("long"), F.xxhash64("text").alias("version")
        )
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        self._buckets = min(task_count(self._spark), max_buckets)

    @cached_property
    def _bucketed(self) -> DataFrame:
        """The documents with non-null ids, bucketed by ``DOCUMENT_KEY``.

        Spark only supports bucketed writes through the catalog. The returned DataFrame retains the
        bucket spec, so the catalog entry is dropped immediately.
        """
        table_name = f"tillbook_corpus_{uuid.uuid4().hex}"
        partitioned = self._rows.filter("doc_id IS NOT NULL").repartition(
            self._buckets, *DOCUMENT_KEY
        )
        writer = partitioned.write.bucketBy(self._buckets, *DOCUMENT_KEY).option(
            "path", new_scratch_path(self._spark, "corpus")
        )
        try:
            writer.saveAsTable(table_name, "parquet")
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _join(self, annotation_table: MaterializedTable, how: str) -> DataFrame:
        if annotation_table.is_small:
            return join_lookup(self._rows, annotation_table, DOCUMENT_KEY, how)
        strategy = (
            "shuffle_hash"
            if annotation_table.bytes <= self._buckets * HASHED_BYTES
            else "merge"
        )
        return self._bucketed.join(
            annotation_table.frame.hint(strategy), DOCUMENT_KEY, how
        )

    def texts(self) -> DataFrame:
        """Return ``doc_id``, ``version`` and the full ``text`` for rows with a non-null id."""
        return _extract_texts(self._rows)

    def texts_with(
        self, annotation_table: MaterializedTable, how: str = "inner"
    ) -> DataFrame:
        """Return ``texts()`` joined to ``annotation_table``."""
        return _extract_texts(self._join(annotation_table, how))

    def rows_with(self, annotation_table: MaterializedTable) -> DataFrame:
        """Left-join every input row, as the struct ``row``, to its annotations. Null-id rows are never shuffled."""
        joined = self._join(annotation_table, "left")
        if annotation_table.is_small:
            return joined
        return joined.unionByName(
            self._rows.filter("doc_id IS NULL"), allowMissingColumns=True
        )
