"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema.
Handling of null, empty, long and duplicate rows is documented on the operator each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.language_id import drop_unidentified, train_language_model
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import read_documents, pack_training_sequences
from tillbook.llm.simhash import SimHashSettings, drop_near_duplicates
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.tasks import unnest_columns, nest_columns
from tillbook.llm.words import WORD_PATTERN
from tillbook.sources.files import join_path
from tillbook.sources.scratch import materialize, scratch_scope, temporary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that are outliers for their language and source."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no letters or no confident language prediction, using a model trained on the ``docs`` labels."""
    return drop_unidentified(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. Drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(nest_columns(docs, "doc_id", "text"))
    is_unchanged = F.col("n_removed_words") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return unnest_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).withColumn(
            "row", row
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them in order. Return one row per document piece, with its token ids."""
    return pack_training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_path(spark) as temp_dir:
        for name, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = materialize(
                    stage(spark, docs, sf_dir),
                    join_path(temp_dir, name),
                    compression=None,
                )
        return materialize(final_stage(spark, docs, sf_dir), compression=None)
