"""Run the corpus operators with production settings on a directory's ``documents`` and ``embeddings`` tables.

Where an operator returns token ids, the query reports their checksum instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import encode_documents
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.language_id import identify_languages, train_language_model
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import evaluate_document_quality
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.token_counts import length_histogram
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.sources.files import join_path
from tillbook.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(sf_dir, "documents.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate selecting one of ``num_folds`` deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count at cosine similarity 0.95, its group and a representative flag."""
    return find_near_duplicate_vectors(
        spark.read.parquet(join_path(sf_dir, "embeddings.parquet"))
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the thresholds for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_document_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, sf_dir), tokenizer_file(WORD_TOKENIZER), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    return score_documents(read_documents(spark, sf_dir), in_fold(1, 5))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document count per token length, with corpus totals if that length were the context limit."""
    return length_histogram(
        read_documents(spark, sf_dir), tokenizer_file(BYTE_TOKENIZER)
    )


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 1,024-token sequences and return each piece's position, checksum and ids."""
    return pack_documents(
        documents, tokenizer_file(BYTE_TOKENIZER), end_id=0
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_sequences(read_documents(spark, sf_dir)).drop("ids")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group (Hamming distance <= 3)."""
    return near_duplicate_groups(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document's text and removed spans."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    documents = read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
