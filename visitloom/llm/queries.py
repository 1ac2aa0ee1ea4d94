"""Queries that run each operator with default parameters on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from visitloom.llm import byte_bpe, class_lm
from visitloom.llm.decontamination import flag_contaminated
from visitloom.llm.expressions import split_into_words
from visitloom.llm.line_dedup import dedupe_lines
from visitloom.llm.quality_rules import assess_quality
from visitloom.llm.simhash import find_near_duplicate_groups
from visitloom.llm.substring_dedup import remove_duplicate_substrings
from visitloom.llm.tables import read_table, tokenizer_path
from visitloom.llm.token_counts import count_tokens

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_MODEL = "piece_bpe_32k.model"

# Documents are hashed by id into seven folds; one fold is held out from language model training.
FOLDS, HELD_OUT_FOLD = 7, 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with failed lines removed."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    quality_df = assess_quality(_read_texts(spark, data_dir)).drop("text")
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedupe_lines(_read_texts(spark, data_dir)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and return per-document word counts and a digest of the cleaned text."""
    digest = sha2(concat_ws(" ", split_into_words(col("clean_text"))), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    flagged_df = flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based model trained on six of seven folds. Null ids are never held out."""
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out)
    return class_lm.score(
        docs, class_lm.train(docs.where("NOT held_out")), keep=["doc_id", "held_out"]
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests for verifying both steps."""
    return byte_bpe.encode_and_decode(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
