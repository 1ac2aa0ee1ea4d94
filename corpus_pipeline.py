"""From raw documents to token ids for training: clean, de-duplicate, decontaminate and encode.

Each stage takes the SparkSession, the previous stage's output, and the directory of corpus tables. All stages except the
last return only the columns of the ``documents`` table. Every stage supports empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from visitloom.llm import byte_bpe
from visitloom.llm.decontamination import flag_contaminated
from visitloom.llm.line_dedup import dedupe_lines
from visitloom.llm.quality_rules import assess_quality
from visitloom.llm.queries import BYTE_BPE_RANKS
from visitloom.llm.shuffles import prompt_shuffle_cleanup
from visitloom.llm.simhash import drop_near_duplicates
from visitloom.llm.tables import read_table, tokenizer_path, text_or_empty
from visitloom.session import create_session_builder
from visitloom.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialize_to_folder,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select([name for name in DOCUMENT_COLUMNS if name in df.columns])


def _to_cleaned_documents(df: DataFrame) -> DataFrame:
    text = col("clean_text")
    return _select_document_columns(
        df.withColumns({"text": text, "n_chars": length(text).cast("long")})
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including all documents with null or empty text."""
    return _to_cleaned_documents(
        assess_quality(_select_document_columns(docs)).where("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents whose lines are all removed.

    Rows with the same id and text produce the same result. Null text becomes an empty string.
    """
    deduped_df = dedupe_lines(_select_document_columns(docs))
    return _to_cleaned_documents(
        deduped_df.where("n_removed_lines = 0 OR n_removed_lines < n_lines")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and blank texts form a single cluster."""
    return drop_near_duplicates(_select_document_columns(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. All other rows are unchanged."""
    flagged_df = flag_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _select_document_columns(flagged_df.where("NOT contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether decoding reproduces the original text.

    Null text is treated as an empty string.
    """
    hashed_df = docs.select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return byte_bpe.encode_and_decode(
        hashed_df, tokenizer_path(BYTE_BPE_RANKS), keep=["doc_id", "text_sha256"]
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        scratch_dir = create_scratch_folder(spark, name)
        with scratch_scope(), prompt_shuffle_cleanup(spark):
            docs = materialize_to_folder(stage(spark, docs, sf_dir), scratch_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(), arguments.tables
    ).write.parquet(arguments.output)
