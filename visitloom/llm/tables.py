"""Corpus table schemas and the conventions shared by all document operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both may be null or duplicated: null texts are treated
as empty, and null ids sort last.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from visitloom.sources.tables import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def doc_join_key() -> Column:
    """Return the non-null key for joining results back to documents. It distinguishes texts that share an id."""
    return struct(
        doc_sort_key().alias("id"), xxhash64(text_or_empty()).alias("content")
    )


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
