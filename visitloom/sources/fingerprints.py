"""Fingerprints for detecting whether an input has changed since an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def fingerprint_rows(df: DataFrame) -> str:
    """Return an order-independent fingerprint of all rows."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a file, directory or glob by file paths, sizes and modification times. No content is read."""
    return fingerprint_rows(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )
