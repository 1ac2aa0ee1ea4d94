"""Normalize the raw, all-string inputs into typed visits and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, lower

from visitloom.functions.times import parse_signup_day, parse_visit_time

LABEL_COLUMNS = ["product_id", "activity", "os"]


def lowercase_labels(logs: DataFrame) -> DataFrame:
    """Lowercase product, activity and operating system, which the shop reports in mixed case."""
    return logs.withColumns({name: lower(name) for name in LABEL_COLUMNS})


def with_visit_time(logs: DataFrame) -> DataFrame:
    """Add ``visit_ts``, parsed from ``visit_datetime``; null if the value is missing or unparseable."""
    # Predicate pushdown would inline a plain projection into every timestamp filter, parsing each row several times.
    # The optimizer can't push those filters below a generator, but still pushes down all others.
    return logs.withColumn(
        "visit_ts", explode(array(parse_visit_time(col("visit_datetime"))))
    )


def normalize_visits(logs: DataFrame) -> DataFrame:
    """Return one visit per log row, with lowercase labels and ``visit_ts`` in place of ``visit_datetime``.

    Nothing is imputed or trimmed, and all other columns pass through. Also supports streaming DataFrames.
    """
    return lowercase_labels(with_visit_time(logs)).drop("visit_datetime")


def normalize_accounts(users: DataFrame) -> DataFrame:
    """Deduplicate users by user id, keeping the earliest parseable ``signup_day`` and the minimum ``segment``."""
    segment = col("segment") if "segment" in users.columns else lit(None).cast("string")
    return (
        users.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(parse_signup_day(col("signup_date"))).alias("signup_day"),
            F.min(segment).alias("segment"),
        )
    )
