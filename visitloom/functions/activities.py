"""Predicates and aggregates for pageloads and clicks. The ``activity`` column must already be lower-cased."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

PAGELOAD = "pageload"
CLICK = "click"


def is_pageload() -> Column:
    return col("activity") == PAGELOAD


def is_click() -> Column:
    return col("activity") == CLICK


def activity_counts(total_alias: str = "visits") -> list[Column]:
    """Return count aggregates for all rows (named ``total_alias``), ``pageloads`` and ``clicks``."""
    return [
        count("*").alias(total_alias),
        count_if(is_pageload()).alias("pageloads"),
        count_if(is_click()).alias("clicks"),
    ]
