"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module counts each distinct value
first, then uses a skew-safe running total to assign each value its range of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from visitloom.functions.columns import known
from visitloom.operators.joins import lookup_join
from visitloom.operators.ordered import with_running_aggregates, sum_before
from visitloom.sources.scratch import materialize


def compute_value_positions(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value of ``value_col``.

    ``equal`` counts the group's rows with this value, ``smaller`` its lower values, and ``total`` its non-null values.
    """
    counts_df = (
        df.where(known(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    counts_df = materialize(counts_df, "value-counts")
    totals_df = counts_df.groupBy(*keys).agg(F.sum("equal").alias("total"))
    return lookup_join(
        with_running_aggregates(
            counts_df, keys, [value_col], smaller=sum_before(col("equal"))
        ),
        totals_df,
        keys,
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``compute_value_positions`` output to the value at a one-based ``position`` in ascending order."""
    contains_position = (col("smaller") < position) & (
        position <= col("smaller") + col("equal")
    )
    return F.max(when(contains_position, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``compute_value_positions`` output to the nearest-rank percentile given by ``percent``."""
    return value_at(value_col, expr(f"(total * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate ``compute_value_positions`` output to the median, averaging the two middle values for even counts."""
    lower = value_at(value_col, expr("(total + 1) div 2"))
    upper = value_at(value_col, expr("total div 2 + 1"))
    return (lower.cast("double") + upper) / 2
