"""Shuffle patterns shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from visitloom.llm.tables import doc_join_key, unique_column_name
from visitloom.operators.joins import (
    lookup_join,
    lookup_join_by_salt_mask,
    collect_salt_mask,
)

CELL_SIZE = 1024

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until garbage collection, and a multi-step operator needs disk space for all steps at once.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_CLEANUP_SETTING, previous_value)


def join_doc_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join ``results_df`` (at most one row per ``doc`` key) onto ``docs``, overwriting columns with the same names."""
    join_key = unique_column_name(docs, "doc")
    keyed_df = docs.withColumn(join_key, doc_join_key()).drop(
        *results_df.drop("doc").columns
    )
    return lookup_join(
        keyed_df, results_df.withColumnRenamed("doc", join_key), [join_key]
    ).drop(join_key)


def filter_candidate_buckets(entries_df: DataFrame, salt_col: str) -> DataFrame:
    """Keep the entries of buckets that contain a candidate pair, adding ``n_hosts`` and ``n_guests``.

    Every entry is a probe ("guest") of its ``bucket`` and is compared with the indexed entries ("hosts"), which are
    marked ``is_host``. The join is salted on ``salt_col`` to distribute each bucket across tasks.

    Neither side of the join is broadcast. Entries come from an explode, which Spark estimates at one row per input
    row, so it would mistake millions of them for a small table and collect them on the driver.
    """
    aggs = (
        count_if("is_host").alias("n_hosts"),
        count("*").alias("n_guests"),
        collect_salt_mask(salt_col, lit(True)),
    )
    buckets_df = (
        entries_df.groupBy("bucket").agg(*aggs).where("n_hosts > 0 AND n_guests > 1")
    )
    return lookup_join_by_salt_mask(
        entries_df, buckets_df.hint("merge"), ["bucket"], salt_col, "inner"
    )


def in_cells(
    entries_df: DataFrame, hash_col: str, side: int = CELL_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed and probe entries, replicated so that each pair in a bucket shares exactly one ``cell``.

    Expects the output of ``filter_candidate_buckets``. Large buckets are hash-partitioned on ``hash_col`` into a grid
    of cells, each with about ``side`` indexed entries and ``side`` probes.
    """
    n_rows = ceil(col("n_hosts") / side)
    n_columns = ceil(col("n_guests") / side)
    row = pmod(xxhash64(hash_col), n_rows)
    column = pmod(xxhash64(hash_col), n_columns)
    row_cells = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_cells = sequence(column, n_rows * n_columns - 1, n_columns)
    indexed_df = entries_df.where("is_host").withColumn("cell", explode(row_cells))
    return indexed_df, entries_df.withColumn("cell", explode(column_cells))
