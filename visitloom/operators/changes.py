"""Row-level diffs between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two versions on a unique, non-null ``key``, returning their rows as ``old`` and ``new`` structs.

    ``change`` is ``insert``, ``delete``, ``update`` or ``same``. Field comparison is null-safe.
    """
    old_row, new_row = col("old"), col("new")
    change_type = (
        when(old_row.isNull(), "insert")
        .when(new_row.isNull(), "delete")
        .when(old_row == new_row, "same")
        .otherwise("update")
    )
    row_struct = struct(*new_df.columns)
    joined_df = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key, "full"
    )
    return joined_df.withColumn("change", change_type)


def rows_before(diff_df: DataFrame) -> DataFrame:
    """Return the old version of every updated or deleted row."""
    return diff_df.where(col("change").isin("update", "delete")).select("old.*")


def rows_after(diff_df: DataFrame) -> DataFrame:
    """Return the new version of every inserted or updated row."""
    return diff_df.where(col("change").isin("insert", "update")).select("new.*")


def build_change_report(diff_df: DataFrame) -> DataFrame:
    """Return each row's new values (old values for deletes) with its ``change`` type."""
    return diff_df.select(coalesce("new", "old").alias("row"), "change").select(
        "row.*", "change"
    )
