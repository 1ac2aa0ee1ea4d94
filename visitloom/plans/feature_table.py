"""The stored feature table, updated incrementally on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators.changes import (
    build_change_report,
    compare_versions,
    rows_after,
    rows_before,
)
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import VersionedTable, partition_by_hash


def open_feature_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by_hash(spark, "user_id"))


def refresh_feature_table(table: VersionedTable, features: DataFrame) -> DataFrame:
    """Update the table to match ``features``, and return every existing or new user with its ``change`` type.

    Downstream systems can sync from this report instead of reloading the table. Refreshing again with the same
    features writes nothing.
    """
    existing = table.read() if table.exists else features.limit(0)
    comparison = materialize(
        compare_versions(existing, features, "user_id"), "feature-changes"
    )
    table.merge(rows_after(comparison), ["user_id"], outdated=rows_before(comparison))
    return build_change_report(comparison)
