"""A merge-on-read table for frequent small upserts, which writes only the changed rows.

A copy-on-write merge rewrites every affected partition, and a batch of users affects them all. Changes are therefore
appended to a separate partition, applied at read time, and periodically compacted into the base partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from visitloom.functions.columns import known
from visitloom.sources.stored_table import Partitioning, VersionedTable

CHANGES_PARTITION = "changes"
COMPACTION_INTERVAL = 20


class UpsertTable:
    """A table with unique, non-null ``keys``. Pending changes are compacted every ``compact_every`` versions.

    ``is_final`` optionally identifies rows that are never updated or deleted. These are read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        keys: list[str],
        compact_every: int = COMPACTION_INTERVAL,
        is_final: Column | None = None,
    ) -> None:
        self.keys = keys
        self.compact_every = compact_every
        self.is_final = lit(False) if is_final is None else is_final.eqNullSafe(True)
        partition_expr = when(known("_version"), CHANGES_PARTITION).otherwise(
            partitioning.value
        )
        self.stored = VersionedTable(
            spark, path, Partitioning(partitioning.name, partition_expr)
        )

    @property
    def version(self) -> int:
        return self.stored.version

    @property
    def exists(self) -> bool:
        return self.stored.exists

    @property
    def marks(self) -> Mapping[str, object]:
        return self.stored.marks

    def read(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the current rows. ``partition_filter`` prunes base partitions only, not pending changes."""
        merged = self.stored.read(
            filter(partition_filter, set(self.stored.partitions) - {CHANGES_PARTITION})
        )
        if CHANGES_PARTITION in self.stored.partitions:
            merged = self._overlaid(merged, self.stored.read([CHANGES_PARTITION]))
        return merged.drop("_version", "_removed")

    def merge(
        self,
        upserts: DataFrame,
        outdated: DataFrame | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert rows by key. ``outdated`` holds existing rows that were deleted or moved to another partition."""

        def with_change_metadata(df: DataFrame, is_deleted: bool) -> DataFrame:
            return df.withColumns(
                {"_version": lit(self.version + 1), "_removed": lit(is_deleted)}
            )

        changes = with_change_metadata(upserts, False)
        if not self.exists:
            self.stored.write(_mark_compacted(changes), marks)
            return
        if outdated is not None:
            changes = changes.unionByName(with_change_metadata(outdated, True))
        if self.version % self.compact_every:
            self.stored.append(changes, marks=marks, grouped=True)
            return
        changes = changes.unionByName(self.stored.read([CHANGES_PARTITION]))
        affected = self.stored.partitions_of(_mark_compacted(changes))
        self.stored.append(
            _mark_compacted(self._overlaid(self.stored.read(affected), changes)),
            [*affected, CHANGES_PARTITION],
            marks,
        )

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        final_rows = base.unionByName(changes).where(self.is_final & ~col("_removed"))
        base = base.where(~self.is_final)
        changes = changes.where(~self.is_final)
        latest = max_by(
            struct(*base.columns), struct("_version", ~col("_removed"))
        ).alias("latest")
        upserts = (
            changes.groupBy(self.keys)
            .agg(latest)
            .select("latest.*")
            .where(~col("_removed"))
        )
        return upserts.unionByName(
            base.join(changes.select(self.keys), self.keys, "left_anti")
        ).unionByName(final_rows)


def _mark_compacted(df: DataFrame) -> DataFrame:
    return df.withColumn("_version", lit(None).cast("int"))
