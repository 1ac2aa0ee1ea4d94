"""Per-user daily counts, updated incrementally with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from visitloom.functions.activities import activity_counts
from visitloom.functions.columns import known, sum_columns
from visitloom.operators.normalize import normalize_visits
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import VersionedTable, partition_by_day


def daily_counts(logs: DataFrame) -> DataFrame:
    """Aggregate visits, pageloads, clicks, and first and last timestamps per signed-in user and reported visit day."""
    return (
        normalize_visits(logs)
        .where(known("user_id", "visit_ts"))
        .groupBy("user_id", col("visit_ts").cast("date").alias("visit_day"))
        .agg(
            *activity_counts(),
            F.min("visit_ts").alias("first_ts"),
            F.max("visit_ts").alias("last_ts"),
        )
    )


class DailyRollup:
    """The ``daily_counts`` of all processed deliveries, partitioned by visit day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, partition_by_day("day", "visit_day"))

    @property
    def deliveries(self) -> list[str]:
        """The names of the deliveries already processed."""
        return self.table.marks.get("deliveries", [])

    def read(self) -> DataFrame:
        return self.table.read()

    def add_delivery(self, name: str, logs: DataFrame) -> bool:
        """Merge a delivery's counts into the affected partitions; skip it and return False if already processed.

        The name is recorded in the same commit as the counts, so retrying an interrupted run cannot double-count it.
        """
        if name in self.deliveries:
            return False
        counts, affected_days = daily_counts(logs), []
        if self.table.exists:
            counts = materialize(counts, "daily-counts")
            affected_days = self.table.partitions_of(counts)
            counts = (
                self.table.read(affected_days)
                .unionByName(counts)
                .groupBy("user_id", "visit_day")
                .agg(
                    *sum_columns("visits", "pageloads", "clicks"),
                    F.min("first_ts").alias("first_ts"),
                    F.max("last_ts").alias("last_ts"),
                )
            )
        self.table.append(
            counts,
            replacing=affected_days,
            marks={"deliveries": [*self.deliveries, name]},
        )
        return True
