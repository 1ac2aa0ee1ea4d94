"""Streaming windowed counts. Each batch's counts are added to the stored totals, so batch order doesn't matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, window
from pyspark.sql.streaming import DataStreamWriter

from visitloom.functions.activities import activity_counts, is_pageload
from visitloom.functions.columns import known, sum_columns
from visitloom.functions.times import from_zoned, to_zoned
from visitloom.operators.normalize import normalize_visits, with_visit_time
from visitloom.operators.ranking import top_n_per_group
from visitloom.schemas import VISITOR_LOGS
from visitloom.sources.stored_table import VersionedTable, partition_by_day
from visitloom.sources.upserts import UpsertTable
from visitloom.streaming.base import IncrementalTableJob, is_batch_committed, is_on_time


def _assign_windows(
    visits: DataFrame, length: str, slide: str | None = None
) -> DataFrame:
    """Return one row per on-time visit and window containing it, with a ``window_start`` column."""
    windowed = visits.where(is_on_time()).select(
        "*", window(to_zoned(col("visit_ts")), length, slide)
    )
    return windowed.withColumn("window_start", from_zoned(col("window.start")))


class HourlyActivity(IncrementalTableJob):
    """Count visits, anonymous visits, pageloads and clicks per hour and operating system.

    Rows that are not on time go to a separate sink.
    """

    KEYS, COUNTS = ("hour_start", "os"), (
        "visits",
        "anonymous_visits",
        "pageloads",
        "clicks",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            VersionedTable(
                spark, f"{folder}/table", partition_by_day("day", "hour_start")
            ),
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        windowed = _assign_windows(normalize_visits(logs), "1 hour")
        return windowed.select(
            col("window_start").alias("hour_start"), "os", "user_id", "activity"
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        anonymous_count = count_if(~known("user_id")).alias("anonymous_visits")
        return batch.groupBy(*self.KEYS).agg(*activity_counts(), anonymous_count)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.table.partitions_of(batch) if self.table.exists else []
        totals = (
            self.with_stored(batch, affected_days)
            .groupBy(*self.KEYS)
            .agg(*sum_columns(*self.COUNTS))
        )
        self.table.append(totals, replacing=affected_days, marks={"batch": batch_id})

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        uncounted = with_visit_time(logs).where(~is_on_time()).select(logs.columns)
        return super().writers(logs) | {
            "uncounted": self.parquet_sink(uncounted, "uncounted")
        }

    def uncounted(self) -> DataFrame:
        """Return the raw rows that arrived late or had a future or missing event time."""
        return self.read_sink("uncounted", VISITOR_LOGS)


class TrendingProducts(IncrementalTableJob):
    """Maintain the top products by pageloads in each sliding window, ranked from 1."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        count: int = 5,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        partitioning = partition_by_day("day", "window_start")
        super().__init__(
            spark, folder, VersionedTable(spark, f"{folder}/table", partitioning)
        )
        self.totals = UpsertTable(
            spark, f"{folder}/totals", partitioning, ["window_start", "product_id"]
        )
        self.count = count
        self.length = length
        self.slide = slide

    def prepare(self, logs: DataFrame) -> DataFrame:
        pageloads = normalize_visits(logs).where(is_pageload() & known("product_id"))
        return _assign_windows(pageloads, self.length, self.slide).select(
            self.totals.keys
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(self.totals.keys).agg(F.count("*").alias("pageloads"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update totals and ranks. Counts only grow, so only the previous top N and updated products are candidates."""
        affected_days = self.table.partitions_of(batch)
        keys = self.totals.keys

        def read_affected_totals() -> DataFrame:
            return self.totals.read(lambda day: day in affected_days).join(
                batch, keys, "left_semi"
            )

        if not is_batch_committed(self.totals, batch_id):
            new_totals = (
                read_affected_totals()
                .union(batch)
                .groupBy(keys)
                .agg(*sum_columns("pageloads"))
                if self.totals.exists
                else batch
            )
            self.totals.merge(new_totals, marks={"batch": batch_id})
        candidates = self.with_stored(read_affected_totals(), affected_days).groupBy(
            keys
        )
        counts = candidates.agg(F.max("pageloads").alias("pageloads"))
        order_by = [desc("pageloads"), "product_id"]
        ranked = top_n_per_group(
            counts, ["window_start"], order_by, self.count, "product_rank"
        )
        ranked = ranked.select(
            "window_start", "product_rank", "product_id", "pageloads"
        )
        self.table.append(ranked, replacing=affected_days, marks={"batch": batch_id})
