"""Streaming jobs that finalize a visit only once all visits up to its event time, plus any look-ahead, have arrived.

Files delivered together may overlap in time, so a batch with only some of them can't advance the watermark. Batches
only buffer their visits, and finalization runs after all delivered files have been read. Visits that can't be finalized
yet stay pending in hourly partitions, which are reread only once the watermark reaches them. Pending and finalized rows
share one table, so finalization is a single atomic commit.

The watermark is the ``complete_before`` value in the table's commit metadata, not a Spark watermark.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from datetime import datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    substring,
    translate,
    when,
)

from visitloom.functions.times import timestamp_lit
from visitloom.sources.stored_table import Partitioning, VersionedTable
from visitloom.streaming.base import ALLOWED_DELAY, IncrementalTableJob

log = logging.getLogger(__name__)

# Prefix of pending partitions. Newly read visits use the bare prefix, which sorts before all hourly partitions.
WAITING = "waiting-"
BEHIND = "behind"


class FinalizingJob(IncrementalTableJob):
    """A job that partitions finalized rows by visit day and intermediate rows by their ``state`` column."""

    def __init__(
        self, spark: SparkSession, folder: str, look_ahead: timedelta = timedelta(0)
    ) -> None:
        partitioning = Partitioning(
            "part", coalesce("state", col("visit_ts").cast("date").cast("string"))
        )
        super().__init__(
            spark, folder, VersionedTable(spark, f"{folder}/table", partitioning)
        )
        self.look_ahead = look_ahead

    @abstractmethod
    def settle(self, ready_visits: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows to append and the partitions they replace, given all pending visits before the watermark.

        Rows within ``look_ahead`` of the watermark are not appended yet; their visits are passed again later.
        """

    @property
    def waiting(self) -> list[str]:
        """The partitions that hold pending visits."""
        return [name for name in self.table.partitions if name.startswith(WAITING)]

    def settled(self) -> DataFrame:
        return self.table.read(
            name for name in self.table.partitions if name[0].isdigit()
        )

    def behind(self) -> DataFrame:
        """Return the on-time visits that were excluded because they were delivered after the watermark passed them."""
        return self.table.read([BEHIND]).drop("state")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_behind_watermark = col("visit_ts") < timestamp_lit(
            self._time("settled_before")
        )
        max_received_at, excluded_count = batch.agg(
            F.max("received_at"), count_if(is_behind_watermark)
        ).first()
        if excluded_count:
            log.warning(
                "%d visits came after later deliveries, and are set aside in %s",
                excluded_count,
                self.table.path,
            )
        commit_metadata = {"batch": batch_id}
        if max_received_at:
            commit_metadata["complete_before"] = max(
                max_received_at - ALLOWED_DELAY, self._time("complete_before")
            ).isoformat()
        new_visits = batch.drop("received_at").withColumn(
            "state", when(is_behind_watermark, BEHIND).otherwise(WAITING)
        )
        self.table.append(new_visits, marks=commit_metadata)

    def catch_up(self, logs: DataFrame) -> None:
        super().catch_up(logs)
        if WAITING in self.waiting:
            self._advance(self._time("complete_before"))

    def follow(self, logs: DataFrame, every: str) -> None:
        poll_interval = (
            self.spark.range(1).select(expr(f"INTERVAL '{every}'")).first()[0]
        )
        while True:
            self.catch_up(logs)
            sleep(poll_interval.total_seconds())

    def close(self) -> None:
        """Mark the end of the stream and finalize all pending visits."""
        if self.waiting:
            self._advance(datetime.max)

    def _time(self, key: str) -> datetime:
        return datetime.fromisoformat(
            self.table.marks.get(key, datetime.min.isoformat())
        )

    def _advance(self, watermark: datetime) -> None:
        visit_ts = col("visit_ts")
        ready_partitions = [
            name
            for name in self.waiting
            if name <= WAITING + watermark.isoformat(timespec="hours")
        ]
        visits = self.table.read(ready_partitions).drop("state")
        is_final = visit_ts < timestamp_lit(watermark - self.look_ahead)
        finalized, replaced_partitions = self.settle(
            visits.where(visit_ts < timestamp_lit(watermark))
        )
        hour = translate(
            substring(visit_ts.cast("string"), 1, len("YYYY-MM-DD HH")), " ", "T"
        )
        pending = visits.where(~is_final).withColumn(
            "state", concat(lit(WAITING), hour)
        )
        output_df = pending.unionByName(
            finalized.where(is_final), allowMissingColumns=True
        )
        commit_metadata = {
            "settled_before": watermark.isoformat(),
            "settlings": self.table.marks.get("settlings", 0) + 1,
        }
        self.table.append(
            output_df,
            replacing=[*ready_partitions, *replaced_partitions],
            marks=commit_metadata,
        )
