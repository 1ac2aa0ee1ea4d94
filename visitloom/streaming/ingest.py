"""Append the log stream to tables exactly once, either row for row or deduplicated by hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from visitloom.functions.columns import known
from visitloom.operators.joins import (
    build_hot_key_predicate,
    lookup_join,
    salted_lookup_join,
)
from visitloom.operators.normalize import normalize_visits, with_visit_time
from visitloom.schemas import HIT_COLUMNS, INGESTED_VISITS, VISITOR_LOGS
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import VersionedTable, partition_by_day
from visitloom.streaming.base import StreamJob, IncrementalTableJob, is_on_time


class LogIngest(StreamJob):
    """Write normalized visits, enriched with their account's segment, to Parquet partitioned by visit day.

    Rows without a parseable timestamp are quarantined unchanged. Rows may arrive out of order and arbitrarily late.

    Accounts are materialized once per start. To avoid skew, the account join is salted for anonymous rows and for the
    hot user IDs in ``known_traffic``, a table of log rows such as a snapshot of the input directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accounts: DataFrame,
        known_traffic: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.accounts = accounts
        self.known_traffic = known_traffic

    def with_segments(self, visits: DataFrame) -> DataFrame:
        segments = materialize(
            self.accounts.select("user_id", "segment", lit(True).alias("has_account")),
            "segments",
        )
        is_hot = ~known("user_id")
        if self.known_traffic is not None:
            is_hot |= build_hot_key_predicate(self.known_traffic, ["user_id"])
        return salted_lookup_join(visits, segments, ["user_id"], is_hot=is_hot)

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        visits = (
            self.with_segments(normalize_visits(logs).where(known("visit_ts")))
            .withColumn("visit_day", col("visit_ts").cast("date"))
            .fillna(False, ["has_account"])
            .select(INGESTED_VISITS.names)
            .hint("rebalance", "visit_day")
        )
        invalid_logs = (
            with_visit_time(logs).where(~known("visit_ts")).select(logs.columns)
        )
        return {
            "visits": self.parquet_sink(visits, "visits").partitionBy("visit_day"),
            "quarantine": self.parquet_sink(invalid_logs, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.read_sink("visits", INGESTED_VISITS)

    def quarantined(self) -> DataFrame:
        return self.read_sink("quarantine", VISITOR_LOGS)


class UniqueHits(IncrementalTableJob):
    """Deduplicate on-time hits that have a client ID, appending the first occurrence of each.

    Duplicates share an event time, so a batch is compared only with the day partitions of its own hits. Older
    partitions are never reread, because duplicates of their hits can no longer be on time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            VersionedTable(
                spark, f"{folder}/table", partition_by_day("visit_day", "visit_ts")
            ),
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return (
            normalize_visits(logs)
            .where(known("web_client_id") & is_on_time())
            .select(HIT_COLUMNS)
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.exists:
            # The semi join finds a small batch's duplicates without shuffling the stored partitions.
            duplicates = lookup_join(
                self.table.read(self.table.partitions_of(batch)),
                batch,
                HIT_COLUMNS,
                "left_semi",
            )
            batch = lookup_join(batch, duplicates, HIT_COLUMNS, "left_anti")
        self.table.append(batch, marks={"batch": batch_id})
