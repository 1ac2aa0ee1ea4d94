"""Incrementally maintain repaired visits and user features. Rows may arrive out of order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.operators.changes import rows_after, rows_before
from visitloom.operators.features import (
    merge_visit_aggregates,
    build_features_from_aggregates,
    aggregate_visits,
)
from visitloom.operators.normalize import LABEL_COLUMNS, normalize_visits
from visitloom.operators.repair import repair_visits
from visitloom.operators.revise import had_missing_values, compute_repair_changes
from visitloom.schemas import FEATURES, VISIT_COLUMNS
from visitloom.sources.stored_table import (
    VersionedTable,
    partition_by_day,
    partition_by_hash,
)
from visitloom.sources.upserts import COMPACTION_INTERVAL, UpsertTable
from visitloom.streaming.base import IncrementalTableJob, is_batch_committed


class LiveRepairedVisits(IncrementalTableJob):
    """Maintain the repaired visits. After each batch, the table matches a full repair of all rows read so far.

    All input rows are retained in a second table, because rows outside the period can still supply timestamps for
    imputation and may be moved into the period.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: RunConfig = DEFAULT_RUN_CONFIG
    ) -> None:
        partitioning = partition_by_day("visit_day", "visit_ts")
        super().__init__(
            spark,
            folder,
            UpsertTable(
                spark,
                f"{folder}/table",
                partitioning,
                ["log_id"],
                is_final=~had_missing_values(),
            ),
        )
        self.period = config.period
        self.match_null_keys = config.match_null_keys
        self.arrivals = VersionedTable(
            spark, f"{folder}/arrivals", partition_by_day("received_day", "received_at")
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return normalize_visits(logs).select(*VISIT_COLUMNS, "received_at")

    def reduce(self, batch: DataFrame) -> DataFrame:
        # A client's visits share most values, so sorting by client improves file and shuffle compression.
        return batch.sortWithinPartitions("web_client_id", "visit_ts")

    def store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if is_batch_committed(self.arrivals, batch_id):
            return super().store(batch, batch_id)
        batch_with_id = batch.withColumn("batch", lit(batch_id).cast("long"))
        self.arrivals.append(batch_with_id, marks={"batch": batch_id}, grouped=True)
        return (
            self.arrivals.read_last_write()
            .where(col("batch") == batch_id)
            .drop("batch")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        visits = self.arrivals.read().select(VISIT_COLUMNS)
        if self.table.exists:
            changes = compute_repair_changes(
                self.table.read(),
                visits,
                batch,
                self.period,
                match_null_keys=self.match_null_keys,
                appended=True,
            )
            self.table.merge(
                rows_after(changes),
                outdated=rows_before(changes),
                marks=commit_metadata,
            )
        else:
            self.table.merge(
                repair_visits(
                    visits, self.period, match_null_keys=self.match_null_keys
                ),
                marks=commit_metadata,
            )


class LiveUserFeatures(IncrementalTableJob):
    """Maintain the eight features of every account, using reported values without imputation.

    Each batch appends partial aggregates to a second table, then recomputes and upserts its users' features from all
    their aggregates. The aggregates are periodically compacted to one row per user and value within the period. The
    set of accounts is fixed at the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accounts: DataFrame,
        config: RunConfig = DEFAULT_RUN_CONFIG,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        partitioning = partition_by_hash(spark, "user_id")
        super().__init__(
            spark,
            folder,
            UpsertTable(
                spark, f"{folder}/table", partitioning, ["user_id"], compact_every
            ),
        )
        self.tallies = VersionedTable(spark, f"{folder}/tallies", partitioning)
        self.accounts, self.config = accounts, config

    def prepare(self, logs: DataFrame) -> DataFrame:
        return normalize_visits(logs).select("user_id", "visit_ts", *LABEL_COLUMNS)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return merge_visit_aggregates(aggregate_visits(batch, self.config))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        batch_users = batch.select("user_id").distinct()
        if not is_batch_committed(self.tallies, batch_id):
            if (
                self.tallies.exists
                and self.tallies.version % self.table.compact_every == 0
            ):
                self.tallies.write(
                    merge_visit_aggregates(self.tallies.read().union(batch)),
                    commit_metadata,
                )
            else:
                self.tallies.append(batch, marks=commit_metadata)
        accounts = (
            self.table.read().join(batch_users, "user_id", "left_semi")
            if self.table.exists
            else self.accounts
        )
        aggregates = merge_visit_aggregates(
            self.tallies.read().join(batch_users, "user_id", "left_semi")
        )
        features = build_features_from_aggregates(
            accounts.select("user_id", "signup_day"),
            aggregates,
            self.config,
            "signup_day",
        )
        self.table.merge(features, marks=commit_metadata)

    def result(self) -> DataFrame:
        return self.table.read().select(FEATURES.names)
