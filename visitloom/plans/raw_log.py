"""The stored raw visit log, with support for upserting corrections and erasing closed accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from visitloom.functions.columns import known
from visitloom.operators.account_changes import closed_users
from visitloom.operators.joins import lookup_join, salted_lookup_join
from visitloom.schemas import VISITOR_LOGS
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import VersionedTable, partition_by_day

COLUMNS = [*VISITOR_LOGS.names, "resend_id"]


class RawLog:
    """Log table keyed by ``log_id`` and partitioned by arrival day. ``resend_id`` identifies a row's source resend."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, partition_by_day("received_day", "received_at")
        )

    def create(self, logs: DataFrame) -> None:
        """Write the initial version of the log if the table does not exist."""
        if not self.table.exists:
            self.table.write(
                logs.withColumn("resend_id", lit(None).cast("long")).select(COLUMNS)
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge_resends(self, resends: DataFrame) -> None:
        """Upsert late and corrected rows, keeping the highest ``resend_id`` for each ``log_id``.

        A resend is applied only if it is newer than the stored row, so duplicate or out-of-order batches are safe.
        """
        latest_resends = get_latest_resends(resends)
        # Unlike the left join below, a semi join can match a small batch without shuffling the log.
        matched_rows = self.read().join(latest_resends, "log_id", "left_semi")
        stored_versions = matched_rows.select(
            "log_id", struct("resend_id", "received_at").alias("stored")
        )
        is_newer = coalesce(col("resend_id") > col("stored.resend_id"), lit(True))
        upserts = materialize(
            latest_resends.join(stored_versions, "log_id", "left").where(is_newer),
            "resends",
        )
        replaced_rows = upserts.where(known("stored")).select(
            "log_id", "stored.received_at"
        )
        self.table.merge(upserts.select(COLUMNS), ["log_id"], outdated=replaced_rows)

    def erase_closed_accounts(self, updates: DataFrame) -> DataFrame:
        """Delete the rows of closed users, and anonymous rows from clients on which only closed users signed in.

        Returns the before, erased and after row counts per arrival day. The files that contained the rows are then
        listed by ``unused_folders``, for the retention job to purge.
        """
        logs_before = self.read()
        rows_to_erase = materialize(
            find_rows_to_erase(
                logs_before, materialize(closed_users(updates), "closed-users")
            ),
            "erased",
        )
        self.table.merge(logs_before.limit(0), ["log_id"], outdated=rows_to_erase)

        def tag_rows(df: DataFrame, tag: Column) -> DataFrame:
            return df.select(
                col("received_at").cast("date").alias("received_day"), tag.alias("tag")
            )

        erasure_tag = when(known("user_id"), "erased_user_rows").otherwise(
            "erased_anonymous_rows"
        )
        tags = [
            "rows_before",
            "erased_user_rows",
            "erased_anonymous_rows",
            "rows_after",
        ]
        return (
            tag_rows(logs_before, lit("rows_before"))
            .union(tag_rows(rows_to_erase, erasure_tag))
            .union(tag_rows(self.read(), lit("rows_after")))
            .groupBy("received_day")
            .agg(*(count_if(col("tag") == tag).alias(tag) for tag in tags))
        )


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the resend with the highest ``resend_id`` for each ``log_id``."""
    return (
        resends.groupBy("log_id")
        .agg(max_by(struct(COLUMNS), "resend_id").alias("row"))
        .select("row.*")
    )


def apply_resends(logs: DataFrame, resends: DataFrame) -> DataFrame:
    """Return ``logs`` with the latest ``resends`` applied, without persisting the result."""
    latest_resends = get_latest_resends(resends).select(logs.columns)
    return logs.join(latest_resends, "log_id", "left_anti").unionByName(latest_resends)


def find_rows_to_erase(logs: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    """Return the log, client and user ids and the arrival time of rows that belong to ``closed_accounts``."""
    rows = logs.select("log_id", "web_client_id", "user_id", "received_at")
    sign_ins = (
        rows.where(known("web_client_id", "user_id"))
        .select("web_client_id", "user_id")
        .distinct()
    )
    closed_only_clients = (
        lookup_join(
            sign_ins, closed_accounts.withColumn("closed", lit(True)), ["user_id"]
        )
        .groupBy("web_client_id")
        .agg(bool_and(known("closed")).alias("all_closed"))
        .where("all_closed")
    )
    user_rows = salted_lookup_join(
        rows.where(known("user_id")), closed_accounts, ["user_id"], "left_semi"
    )
    return user_rows.union(
        salted_lookup_join(
            rows.where(~known("user_id")),
            closed_only_clients,
            ["web_client_id"],
            "left_semi",
        )
    )
