"""The persisted account table, maintained by upserts from the account update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from visitloom.operators.account_changes import (
    states_from_accounts,
    is_valid_update,
    get_latest_states,
    filter_open_accounts,
    states_from_updates,
)
from visitloom.operators.normalize import normalize_accounts
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import VersionedTable, partition_by_hash


class AccountTable:
    """Stores one row per user under ``<path>/accounts``, and invalid updates under ``<path>/quarantine``.

    A closed account is kept as a tombstone without personal data, so that a late-arriving older update
    cannot reopen it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, f"{path}/accounts", partition_by_hash(spark, "user_id")
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", partition_by_hash(spark, "update_id")
        )

    def create(self, users: DataFrame) -> None:
        """Create the table from a raw user list if it doesn't already exist."""
        if not self.table.exists:
            self.table.write(states_from_accounts(normalize_accounts(users)))

    def read(self) -> DataFrame:
        return filter_open_accounts(self.table.read())

    def apply_updates(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Batches may overlap, be replayed, or arrive out of order."""
        invalid = updates.where(~is_valid_update()).distinct()
        if self.quarantine.exists:
            invalid = invalid.join(self.quarantine.read(), "update_id", "left_anti")
        self.quarantine.merge(invalid, ["update_id"])

        latest = get_latest_states(states_from_updates(updates))
        version = struct("updated_at", "update_id")
        stored_versions = (
            self.table.read()
            .join(latest, "user_id", "left_semi")
            .select("user_id", version.alias("stored"))
        )
        upserts = (
            latest.join(stored_versions, "user_id", "left")
            .where(coalesce(version > col("stored"), lit(True)))
            .drop("stored")
            .withColumns(
                {
                    name: when(~col("closed"), col(name))
                    for name in ("signup_day", "segment")
                }
            )
        )
        self.table.merge(materialize(upserts, "account-changes"), ["user_id"])
