"""Access to a directory of shop tables and the derived views shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitloom.config import DEFAULT_RUN_CONFIG, Period, RunConfig
from visitloom.functions.columns import known
from visitloom.operators.features import (
    build_account_features,
    build_features_from_reported,
    aggregate_repaired_visits,
    aggregate_visits,
)
from visitloom.operators.normalize import (
    LABEL_COLUMNS,
    normalize_accounts,
    normalize_visits,
)
from visitloom.operators.repair import (
    fill_from_previous,
    fill_times,
    filter_to_period,
    repair_visits,
    revert_fills,
)
from visitloom.plans.snapshot import LogSource, Snapshot
from visitloom.schemas import FEATURE_NAMES, VISIT_COLUMNS, VISIT_FIELDS
from visitloom.sources.fingerprints import fingerprint_files
from visitloom.sources.scratch import materialize
from visitloom.sources.tables import read_table, get_table_path


@dataclass(frozen=True)
class Shop:
    """The tables in ``data_dir``, with repairs and features controlled by ``config``.

    If ``output_dir`` is set, views of the period are read from the snapshot there, which the first job builds and
    later jobs reuse. Otherwise, each view repairs as much of the raw log as it needs.
    """

    spark: SparkSession
    data_dir: str
    config: RunConfig = DEFAULT_RUN_CONFIG
    output_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def logs(self) -> DataFrame:
        return self.table("visitor_logs")

    def log_source(self) -> LogSource:
        """Return the log as a snapshot source, using a fingerprint of its files for change detection."""
        fingerprint = fingerprint_files(
            self.spark, get_table_path(self.data_dir, "visitor_logs")
        )
        return LogSource(
            f"table {fingerprint}", lambda: self.logs().select("log_id", *VISIT_FIELDS)
        )

    def users(self) -> DataFrame:
        return self.table("user_accounts")

    def accounts(self) -> DataFrame:
        """Return one normalized row per user id."""
        return normalize_accounts(self.users())

    def visits(self) -> DataFrame:
        """Return all visits, typed and lowercased, without imputation."""
        return normalize_visits(self.logs())

    def timed_visits(self) -> DataFrame:
        """Return all visits with missing timestamps imputed."""
        materialized_visits = materialize(self.visits().select(VISIT_COLUMNS), "visits")
        return fill_times(
            materialized_visits, match_null_keys=self.config.match_null_keys
        )

    def kept_visits(self) -> DataFrame:
        """Return the period's visits with timestamps imputed and labels left as reported."""
        if self.output_dir:
            return revert_fills(self._stored_visits(), "previous", "user_mode").select(
                *VISIT_COLUMNS, "time_source"
            )
        return filter_to_period(self.timed_visits(), self.config.period)

    def previous_filled_visits(self) -> DataFrame:
        """Return the period's visits with timestamps imputed and labels filled from the client's previous visit."""
        if self.output_dir:
            return revert_fills(self._stored_visits(), "user_mode")
        return fill_from_previous(
            self.kept_visits(), match_null_keys=self.config.match_null_keys
        )

    def repaired_visits(
        self, *extra_columns: str, window: Period | None = None
    ) -> DataFrame:
        """Return fully repaired visits for the period or a ``window`` of it, with ``extra_columns`` from the log."""
        if self.output_dir:
            return self._stored_visits(window)
        visits = self.visits().select(*VISIT_COLUMNS, *extra_columns)
        repaired = repair_visits(
            visits, self.config.period, match_null_keys=self.config.match_null_keys
        )
        return filter_to_period(repaired, window) if window else repaired

    def user_visits(self, window: Period | None = None) -> DataFrame:
        """Return the user id, timestamp and labels of repaired visits by signed-in users."""
        return (
            self.repaired_visits(window=window)
            .where(known("user_id"))
            .select("user_id", "visit_ts", *LABEL_COLUMNS)
        )

    def tallies(self) -> DataFrame:
        """Count the period's fully repaired visits for each user by product, activity and operating system."""
        if self.output_dir:
            return aggregate_visits(self._stored_visits(), self.config)
        return aggregate_repaired_visits(self.timed_visits(), self.config)

    def features(self, *feature_names: str) -> DataFrame:
        """Return the requested features (all eight by default) for every account, in no particular order."""
        feature_names = feature_names or FEATURE_NAMES
        if self.output_dir:
            return build_account_features(
                self.accounts(), self._stored_visits(), self.config
            ).select("user_id", *feature_names)
        return build_features_from_reported(
            self.accounts(), self.visits(), self.config, feature_names
        )

    def _stored_visits(self, window: Period | None = None) -> DataFrame:
        snapshot = Snapshot.for_run(self.spark, self.output_dir, self.config)
        snapshot.build_once(self.log_source())
        return snapshot.read(window)
