"""Compute the changes to repaired visits when log rows are added or corrected.

A new row affects other rows through the repair stages: it can change an imputed timestamp, which reorders a client's
visits; that changes their predecessors; and that can change a user's mode. Each step materializes the affected keys,
and the next selects the matching rows from the history. Spark broadcasts small key sets, so the history is only
scanned. Even for a client or user that appears in every batch, little more than aggregates is shuffled.

A bulk change affects most clients, so each of those steps would shuffle the history. In that case, imputed values are
recomputed in one pass over all visits and compared with the stored ones.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from visitloom.config import Period
from visitloom.functions.columns import known
from visitloom.functions.times import midnight_lit, time_bucket
from visitloom.operators.changes import compare_versions
from visitloom.operators.joins import build_hot_key_predicate, salted_lookup_join
from visitloom.operators.repair import (
    CLIENT_PRODUCT_KEYS,
    SOURCE_COLUMNS,
    fill_from_previous,
    fill_from_user_mode,
    fill_times,
    filter_to_period,
    repair_stored_visits,
    repair_visits,
    revert_fills,
)
from visitloom.sources.scratch import materialize

# The columns that determine which timestamp a row receives or supplies during imputation.
TIME_FILL_KEYS = ["log_id", *CLIENT_PRODUCT_KEYS, "user_id"]

# A bulk change exceeds both this row count and this fraction of the stored visits.
BULK_ROWS_SETTING = "spark.visitloom.bulkChangeRows"
DEFAULT_BULK_ROWS = 10_000
BULK_CHANGE_RATIO = 0.01

_CLIENT_HOUR_KEYS = ["web_client_id", "hour"]
_ALL_SOURCE_COLUMNS = ["time_source", *SOURCE_COLUMNS.values()]


def compute_repair_changes(
    repaired: DataFrame,
    visits: DataFrame,
    changed: DataFrame,
    period: Period,
    *,
    match_null_keys: bool = True,
    appended: bool = False,
) -> DataFrame:
    """Return the diff between ``repaired`` and a full repair of ``visits``, in ``compare_versions`` format.

    Args:
        repaired: the result of ``repair_visits`` before the change, with its source columns.
        visits: all normalised visits after the change.
        changed: a materialized table with the normalised TIME_FILL_KEYS of every row inserted, updated or deleted
            since the last repair, in both its old and new versions.
        appended: whether ``changed`` holds full visit rows with new IDs that were appended to the materialized table
            ``visits``. A bulk change then needs neither a copy of that table nor a join to find them.
    """
    if not _is_bulk_change(changed, visits if appended else repaired):
        return _diff_incremental_change(
            repaired, visits, changed, period, match_null_keys
        )
    if appended:
        return _diff_bulk_append(repaired, visits, changed, period, match_null_keys)
    return _diff_bulk_change(repaired, visits, changed, period, match_null_keys)


def _is_bulk_change(changed: DataFrame, stored_visits: DataFrame) -> bool:
    n_changed = changed.count()
    threshold = int(
        changed.sparkSession.conf.get(BULK_ROWS_SETTING, str(DEFAULT_BULK_ROWS))
    )
    return (
        n_changed > threshold and n_changed > BULK_CHANGE_RATIO * stored_visits.count()
    )


def had_missing_values() -> Column:
    """Match repaired visits that originally had a null timestamp or label. Only these depend on other log rows."""
    return reduce(or_, (col(source) != "own" for source in _ALL_SOURCE_COLUMNS))


def _diff_visits(before: DataFrame, after: DataFrame) -> DataFrame:
    comparison = compare_versions(before, after.select(before.columns), "log_id")
    return materialize(comparison.where(col("change") != "same"), "revision")


def _diff_bulk_append(
    repaired: DataFrame,
    visits: DataFrame,
    added: DataFrame,
    period: Period,
    match_null_keys: bool,
) -> DataFrame:
    complete, filled = repair_stored_visits(
        visits, period, match_null_keys=match_null_keys
    )
    fill_diff = _diff_visits(
        repaired.where(had_missing_values()),
        complete.where(had_missing_values()).unionByName(filled),
    )
    own_sources = dict.fromkeys(_ALL_SOURCE_COLUMNS, lit("own"))
    added_complete = (
        filter_to_period(added, period)
        .where(known(*SOURCE_COLUMNS))
        .withColumns(own_sources)
    )
    return fill_diff.union(
        compare_versions(
            repaired.limit(0), added_complete.select(repaired.columns), "log_id"
        )
    )


def _diff_bulk_change(
    repaired: DataFrame,
    visits: DataFrame,
    changed: DataFrame,
    period: Period,
    match_null_keys: bool,
) -> DataFrame:
    changed_ids = (
        changed.select("log_id").distinct().withColumn("_is_changed", lit(True))
    )

    def filter_change_candidates(df: DataFrame) -> DataFrame:
        return (
            df.join(changed_ids, "log_id", "left")
            .where(known("_is_changed") | had_missing_values())
            .select(repaired.columns)
        )

    rebuilt = repair_visits(visits, period, match_null_keys=match_null_keys)
    return _diff_visits(
        filter_change_candidates(repaired), filter_change_candidates(rebuilt)
    )


def _diff_incremental_change(
    repaired: DataFrame,
    visits: DataFrame,
    changed: DataFrame,
    period: Period,
    match_null_keys: bool,
) -> DataFrame:
    incremental = _IncrementalRepair(repaired, visits, period, match_null_keys)
    affected_ids, affected = incremental.place_in_time(changed)
    unchanged = repaired.join(affected_ids, "log_id", "left_anti")
    refilled = incremental.refill_from_previous(
        unchanged, affected, repaired.join(affected_ids, "log_id", "left_semi")
    )

    recomputed_ids = affected_ids.union(refilled.select("log_id"))
    superseded = materialize(
        repaired.join(recomputed_ids, "log_id", "left_semi"), "superseded"
    )
    users = (
        superseded.select("user_id")
        .union(refilled.select("user_id"))
        .where(known("user_id"))
        .distinct()
    )
    # These users' other visits count towards their modes, and may themselves have been filled from a mode.
    other_visits = incremental.among(
        repaired.join(recomputed_ids, "log_id", "left_anti"), users
    )
    needs_mode = arrays_overlap(
        array(*SOURCE_COLUMNS.values()), lit(["user_mode", "none"])
    )
    mode_dependent = materialize(other_visits.where(needs_mode), "mode-filled")
    to_fill = refilled.unionByName(revert_fills(mode_dependent, "user_mode"))
    revised = fill_from_user_mode(to_fill, other_visits.where(~needs_mode))
    return _diff_visits(
        superseded.unionByName(mode_dependent).select(repaired.columns), revised
    )


class _IncrementalRepair:
    def __init__(
        self,
        repaired: DataFrame,
        visits: DataFrame,
        period: Period,
        match_null_keys: bool,
    ) -> None:
        self.repaired = repaired
        self.visits = visits
        self.period = period
        self.match_null_keys = match_null_keys
        self._is_hot = {
            key: build_hot_key_predicate(visits, [key])
            for key in ("web_client_id", "user_id")
        }

    def among(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with ``keys_df``, whose first column must be the client or user ID."""
        return salted_lookup_join(
            df, keys_df, keys_df.columns, "left_semi", self._is_hot[keys_df.columns[0]]
        )

    def place_in_time(self, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the IDs of rows whose data or imputed timestamp changed, and those rows that are now in the period."""
        fill_input = materialize(self._borrowers_and_lenders(changed), "lending-rows")
        time_cols = ["log_id", "visit_ts", "time_source"]
        imputed = fill_times(fill_input, match_null_keys=self.match_null_keys).where(
            col("time_source") != "own"
        )
        new_times = filter_to_period(imputed, self.period).select(time_cols)
        old_times = self.repaired.join(
            fill_input.where(~known("visit_ts")), "log_id", "left_semi"
        ).select(time_cols)
        changed_times = (
            new_times.union(old_times)
            .groupBy(time_cols)
            .count()
            .where(col("count") == 1)
        )
        ids = materialize(
            changed.select("log_id").union(changed_times.select("log_id")), "moved-ids"
        )

        lookup = new_times.toDF("log_id", "_ts", "_source")
        joined = self.visits.join(ids, "log_id", "left_semi").join(
            lookup, "log_id", "left"
        )
        fill_exprs = {
            "visit_ts": coalesce("visit_ts", "_ts"),
            "time_source": coalesce("_source", lit("own")),
        }
        return ids, materialize(
            filter_to_period(joined.withColumns(fill_exprs), self.period).drop(
                "_ts", "_source"
            ),
            "moved",
        )

    def refill_from_previous(
        self, unchanged: DataFrame, added: DataFrame, removed: DataFrame
    ) -> DataFrame:
        """Rerun ``fill_from_previous`` for visits that may have a new predecessor due to ``added`` or ``removed`` rows.

        These visits are either in an affected client-hour or first in another hour of the same client. From each
        unaffected hour, only the first and last visits are selected; the last serves as the next visit's predecessor.
        """
        hour = time_bucket(col("visit_ts"), timedelta(hours=1))
        changed_times = added.select("web_client_id", "visit_ts").union(
            removed.select("web_client_id", "visit_ts")
        )
        affected_hours = materialize(
            changed_times.select("web_client_id", hour.alias("hour")).distinct(),
            "disturbed-hours",
        )
        reported = (
            revert_fills(unchanged, "previous", "user_mode")
            .select(added.columns)
            .withColumn("hour", hour)
        )
        flags = affected_hours.withColumn("is_disturbed", lit(True))
        client_visits = self.among(
            reported, affected_hours.select("web_client_id").distinct()
        )
        client_visits = salted_lookup_join(
            client_visits,
            flags,
            _CLIENT_HOUR_KEYS,
            is_hot=self._is_hot["web_client_id"],
        )

        # Each visit in an affected hour forms its own group, so it is always kept as that group's first row.
        row = struct(*added.columns)
        sort_key = struct("visit_ts", "log_id")
        first_and_last = array_distinct(
            array(min_by(row, sort_key), max_by(row, sort_key))
        )
        neighbours = (
            client_visits.groupBy(
                *_CLIENT_HOUR_KEYS, when(col("is_disturbed"), col("log_id"))
            )
            .agg(first_and_last.alias("ends"))
            .select(posexplode("ends").alias("_end", "row"))
            .select("row.*", "_end")
        )
        fill_input = materialize(
            neighbours.unionByName(added.withColumn("_end", lit(0))), "neighbours"
        )
        filled = fill_from_previous(fill_input, match_null_keys=self.match_null_keys)
        return materialize(
            filled.where(col("_end") == 0).drop("_end"), "previous-filled"
        )

    def _borrowers_and_lenders(self, changed: DataFrame) -> DataFrame:
        """Return the rows whose imputed timestamp may have changed, plus the earliest rows that can supply it."""
        df = self.visits.select(*TIME_FILL_KEYS, "visit_ts")
        with_ts = df.where(known("visit_ts"))
        missing_ts = df.where(~known("visit_ts"))

        def get_earliest_visits(keys_df: DataFrame) -> DataFrame:
            first_row = min_by(struct(*df.columns), "visit_ts").alias("first")
            return (
                self.among(with_ts, keys_df.distinct())
                .groupBy(keys_df.columns)
                .agg(first_row)
                .select("first.*")
            )

        pair_targets = materialize(
            self.among(missing_ts, changed.select(CLIENT_PRODUCT_KEYS).distinct()),
            "pair-borrowers",
        )
        users = (
            changed.select("user_id").union(pair_targets.select("user_id")).distinct()
        )
        earliest_by_user = materialize(get_earliest_visits(users), "user-firsts")
        # A user seen before the period supplies no in-period timestamp; at most, existing fills need to be reverted.
        pre_period_users = earliest_by_user.where(
            col("visit_ts") < midnight_lit(self.period.start)
        ).select("user_id")
        user_filled = self.repaired.where(col("time_source") == "user").join(
            changed, "log_id", "left_anti"
        )
        user_filled = self.among(
            revert_fills(user_filled, "previous", "user_mode"), users
        ).select(TIME_FILL_KEYS)
        targets = pair_targets.union(
            self.among(missing_ts, users.subtract(pre_period_users))
        )
        targets = materialize(
            targets.unionByName(user_filled, allowMissingColumns=True).distinct(),
            "borrowers",
        )
        return targets.union(earliest_by_user).union(
            get_earliest_visits(targets.select(CLIENT_PRODUCT_KEYS))
        )
