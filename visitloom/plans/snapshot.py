"""The snapshot of repaired visits, built once per log and period and reused by later runs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from visitloom.config import DEFAULT_PERIOD, Period, RunConfig
from visitloom.functions.activities import activity_counts
from visitloom.operators.changes import (
    build_change_report,
    compare_versions,
    rows_after,
    rows_before,
)
from visitloom.operators.normalize import lowercase_labels, normalize_visits
from visitloom.operators.repair import ORDER_BY_LOG_ID, order_by_content, repair_visits
from visitloom.operators.revise import TIME_FILL_KEYS, compute_repair_changes
from visitloom.schemas import VISIT_COLUMNS
from visitloom.sources.exports import get_next_run_path
from visitloom.sources.scratch import scratch_scope
from visitloom.sources.stored_table import VersionedTable, partition_by_day

log = logging.getLogger(__name__)

# Arbitrary unique id for rows without a reliable ``log_id``. Used only to break ties after ordering by content.
ROW_NUMBER = "_row_no"


@dataclass(frozen=True)
class LogSource:
    """A raw visit log that is loaded lazily, only when it needs to be repaired.

    Attributes:
        identity: a fingerprint that changes whenever the log's content does, such as a table name and version.
        load: a callable that returns the raw rows.
    """

    identity: str
    load: Callable[[], DataFrame]


class Snapshot:
    """The repaired visits of one period, partitioned by visit day under ``<output_dir>/snapshots``.

    Dates and options are encoded in the directory name, and the log's identity is committed together with the rows.
    This prevents a run from reusing a partially written snapshot, or one built for other dates or from other input.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        period: Period = DEFAULT_PERIOD,
        *,
        match_null_keys: bool = True,
    ) -> None:
        self.period = period
        self.match_null_keys = match_null_keys
        name = f"{period.start}_{period.end}" + (
            "" if match_null_keys else "_known-keys"
        )
        self.table = VersionedTable(
            spark,
            f"{output_dir}/snapshots/{name}",
            partition_by_day("visit_day", "visit_ts"),
        )

    @classmethod
    def for_run(
        cls, spark: SparkSession, output_dir: str, config: RunConfig
    ) -> Snapshot:
        return cls(
            spark, output_dir, config.period, match_null_keys=config.match_null_keys
        )

    def holds(self, source: LogSource) -> bool:
        """Return whether the committed snapshot matches the identity of ``source``."""
        return self.table.marks.get("source") == source.identity

    def visits(self, source: LogSource) -> DataFrame:
        """Return the stored visits, first rebuilding the snapshot if it does not match ``source``."""
        if self.holds(source):
            log.info("reusing the snapshot at %s", self.table.path)
        else:
            log.info("repairing the log into %s", self.table.path)
            with scratch_scope():
                commit_metadata = {
                    "source": source.identity,
                    "built_from": source.identity,
                    "corrections": None,
                }
                self.table.write(self.repair(source), commit_metadata)
        return self.table.read()

    def build_once(self, source: LogSource) -> None:
        """Build the snapshot unless it was built from ``source``, in which case later corrections are preserved."""
        if self.table.marks.get("built_from") != source.identity:
            self.visits(source)

    def read(self, date_range: Period | None = None) -> DataFrame:
        """Read the stored visits, pruning partitions to ``date_range`` if given."""
        date_range = date_range or self.period
        return self.table.read(
            day
            for day in self.table.partitions
            if str(date_range.start) <= day < str(date_range.end)
        )

    def repair(self, source: LogSource) -> DataFrame:
        """Compute the snapshot's rows by normalizing and repairing the raw log."""
        visits = normalize_visits(source.load())
        tie_break = ORDER_BY_LOG_ID
        if ROW_NUMBER in visits.columns:
            tie_break = [
                *(ORDER_BY_LOG_ID if "log_id" in visits.columns else ()),
                *order_by_content(),
                ROW_NUMBER,
            ]
        repaired = repair_visits(
            visits,
            self.period,
            match_null_keys=self.match_null_keys,
            tie_break=tie_break,
        )
        return repaired.drop(ROW_NUMBER)

    def refresh(self, source: LogSource, corrected_rows: DataFrame) -> DataFrame:
        """Incrementally update the snapshot from ``source``, a corrected version of the log it was built from.

        ``corrected_rows`` holds the old and new version of every raw row that differs between the two logs. Its keys
        are persisted, so the next refresh can continue from this one whether it adds or reverts corrections.

        Only partitions with a changed visit are rewritten, and repeating a refresh writes nothing. Returns every visit
        whose ids, timestamp or labels changed, with ``change`` set to ``insert``, ``update`` or ``delete``.
        """
        spark = self.table.spark
        stored_visits = self.table.read()
        before = after = stored_visits.limit(0)
        if not self.holds(source):
            corrections_path = get_next_run_path(
                spark, f"{self.table.path}/corrections"
            )
            correction_keys = lowercase_labels(corrected_rows).select(TIME_FILL_KEYS)
            correction_keys.write.parquet(corrections_path)
            key_paths = filter(
                None, [corrections_path, self.table.marks.get("corrections")]
            )
            changed_keys = spark.read.schema(correction_keys.schema).parquet(*key_paths)
            visits = normalize_visits(source.load())
            visits = visits.select(
                [name for name in stored_visits.columns if name in visits.columns]
            )
            changes = compute_repair_changes(
                stored_visits,
                visits,
                changed_keys,
                self.period,
                match_null_keys=self.match_null_keys,
            )
            before = rows_before(changes)
            after = rows_after(changes)
            self.table.merge(
                after,
                ["log_id"],
                before,
                marks={"source": source.identity, "corrections": corrections_path},
            )
        report = build_change_report(
            compare_versions(
                before.select(VISIT_COLUMNS), after.select(VISIT_COLUMNS), "log_id"
            )
        )
        return report.where(col("change") != "same")


def build_daily_summary(visits: DataFrame) -> DataFrame:
    """Compute a snapshot's daily control totals: rows, distinct users and products, pageloads and clicks."""
    row_count, pageloads, clicks = activity_counts()
    distinct_counts = count_distinct("user_id").alias("users"), count_distinct(
        "product_id"
    ).alias("products")
    return visits.groupBy(col("visit_ts").cast("date").alias("visit_day")).agg(
        row_count, *distinct_counts, pageloads, clicks
    )
