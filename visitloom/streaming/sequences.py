"""Streaming jobs that process each client's or user's hits in event-time order, despite out-of-order arrival.

State is kept in the output table rather than in Spark's per-key state store, where a gateway client's whole
day would be one entry in one task. Each micro-batch then runs as a regular, skew-safe batch job over a few recent rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from visitloom.functions.activities import activity_counts, is_click, is_pageload
from visitloom.functions.columns import known, sum_columns
from visitloom.functions.times import interval_since_epoch
from visitloom.operators.joins import lookup_join
from visitloom.operators.normalize import normalize_visits
from visitloom.operators.ordered import last_known, with_running_aggregates
from visitloom.operators.repair import fill_from_previous
from visitloom.operators.sessions import (
    SESSION_GAP,
    assign_session_numbers,
    session_bounds,
    aggregate_spans,
)
from visitloom.sources.scratch import materialize
from visitloom.sources.stored_table import partition_by_day
from visitloom.sources.upserts import UpsertTable
from visitloom.streaming.base import IncrementalTableJob, is_on_time
from visitloom.streaming.settling import FinalizingJob

ANCHOR_STATE = "anchor"


class UserSessions(IncrementalTableJob):
    """Sessionize signed-in users' hits across devices, including open sessions. A late hit can merge two sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP
    ) -> None:
        table = UpsertTable(
            spark,
            f"{folder}/table",
            partition_by_day("end_day", "end_ts"),
            ["user_id", "start_ts"],
        )
        super().__init__(spark, folder, table)
        self.gap = gap

    def prepare(self, logs: DataFrame) -> DataFrame:
        return (
            normalize_visits(logs)
            .where(known("user_id") & is_on_time())
            .select("user_id", "visit_ts", "activity")
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return aggregate_spans(
            batch, "user_id", *activity_counts("hits"), gap=self.gap
        ).drop("span")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's spans with its users' stored sessions that end late enough to be affected."""
        affected_sessions = batch.limit(0)
        if self.table.exists:
            first_day = str((batch.agg(F.min("start_ts")).first()[0] - self.gap).date())
            user_cutoffs = batch.groupBy("user_id").agg(
                (F.min("start_ts") - lit(self.gap)).alias("reach")
            )
            recent_sessions = self.table.read(lambda day: day >= first_day).join(
                user_cutoffs, "user_id"
            )
            affected_sessions = materialize(
                recent_sessions.where(col("end_ts") >= col("reach")).drop("reach"),
                "open-sessions",
            )
        sessions = (
            assign_session_numbers(
                batch.unionByName(affected_sessions), "user_id", self.gap
            )
            .groupBy("user_id", "session_no")
            .agg(*session_bounds(), *sum_columns("hits", "pageloads", "clicks"))
        )
        self.table.merge(
            sessions.drop("session_no"),
            outdated=affected_sessions,
            marks={"batch": batch_id},
        )


class PreviousVisitFill(FinalizingJob):
    """Fill missing values in on-time visits that have a client ID from the client's previous visit by event time.

    Each client's last finalized visit is also stored unfilled, as an anchor row for filling later visits. Anchors are
    appended, and superseded ones are dropped every ``compact_every`` finalizations.
    """

    COLUMNS = ("log_id", "web_client_id", "visit_ts", "activity", "product_id")

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 20
    ) -> None:
        super().__init__(spark, folder)
        self.compact_every = compact_every

    def prepare(self, logs: DataFrame) -> DataFrame:
        return (
            normalize_visits(logs)
            .where(known("web_client_id") & is_on_time())
            .select(*self.COLUMNS, "received_at")
        )

    def settle(self, ready_visits: DataFrame) -> tuple[DataFrame, list[str]]:
        to_compact = (
            [ANCHOR_STATE]
            if self.table.marks.get("settlings", 0) % self.compact_every == 0
            else []
        )
        latest_visit = max_by(
            struct(*self.COLUMNS), struct("visit_ts", "log_id")
        ).alias("last")
        anchors = (
            self.with_stored(ready_visits, to_compact)
            .groupBy("web_client_id")
            .agg(latest_visit)
        )
        anchors = anchors.select("last.*", lit(ANCHOR_STATE).alias("state"))
        return (
            self._filled(ready_visits).unionByName(anchors, allowMissingColumns=True),
            to_compact,
        )

    def result(self) -> DataFrame:
        """Return the finalized visits, plus the pending ones filled from the data received so far."""
        finalized = self.settled().select(*self.COLUMNS)
        if not self.waiting:
            return finalized
        return finalized.union(
            self._filled(self.table.read(self.waiting).select(*self.COLUMNS))
        )

    def _filled(self, visits: DataFrame) -> DataFrame:
        clients = visits.select("web_client_id").distinct()
        anchors = lookup_join(
            self.table.read([ANCHOR_STATE]), clients, ["web_client_id"], "left_semi"
        )
        visits_with_anchors = visits.unionByName(anchors, allowMissingColumns=True)
        return (
            fill_from_previous(visits_with_anchors)
            .where(~known("state"))
            .select(*self.COLUMNS)
        )


class UnclickedPageloads(FinalizingJob):
    """Emit an event for each pageload not followed within ``click_timeout`` by a click for the same client and product.

    An event is appended only once no matching on-time click can still arrive.
    """

    COLUMNS = ("log_id", "web_client_id", "user_id", "product_id", "visit_ts")

    def __init__(
        self, spark: SparkSession, folder: str, click_timeout: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, folder, look_ahead=click_timeout)

    def prepare(self, logs: DataFrame) -> DataFrame:
        is_eligible = (
            known("web_client_id", "product_id")
            & (is_pageload() | is_click())
            & is_on_time()
        )
        return (
            normalize_visits(logs)
            .where(is_eligible)
            .select(*self.COLUMNS, "activity", "received_at")
        )

    def settle(self, ready_visits: DataFrame) -> tuple[DataFrame, list[str]]:
        visit_ts = col("visit_ts")
        # In descending time order, with clicks before pageloads on ties, the last click seen is the next one in time.
        reverse_order = [-interval_since_epoch(visit_ts), is_pageload(), "log_id"]
        next_click = last_known(when(is_click(), visit_ts))
        with_next_click = with_running_aggregates(
            ready_visits,
            ["web_client_id", "product_id"],
            reverse_order,
            next_click=next_click,
        )
        is_unclicked = coalesce(
            col("next_click") > visit_ts + lit(self.look_ahead), lit(True)
        )
        return (
            with_next_click.where(is_pageload() & is_unclicked).select(
                ready_visits.columns
            ),
            [],
        )

    def result(self) -> DataFrame:
        return self.settled().select(*self.COLUMNS)
