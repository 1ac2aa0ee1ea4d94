"""Sessionize hits by inactivity gap.

Hits are first pre-aggregated into spans, one per key and time bucket. Buckets are as wide as the gap, so two hits in
one bucket always share a session. With the default gap, the window that merges spans into sessions therefore processes
at most 48 rows per key and day, however many hits the key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from visitloom.functions.times import time_bucket

SESSION_GAP = timedelta(minutes=30)


def span_number(gap: timedelta = SESSION_GAP) -> Column:
    return time_bucket(col("visit_ts"), gap).alias("span")


def aggregate_spans(
    visits: DataFrame, key: str, *aggregates: Column, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per ``key`` and ``span``, with ``start_ts``, ``end_ts`` and the given aggregates."""
    bounds = F.min("visit_ts").alias("start_ts"), F.max("visit_ts").alias("end_ts")
    return visits.groupBy(key, span_number(gap)).agg(*bounds, *aggregates)


def assign_session_numbers(
    spans: DataFrame, key: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Spans may overlap; inactivity longer than ``gap`` starts a new session."""
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("start_ts") > max_previous_end + lit(gap), lit(True))
    session_no = count_if("_opens").over(window).cast("int")
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_no", session_no)
        .drop("_opens")
    )


def session_bounds() -> list[Column]:
    """Return the aggregates that compute a session's ``start_ts`` and ``end_ts`` from its spans."""
    return [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
