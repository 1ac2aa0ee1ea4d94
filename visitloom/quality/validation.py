"""Detect and quarantine log rows and accounts that would distort the features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from visitloom.analytics.journeys import profile_clients
from visitloom.functions.activities import CLICK, PAGELOAD
from visitloom.functions.columns import known
from visitloom.functions.times import parse_signup_day
from visitloom.operators.joins import salted_lookup_join
from visitloom.operators.normalize import with_visit_time
from visitloom.schemas import HIT_COLUMNS, VISIT_COLUMNS
from visitloom.session import tuned
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import materialize


def with_quarantine_reasons(
    logs: DataFrame, accounts: DataFrame, stale_after: timedelta = timedelta(days=21)
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of each raw row's failed checks. Nulls pass, as they are imputed later."""
    visit_ts = col("visit_ts")
    received_at = col("received_at")
    failure_conditions = {
        "unreadable_time": known("visit_datetime") & visit_ts.isNull(),
        "future_time": visit_ts > received_at,
        "stale_time": visit_ts < received_at - lit(stale_after),
        "unknown_activity": ~lower("activity").isin(CLICK, PAGELOAD),
        "unknown_user": known("user_id") & ~known("account"),
        "before_signup": visit_ts.cast("date") < col("account.signup_day"),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    signups = accounts.select("user_id", struct("signup_day").alias("account"))
    return with_visit_time(salted_lookup_join(logs, signups, ["user_id"])).select(
        *logs.columns, reasons.alias("reasons")
    )


def quarantine_logs(
    logs: DataFrame, accounts: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the log to the partitions ``verdict=accepted`` and ``verdict=quarantined``, and read both back.

    A single write produces both partitions, so every row lands in exactly one. Log rows are not sorted or buffered:
    each task keeps one writer open per verdict and looks up accounts with a shuffled hash join. Spark falls back to
    a sort-merge join only if a partition of the accounts exceeds the advisory partition size.
    """
    spark = logs.sparkSession
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    no_sort_settings = {
        # Spark falls back to a sort-based write as soon as this many writers are open.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size,
    }
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    with tuned(spark, no_sort_settings):
        exported_logs = export_parquet(
            with_quarantine_reasons(logs, accounts).withColumn("verdict", verdict),
            output_dir,
            "verdict",
        )
    accepted, quarantined = (
        exported_logs.where(col("verdict") == name)
        for name in ("accepted", "quarantined")
    )
    return accepted.select(logs.columns), quarantined.drop("verdict")


def check_accounts(users: DataFrame, as_of: date) -> DataFrame:
    """Return one row per user id with its source row count, a conflict flag and the status of its signup date."""
    signup_day = F.min("day")
    has_conflict = (signup_day != F.max("day")) | (F.min("segment") != F.max("segment"))
    status = (
        when(count("signup_date") == 0, "missing")
        .when(signup_day.isNull(), "unreadable")
        .when(signup_day > lit(as_of), "future")
        .otherwise("ok")
    )
    return (
        users.where(known("user_id"))
        .withColumn("day", parse_signup_day(col("signup_date")))
        .groupBy("user_id")
        .agg(
            count("*").alias("source_rows"),
            signup_day.alias("signup_day"),
            F.min("segment").alias("segment"),
            coalesce(has_conflict, lit(False)).alias("conflicting"),
            status.alias("signup_status"),
        )
    )


def validate_accounts(users: DataFrame, as_of: date, output_dir: str) -> DataFrame:
    """Write rows without a user id to ``quarantine`` and checked accounts to ``accounts``, and read the latter back."""
    export_parquet(users.where(~known("user_id")), f"{output_dir}/quarantine")
    return export_parquet(check_accounts(users, as_of), f"{output_dir}/accounts")


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Keep the earliest received row for each hit, with the hit's row count in ``copies``.

    Rows with a null timestamp or client id can't be identified as duplicates and are always kept.
    """
    fallback_key = when(~known("visit_ts", "web_client_id"), col("log_id"))
    return (
        visits.groupBy(*HIT_COLUMNS, fallback_key)
        .agg(
            min_by("log_id", struct("received_at", "log_id")).alias("log_id"),
            count("*").alias("copies"),
        )
        .select(*VISIT_COLUMNS, "copies")
    )


def get_unique_human_hits(visits: DataFrame) -> DataFrame:
    """Return deduplicated hits, excluding clients whose visit timing looks automated."""
    visits = materialize(visits.select(*VISIT_COLUMNS, "received_at"), "visits")
    automated_clients = (
        profile_clients(visits).where("automated").select("web_client_id")
    )
    return deduplicate_visits(
        salted_lookup_join(visits, automated_clients, ["web_client_id"], "left_anti")
    )
