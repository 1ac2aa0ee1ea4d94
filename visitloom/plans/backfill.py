"""Backfill point-in-time features for past run dates, using only the log rows received before each date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from visitloom.config import DEFAULT_RUN_CONFIG, Period, RunConfig
from visitloom.functions.times import midnight_lit
from visitloom.operators.features import build_features_from_timed
from visitloom.operators.normalize import normalize_accounts, normalize_visits
from visitloom.operators.repair import fill_times
from visitloom.schemas import FEATURES, VISIT_COLUMNS
from visitloom.sources.exports import get_latest_complete_run_path, export_parquet
from visitloom.sources.scratch import scratch_scope, staged

log = logging.getLogger(__name__)

DATED_FEATURES_SCHEMA = StructType([StructField("end_date", DateType()), *FEATURES])


def backfill_features(
    users: DataFrame,
    logs: DataFrame,
    output_dir: str,
    end_dates: Sequence[date],
    base_config: RunConfig = DEFAULT_RUN_CONFIG,
    *,
    redo: bool = False,
) -> list[date]:
    """Write features to ``<output_dir>/<end date>/`` for each date, and return the dates that were computed.

    Each date is a separate run with the period length of ``base_config`` and account age as of that date. Completed
    dates are skipped, so an interrupted backfill can simply be rerun; ``redo`` recomputes them.
    """
    spark = users.sparkSession
    pending = [
        end
        for end in dict.fromkeys(end_dates)
        if redo or not get_latest_complete_run_path(spark, f"{output_dir}/{end}")
    ]
    if not pending:
        return []
    # Parse the log once for all dates. Each date uses only the rows received before it, including for imputation.
    visits = _filter_received_before(normalize_visits(logs), max(pending)).select(
        *VISIT_COLUMNS, "received_at"
    )
    with staged(visits, "visits") as stored_visits:
        for end in pending:
            log.info("computing the features for %s", end)
            config = replace(
                base_config,
                period=Period.ending(end, base_config.period.days),
                as_of=end,
            )
            with scratch_scope():
                imputed = fill_times(
                    _filter_received_before(stored_visits, end),
                    match_null_keys=config.match_null_keys,
                )
                features = build_features_from_timed(
                    normalize_accounts(users), imputed, config
                )
                export_parquet(
                    features.select(lit(end).alias("end_date"), "*"),
                    f"{output_dir}/{end}",
                )
    return pending


def read_backfill(
    spark: SparkSession, output_dir: str, end_dates: Sequence[date]
) -> DataFrame:
    """Read the backfilled features for the given dates, including the ``end_date`` column."""
    paths = {
        end: get_latest_complete_run_path(spark, f"{output_dir}/{end}")
        for end in end_dates
    }
    if missing := [str(end) for end, path in paths.items() if path is None]:
        raise FileNotFoundError(
            f"no complete features for {', '.join(missing)} in {output_dir}"
        )
    return spark.read.schema(DATED_FEATURES_SCHEMA).parquet(*paths.values())


def _filter_received_before(visits: DataFrame, end: date) -> DataFrame:
    return visits.where(col("received_at") < midnight_lit(end))
