"""Table maintenance jobs, each run on a directory of input tables.

Jobs persist their output in ``output_dir`` for later runs to reuse. If it is not set, they use a scratch directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.times import midnight_lit
from visitloom.operators.account_changes import (
    get_current_accounts,
    build_segment_history,
)
from visitloom.operators.features import build_features_from_timed
from visitloom.plans.account_table import AccountTable
from visitloom.plans.backfill import backfill_features, read_backfill
from visitloom.plans.feature_job import run_on_csv_lines, run_on_tables
from visitloom.plans.feature_table import open_feature_table, refresh_feature_table
from visitloom.plans.raw_log import RawLog, apply_resends
from visitloom.plans.snapshot import LogSource, Snapshot
from visitloom.schemas import VISIT_COLUMNS
from visitloom.shop import Shop
from visitloom.sources.exports import export_parquet
from visitloom.sources.fingerprints import fingerprint_files
from visitloom.sources.scratch import resolve_work_folder
from visitloom.sources.tables import get_table_path


def repaired_visits(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair the log, write the snapshot that features are built from, and return the stored visits."""
    snapshot = Snapshot.for_run(spark, resolve_work_folder(spark, output_dir), config)
    return snapshot.visits(Shop(spark, data_dir).log_source()).select(
        *VISIT_COLUMNS, "browser", "city", "country"
    )


def snapshot_roundtrip(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot, read it back as a later run would, and return the visits with their imputation sources."""
    work_dir = resolve_work_folder(spark, output_dir)
    repaired_visits(spark, data_dir, config, work_dir)
    stored_visits = Snapshot.for_run(spark, work_dir, config).table.read()
    return stored_visits.select(
        *VISIT_COLUMNS, "time_source", "activity_source", "product_source"
    )


def user_features_new_range(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job, rerun it shifted one week later in the same directory, and return the second run's features."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir)
    source = shop.log_source()
    run_on_tables(shop.users(), source, work_dir, config)
    return run_on_tables(shop.users(), source, work_dir, config.shifted(7))


def user_features_from_files(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job on the input CSV files, whose rows have no id, skipping and reporting invalid files."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir)
    return run_on_csv_lines(
        shop.table("user_csv_lines"), shop.table("visit_csv_lines"), work_dir, config
    )


def merge_resent_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected rows into the stored raw log, and return the updated log."""
    shop = Shop(spark, data_dir)
    raw_log = _open_raw_log(shop, output_dir)
    raw_log.merge_resends(shop.table("log_resends"))
    return raw_log.read()


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase closed accounts from the stored raw log, and report the deleted row counts per arrival day."""
    shop = Shop(spark, data_dir)
    return _open_raw_log(shop, output_dir).erase_closed_accounts(
        shop.table("account_updates")
    )


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the update feed to the account table, and return the open accounts."""
    shop = Shop(spark, data_dir)
    account_table = AccountTable(
        spark, resolve_work_folder(spark, output_dir, "account_table")
    )
    account_table.create(shop.users())
    account_table.apply_updates(shop.table("account_updates"))
    return account_table.read()


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's segment history (SCD Type 2) for point-in-time joins with past visits."""
    shop = Shop(spark, data_dir)
    history = build_segment_history(shop.accounts(), shop.table("account_updates"))
    return export_parquet(
        history, resolve_work_folder(spark, output_dir, "segment_history")
    )


def snapshot_late_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the snapshot with the resent rows, and return the repaired visits that changed."""
    shop = Shop(spark, data_dir)
    snapshot = Snapshot.for_run(spark, resolve_work_folder(spark, output_dir), config)
    original_source = shop.log_source()
    resends = shop.table("log_resends")
    merged_source = LogSource(
        f"{original_source.identity} resends {fingerprint_files(spark, get_table_path(data_dir, 'log_resends'))}",
        lambda: apply_resends(shop.logs(), resends),
    )
    snapshot.build_once(original_source)
    replaced_rows = shop.logs().join(resends, "log_id", "left_semi")
    return snapshot.refresh(
        merged_source, replaced_rows.unionByName(resends.drop("resend_id"))
    )


def feature_table_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Advance the feature table by one day, using the accounts as of that day, and report each user's change."""
    shop = Shop(spark, data_dir, config)
    next_day_config = config.shifted(1)
    table = open_feature_table(
        spark, resolve_work_folder(spark, output_dir, "feature_table")
    )
    timed_visits = shop.timed_visits()
    if not table.exists:
        table.write(build_features_from_timed(shop.accounts(), timed_visits, config))
    updates = shop.table("account_updates").where(
        col("updated_at") < midnight_lit(next_day_config.period.end)
    )
    accounts = get_current_accounts(shop.accounts(), updates)
    return refresh_feature_table(
        table, build_features_from_timed(accounts, timed_visits, next_day_config)
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill features for the period end and one week before and after, using only rows received by each date."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir, "backfill")
    end_dates = [config.period.end + timedelta(weeks=offset) for offset in (-1, 0, 1)]
    backfill_features(shop.users(), shop.logs(), work_dir, end_dates, config)
    return read_backfill(spark, work_dir, end_dates)


def _open_raw_log(shop: Shop, output_dir: str | None) -> RawLog:
    """Open the stored raw log, initializing it from the shop's logs if it does not exist."""
    raw_log = RawLog(shop.spark, resolve_work_folder(shop.spark, output_dir, "raw_log"))
    raw_log.create(shop.logs())
    return raw_log
