"""Input validation and imputation reporting jobs, each run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.operators.features import (
    build_account_features,
    build_features_from_reported,
    build_features_from_timed,
)
from visitloom.quality import drift, imputation, profiles, validation
from visitloom.schemas import USER_FIELDS, VISIT_FIELDS
from visitloom.shop import Shop
from visitloom.sources.csv_delivery import USER_FEED, VISIT_FEED
from visitloom.sources.scratch import resolve_work_folder


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and per-line field counts of every file in the visit and user feeds."""
    shop = Shop(spark, data_dir)
    visit_audit = profiles.audit_csv_lines(shop.table("visit_csv_lines"), VISIT_FEED)
    return visit_audit.union(
        profiles.audit_csv_lines(shop.table("user_csv_lines"), USER_FEED)
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the visit log and the user list."""
    shop = Shop(spark, data_dir)
    visit_profile = profiles.profile_columns(shop.logs(), "visitor_logs", VISIT_FIELDS)
    return visit_profile.union(
        profiles.profile_columns(shop.users(), "user_accounts", USER_FIELDS)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day, which indicate how long a batch run or stream must wait for late data."""
    return profiles.profile_lateness_by_day(Shop(spark, data_dir).visits())


def log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into accepted and quarantined rows, and return the latter with their rejection reasons."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir, "checked_log")
    _, quarantined = validation.quarantine_logs(shop.logs(), shop.accounts(), work_dir)
    return quarantined.select(
        "log_id", "user_id", "visit_datetime", "activity", "reasons"
    )


def account_validation(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the user list and deduplicate it to one row per user."""
    users = Shop(spark, data_dir).users()
    return validation.validate_accounts(
        users,
        config.vintage_day,
        resolve_work_folder(spark, output_dir, "checked_users"),
    )


def visits_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits with duplicate hits removed."""
    return validation.deduplicate_visits(Shop(spark, data_dir).visits())


def user_features_cleaned(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Compute the eight features for every account, excluding duplicate hits and bot traffic."""
    shop = Shop(spark, data_dir)
    return build_features_from_reported(
        shop.accounts(), validation.get_unique_human_hits(shop.visits()), config
    )


def repair_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Report the imputation sources of timestamps, activities and products per arrival day."""
    return imputation.count_imputation_sources_by_day(
        Shop(spark, data_dir).visits(), config
    )


def imputation_backtest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure the accuracy of each imputation rule against the reported values."""
    return imputation.backtest_imputation_rules(
        Shop(spark, data_dir, config, output_dir).kept_visits()
    )


def repair_impact_on_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Count, per feature, the accounts whose value would differ without imputation."""
    shop = Shop(spark, data_dir, config)
    accounts = shop.accounts()
    timed_visits = shop.timed_visits()
    reported_features = build_account_features(
        accounts, timed_visits.where(col("time_source") == "own"), config
    )
    return imputation.count_feature_differences(
        build_features_from_timed(accounts, timed_visits, config), reported_features
    )


def feature_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Measure drift in the count features between the configured run and a run one week later."""
    shop = Shop(spark, data_dir, config)
    timed_visits = shop.timed_visits()
    before, after = (
        build_features_from_timed(shop.accounts(), timed_visits, run_config)
        for run_config in (config, config.shifted(7))
    )
    return drift.compute_count_feature_drift(before, after)
