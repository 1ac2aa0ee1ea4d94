"""Job entry points that run each repair stage and user feature on a directory of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.times import time_format
from visitloom.operators import repair
from visitloom.operators.features import build_account_features, user_vintage
from visitloom.operators.normalize import (
    LABEL_COLUMNS,
    lowercase_labels,
    with_visit_time,
)
from visitloom.schemas import VISIT_COLUMNS
from visitloom.shop import Shop


def user_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the eight marketing features for every account, sorted by user id."""
    return Shop(spark, data_dir, config, output_dir).features().orderBy("user_id")


def visits_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with a UTC timestamp, lowercase labels and its original timestamp format."""
    visits = lowercase_labels(with_visit_time(Shop(spark, data_dir).logs()))
    return visits.select(
        *VISIT_COLUMNS,
        time_format(col("visit_datetime"), col("visit_ts")).alias("time_format"),
    )


def visits_lowered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase product, activity and operating system of every log row."""
    return lowercase_labels(Shop(spark, data_dir).logs()).select(
        "log_id", *LABEL_COLUMNS
    )


def visit_time_imputed(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Return every log row's reported or imputed timestamp, its source, and whether it falls within the period."""
    in_range = coalesce(config.period.contains(col("visit_ts")), lit(False)).alias(
        "in_range"
    )
    return (
        Shop(spark, data_dir, config)
        .timed_visits()
        .select("log_id", "visit_ts", "time_source", in_range)
    )


def fill_ts_client_product(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Return rows whose timestamp was imputed from the same client and product."""
    return _filter_by_time_source(
        Shop(spark, data_dir, config).timed_visits(), "client_product"
    )


def fill_ts_user(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Return rows imputed with the user's earliest timestamp because their client and product had none."""
    return _filter_by_time_source(Shop(spark, data_dir, config).timed_visits(), "user")


def visits_in_range(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return visits whose reported or imputed timestamp falls within the period, before label imputation."""
    return Shop(spark, data_dir, config, output_dir).kept_visits().select(VISIT_COLUMNS)


def fill_from_previous_visit(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the period's visits after filling labels from the previous visit, flagging the imputed values."""
    visits = Shop(spark, data_dir, config, output_dir).previous_filled_visits()
    return visits.select(
        "log_id",
        "web_client_id",
        "visit_ts",
        "activity",
        "product_id",
        (col("activity_source") == "previous").alias("activity_filled"),
        (col("product_source") == "previous").alias("product_filled"),
    )


def fill_activity_lag(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return visits whose activity was imputed from the client's previous visit."""
    return _filter_by_label_source(
        Shop(spark, data_dir, config, output_dir).previous_filled_visits(),
        "activity",
        "previous",
    )


def fill_product_lag(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return visits whose product was imputed from the client's previous visit."""
    return _filter_by_label_source(
        Shop(spark, data_dir, config, output_dir).previous_filled_visits(),
        "product_id",
        "previous",
    )


def fill_activity_mode(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return visits imputed with the user's most frequent activity."""
    return _filter_by_label_source(
        Shop(spark, data_dir, config, output_dir).repaired_visits(),
        "activity",
        "user_mode",
    )


def fill_product_mode(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return visits imputed with the user's most frequent product."""
    return _filter_by_label_source(
        Shop(spark, data_dir, config, output_dir).repaired_visits(),
        "product_id",
        "user_mode",
    )


def user_modal_values(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the per-user modes used as the final imputation fallback, with their counts."""
    return repair.compute_user_modes(
        Shop(spark, data_dir, config, output_dir).previous_filled_visits()
    )


def repaired_visits_known_keys(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Return visits repaired without matching on null client, product or user keys."""
    return (
        Shop(spark, data_dir, replace(config, match_null_keys=False))
        .repaired_visits()
        .select(VISIT_COLUMNS)
    )


def fill_last_known(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the period's visits with missing labels forward-filled from the client's last reported values."""
    filled_df = repair.fill_from_last_known(
        Shop(spark, data_dir, config, output_dir).kept_visits()
    )
    label_cols = ["activity", "activity_from", "product_id", "product_from"]
    return filled_df.select("log_id", "web_client_id", "visit_ts", *label_cols)


def feature_days_visited_7d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each account's distinct visit days in the last seven days."""
    return _feature_without_label_fills(
        Shop(spark, data_dir, config, output_dir), "days_visited_7d"
    )


def feature_products_viewed_15d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the distinct products each account viewed in the last 15 days."""
    return Shop(spark, data_dir, config, output_dir).features("products_viewed_15d")


def feature_user_vintage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Return each account's age in days, without reading the visit log."""
    return (
        Shop(spark, data_dir)
        .accounts()
        .select("user_id", user_vintage(config).alias("user_vintage_days"))
    )


def feature_most_viewed_product_15d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the product with the most pageloads in the last 15 days for each account."""
    return Shop(spark, data_dir, config, output_dir).features("most_viewed_product_15d")


def feature_most_active_os(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each account's most frequently used operating system."""
    return _feature_without_label_fills(
        Shop(spark, data_dir, config, output_dir), "most_active_os"
    )


def feature_recently_viewed_product(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the product with the most recent pageload for each account."""
    return Shop(spark, data_dir, config, output_dir).features("recently_viewed_product")


def feature_pageloads_7d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each account's pageloads in the last seven days."""
    return Shop(spark, data_dir, config, output_dir).features("pageloads_7d")


def feature_clicks_7d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each account's clicks in the last seven days."""
    return Shop(spark, data_dir, config, output_dir).features("clicks_7d")


def _feature_without_label_fills(shop: Shop, name: str) -> DataFrame:
    """Compute a feature more cheaply than ``Shop.features``; equivalent unless it uses activity or product."""
    return build_account_features(
        shop.accounts(), shop.kept_visits(), shop.config
    ).select("user_id", name)


def _filter_by_time_source(visits: DataFrame, source: str) -> DataFrame:
    filtered_df = visits.where(col("time_source") == source)
    return filtered_df.select(
        "log_id", "web_client_id", "product_id", "user_id", "visit_ts"
    )


def _filter_by_label_source(visits: DataFrame, label: str, source: str) -> DataFrame:
    filtered_df = visits.where(col(repair.SOURCE_COLUMNS[label]) == source)
    return filtered_df.select("log_id", "web_client_id", "user_id", "visit_ts", label)
