"""Jobs that train and apply each model on a directory of tables.

Models, scores and evaluation reports are written to ``output_dir``, or to a scratch directory if it is not set.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.times import midnight_lit
from visitloom.models.activity import run_activity_model
from visitloom.models.clusters import cluster_users
from visitloom.models.forecast import run_traffic_forecast
from visitloom.models.next_week import run_churn_model, run_pageload_model
from visitloom.models.recommendations import recommend_products
from visitloom.models.response import run_response_model
from visitloom.plans.daily_rollup import daily_counts
from visitloom.shop import Shop
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import resolve_work_folder

# The response model trains on contacts sent within this many days after the period, and scores later ones.
RESPONSE_TRAINING_DAYS = 4

# One in this many labelled hits is held out as the activity model's test set.
ACTIVITY_TEST_EVERY = 10


def response_propensity(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the response probability of each campaign contact sent after the training window."""
    shop = Shop(spark, data_dir, config, output_dir)
    period_end = config.period.end
    contacts = shop.table("campaign_contacts").where(
        col("sent_at") >= midnight_lit(period_end)
    )
    split_date = period_end + timedelta(RESPONSE_TRAINING_DAYS)
    return run_response_model(
        shop.features(),
        contacts,
        split_date,
        resolve_work_folder(spark, output_dir, "response"),
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each recently active account has no visits in the week after the period."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir, "churn")
    return run_churn_model(
        shop.accounts(), daily_counts(shop.logs()), config.period.end, work_dir
    )


def next_week_pageloads(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each account's pageloads in the week after the period."""
    shop = Shop(spark, data_dir)
    work_dir = resolve_work_folder(spark, output_dir, "pageloads")
    return run_pageload_model(
        shop.accounts(), daily_counts(shop.logs()), config.period.end, work_dir
    )


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each account to one of five behavioural segments."""
    features = Shop(spark, data_dir, config, output_dir).features()
    return cluster_users(features, resolve_work_folder(spark, output_dir, "clusters"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the top ten unvisited products for each user."""
    recommendations = recommend_products(
        Shop(spark, data_dir, config, output_dir).user_visits()
    )
    return export_parquet(
        recommendations, resolve_work_folder(spark, output_dir, "recommendations")
    )


def learned_activity_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the click probability of hits with no activity and of held-out test hits."""
    is_test = col("log_id") % ACTIVITY_TEST_EVERY == 0
    return run_activity_model(
        Shop(spark, data_dir).visits(),
        is_test,
        resolve_work_folder(spark, output_dir, "activity"),
    )


def product_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each product's daily pageloads in the week after the period."""
    work_dir = resolve_work_folder(spark, output_dir, "forecast")
    return run_traffic_forecast(Shop(spark, data_dir).visits(), config.period, work_dir)
