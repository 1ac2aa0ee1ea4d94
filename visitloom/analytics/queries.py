"""Report and audience jobs that run against a directory of input tables.

Jobs with the same ``output_dir`` share its snapshot of repaired visits. Without one, a job starts from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.analytics import (
    baskets,
    campaigns,
    journeys,
    segments,
    sketches,
    traffic,
    users,
)
from visitloom.analytics.lookalikes import find_lookalikes
from visitloom.analytics.point_in_time import features_at_contacts
from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.times import midnight_lit
from visitloom.operators.account_changes import build_segment_history
from visitloom.operators.normalize import lowercase_labels
from visitloom.schemas import VISIT_COLUMNS
from visitloom.shop import Shop
from visitloom.sources.exports import export_csv, export_parquet, read_exported_csv
from visitloom.sources.scratch import resolve_work_folder


def users_visits(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Join accounts to their repaired visits, keeping accounts with no visits."""
    shop = Shop(spark, data_dir, config, output_dir)
    return users.accounts_with_visits(
        shop.accounts(), shop.repaired_visits().select(VISIT_COLUMNS)
    )


def user_product_views(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return view counts and recency per user and product, the inputs to the two product features."""
    return users.product_views(Shop(spark, data_dir, config, output_dir).tallies())


def user_product_15d(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each user's candidates for most viewed product: those with a pageload in the last 15 days."""
    views = user_product_views(spark, data_dir, config, output_dir).where(
        col("pageloads_15d") > 0
    )
    return views.select("user_id", "product_id", "pageloads_15d", "last_pageload_ts")


def user_product_recency(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the period's latest pageload time per user and product, used to pick the most recently viewed product."""
    views = user_product_views(spark, data_dir, config, output_dir)
    return views.select("user_id", "product_id", "last_pageload_ts").dropna()


def user_os_counts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank each user's operating systems by visit count. The OS is never imputed, so only timestamps are repaired."""
    return users.os_counts(Shop(spark, data_dir, config, output_dir).kept_visits())


def rolling_user_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each user's rolling counts for every day with a full lookback window inside the period."""
    return users.rolling_features(
        Shop(spark, data_dir, config, output_dir).user_visits(), config
    )


def engagement_tiers(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute recency, frequency and breadth scores from 1 to 5 for every account with visits."""
    shop = Shop(spark, data_dir, config, output_dir)
    return users.engagement_scores(shop.accounts(), shop.user_visits())


def decayed_product_affinity(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute time-decayed affinity per user and product as of the end of the period."""
    return users.decayed_affinity(
        Shop(spark, data_dir, config, output_dir).user_visits(), config.period.end
    )


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each campaign contact using only the data available when it was sent."""
    shop = Shop(spark, data_dir)
    return features_at_contacts(shop.table("campaign_contacts"), shop.visits())


def segment_feature_summary(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize the feature table by segment and most active operating system."""
    shop = Shop(spark, data_dir, config, output_dir)
    return segments.summarize_features(shop.accounts(), shop.features())


def top_products_by_segment(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each segment's top ten products by viewer count over the last 15 days."""
    shop = Shop(spark, data_dir, config, output_dir)
    return segments.top_products(
        shop.accounts(), shop.user_visits(config.long_window), config.long_window
    )


def signup_cohort_activity(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute weekly activity and retention by signup month. Labels are unused, so only timestamps are repaired."""
    shop = Shop(spark, data_dir, config, output_dir)
    return segments.cohort_activity(shop.accounts(), shop.kept_visits(), config.period)


def segment_traffic_as_of(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate daily traffic by each user's segment at visit time, so later segment changes don't restate history."""
    shop = Shop(spark, data_dir, config, output_dir)
    segment_history = build_segment_history(
        shop.accounts(), shop.table("account_updates")
    )
    return segments.traffic_by_point_in_time_segment(
        segment_history, shop.repaired_visits()
    )


def retargeting_audience(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a CSV of accounts that repeatedly viewed a product last week without clicking it, and read it back."""
    shop = Shop(spark, data_dir, config, output_dir)
    audience = campaigns.find_viewers_without_clicks(
        shop.accounts(), shop.user_visits(config.short_window), config.short_window
    )
    return read_exported_csv(
        spark,
        export_csv(audience, resolve_work_folder(spark, output_dir, "audience")),
        audience.schema,
    )


def response_by_feature(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute response rates per bin of each count feature for contacts sent after the period."""
    shop = Shop(spark, data_dir, config, output_dir)
    post_period_contacts = shop.table("campaign_contacts").where(
        col("sent_at") >= midnight_lit(config.period.end)
    )
    return campaigns.response_rates(shop.features(), post_period_contacts)


def lookalike_audience(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Find users whose visited products are similar to those of a campaign responder."""
    shop = Shop(spark, data_dir, config, output_dir)
    return find_lookalikes(
        shop.user_visits(), shop.table("campaign_contacts").where(col("responded") == 1)
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits and return one summary row per session."""
    return journeys.describe_sessions(Shop(spark, data_dir).visits())


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the pageload that led to it."""
    return journeys.attribute_clicks(Shop(spark, data_dir).visits())


def anonymous_visit_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch each anonymous hit to the user who signed in on the same client."""
    return journeys.stitch_anonymous_visits(Shop(spark, data_dir).visits())


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive product pages."""
    return journeys.count_transitions(
        journeys.product_moves(Shop(spark, data_dir).visits())
    )


def automated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each client's activity pattern and flag likely bots."""
    return journeys.profile_clients(Shop(spark, data_dir).visits())


def product_funnel(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the users who viewed, clicked and returned to each product."""
    return traffic.funnel_by_product(
        Shop(spark, data_dir, config, output_dir).user_visits()
    )


def traffic_cube(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count visits, distinct users and distinct clients by day, operating system and country, with all subtotals."""
    return traffic.cube_by_day_os_country(
        Shop(spark, data_dir, config, output_dir).repaired_visits("country")
    )


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count daily, 7-day and 15-day active users. Labels are unused, so only timestamps are repaired."""
    return traffic.active_users(
        Shop(spark, data_dir, config, output_dir).kept_visits(), config.period
    )


def product_coviews(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top ten co-viewed products for each product."""
    return baskets.top_coviews(
        baskets.basket_items(Shop(spark, data_dir, config, output_dir).user_visits())
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Find frequent itemsets of two to four products viewed by the same users."""
    return baskets.frequent_sets(
        baskets.basket_items(Shop(spark, data_dir, config, output_dir).user_visits())
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and users per product."""
    return sketches.product_reach(lowercase_labels(Shop(spark, data_dir).logs()))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each day's clients, and estimate daily, 7-day and 15-day reach from the stored sketches."""
    daily_sketches = sketches.daily_client_sketches(Shop(spark, data_dir).visits())
    return sketches.rolling_reach(
        export_parquet(
            daily_sketches, resolve_work_folder(spark, output_dir, "client_sketches")
        )
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between a client's consecutive hits."""
    return sketches.gap_quantiles(Shop(spark, data_dir).visits())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients, users and products with roughly 0.5% or more of their column's non-null log rows."""
    return sketches.heavy_keys(
        lowercase_labels(Shop(spark, data_dir).logs()),
        ["web_client_id", "user_id", "product_id"],
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of operating systems."""
    return sketches.audience_overlap(lowercase_labels(Shop(spark, data_dir).logs()))
