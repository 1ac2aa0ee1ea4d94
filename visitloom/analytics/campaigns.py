"""Campaign audience selection and response rate analysis by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from visitloom.config import Period
from visitloom.functions.activities import is_click, is_pageload
from visitloom.functions.columns import count_bin, known, sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.operators.repair import filter_to_period
from visitloom.schemas import COUNT_FEATURES


def find_viewers_without_clicks(
    accounts: DataFrame, visits: DataFrame, period: Period, min_pageloads: int = 2
) -> DataFrame:
    """Return (account, product) pairs with repeated pageloads in ``period`` and no click since the first pageload."""
    pageload_ts = when(is_pageload(), col("visit_ts"))
    clicked_since_first_view = coalesce(
        col("last_click_ts") >= col("first_pageload_ts"), lit(False)
    )
    user_products = (
        filter_to_period(visits, period)
        .where(known("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(
            count(pageload_ts).alias("pageloads_7d"),
            F.min(pageload_ts).alias("first_pageload_ts"),
            F.max(pageload_ts).alias("last_pageload_ts"),
            F.max(when(is_click(), col("visit_ts"))).alias("last_click_ts"),
        )
        .where((col("pageloads_7d") >= min_pageloads) & ~clicked_since_first_view)
    )
    audience = lookup_join(user_products, accounts, ["user_id"], "inner")
    return audience.select(
        "user_id",
        "product_id",
        "segment",
        "pageloads_7d",
        "first_pageload_ts",
        "last_pageload_ts",
    )


def response_rates(features: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute the contact response rate and its lift over the overall rate for each bin of each count feature."""
    outcomes = (
        contacts.where(col("responded").isin(0, 1))
        .groupBy("user_id")
        .agg(count("*").alias("contacts"), F.sum("responded").alias("responses"))
    )
    feature_window = Window.partitionBy("feature")
    overall_rate = F.sum("responses").over(feature_window) / F.sum("contacts").over(
        feature_window
    )
    return (
        features.join(outcomes, "user_id")
        .unpivot(["contacts", "responses"], COUNT_FEATURES, "feature", "value")
        .groupBy("feature", count_bin(col("value")).alias("bin_from"))
        .agg(*sum_columns("contacts", "responses"))
        .withColumn("response_rate", col("responses") / col("contacts"))
        .withColumn("lift", try_divide("response_rate", overall_rate))
    )
