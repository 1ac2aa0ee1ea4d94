"""Per-user visit analytics: detailed breakdowns and variants of the user features.

Window functions partitioned by user run only on rows already aggregated per product or operating system, so
partition size is bounded by the catalogue rather than by the user's traffic.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from visitloom.config import RunConfig
from visitloom.functions.activities import activity_counts
from visitloom.functions.columns import single_bit_mask, known, sum_if
from visitloom.functions.times import to_micros, micros_between, midnight_lit
from visitloom.operators.joins import salted_lookup_join
from visitloom.operators.quantiles import compute_value_positions
from visitloom.sources.scratch import materialize


def accounts_with_visits(accounts: DataFrame, visits: DataFrame) -> DataFrame:
    """Left join accounts to visits. An account without visits appears once, with null visit columns.

    A left join can't be split on its right side, which is skewed by user, so this unions an anti join with a
    salted inner join.
    """
    signed_in = visits.where(known("user_id"))
    inactive_accounts = accounts.join(
        signed_in.select("user_id").distinct(), "user_id", "left_anti"
    )
    return inactive_accounts.unionByName(
        salted_lookup_join(signed_in, accounts, ["user_id"], "inner"),
        allowMissingColumns=True,
    )


def product_views(label_counts: DataFrame) -> DataFrame:
    """Return counts and recency per user and product. Rank 1 is the most viewed or most recently viewed product."""
    views = label_counts.where((col("label") == "product_id") & known("value")).select(
        "user_id",
        col("value").alias("product_id"),
        col("long_visits").alias("visits_15d"),
        col("long_pageloads").alias("pageloads_15d"),
        "last_pageload_ts",
    )
    by_recency = [desc_nulls_last("last_pageload_ts"), col("product_id")]
    return views.withColumns(
        {
            "view_rank": when(
                col("pageloads_15d") > 0,
                _rank_within_user(desc("pageloads_15d"), *by_recency),
            ),
            "recency_rank": when(
                known("last_pageload_ts"), _rank_within_user(*by_recency)
            ),
        }
    )


def os_counts(visits: DataFrame) -> DataFrame:
    """Count visits per user and operating system, with share and rank. A null OS forms its own group."""
    counts = (
        visits.where(known("user_id"))
        .groupBy("user_id", "os")
        .agg(count("*").alias("visits"))
    )
    return counts.withColumns(
        {
            "share": _share_within_user("visits"),
            "os_rank": _rank_within_user(desc("visits"), asc_nulls_last("os")),
        }
    )


def decayed_affinity(
    visits: DataFrame, as_of: date, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute user-product affinity with exponential time decay: a visit's weight halves every ``half_life``."""
    age_in_half_lives = micros_between(
        col("visit_ts"), midnight_lit(as_of)
    ) / to_micros(half_life)
    return (
        visits.where(known("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.sum(F.pow(0.5, age_in_half_lives)).alias("affinity"))
        .withColumn("share", _share_within_user("affinity"))
    )


def rolling_features(visits: DataFrame, config: RunConfig) -> DataFrame:
    """Compute each user's count features for every ``as_of_day`` whose long window lies inside the period."""
    first_as_of = config.period.start + timedelta(config.long_days - 1)
    last_as_of = config.period.last_day
    day, as_of_day = col("day"), col("as_of_day")
    as_of_days = sequence(
        greatest(day, lit(first_as_of)),
        least(date_add(day, config.long_days - 1), lit(last_as_of)),
    )
    age_days = datediff(as_of_day, day)
    in_short_window = age_days < config.short_days
    # A product is counted on its last visit day in the window, which makes the distinct count a plain sum.
    is_last_visit = known("product_id") & coalesce(
        col("next_day") > as_of_day, lit(True)
    )
    return (
        visits.where(known("user_id") & config.period.contains(col("visit_ts")))
        .groupBy("user_id", "product_id", col("visit_ts").cast("date").alias("day"))
        .agg(*activity_counts())
        .withColumn(
            "next_day",
            lead(day).over(Window.partitionBy("user_id", "product_id").orderBy(day)),
        )
        .withColumn("as_of_day", explode(as_of_days))
        .groupBy("user_id", "as_of_day")
        .agg(
            bit_count(
                bit_or(when(in_short_window, single_bit_mask(age_days)).otherwise(0))
            )
            .cast("long")
            .alias("days_visited_7d"),
            count_if(is_last_visit).alias("products_viewed_15d"),
            sum_if(in_short_window, col("pageloads")).alias("pageloads_7d"),
            sum_if(in_short_window, col("clicks")).alias("clicks_7d"),
        )
    )


def engagement_scores(
    accounts: DataFrame, visits: DataFrame, num_tiers: int = 5
) -> DataFrame:
    """Score accounts with visits from 1 to ``num_tiers`` on recency, frequency and breadth; ties share a score."""
    activity = (
        visits.groupBy("user_id")
        .agg(
            F.max("visit_ts").alias("last_visit_ts"),
            count("*").alias("visits"),
            count_distinct("product_id").alias("products"),
        )
        .join(accounts, "user_id", "left_semi")
    )
    measures = {
        "recency_score": micros_between(midnight_lit(date.min), col("last_visit_ts")),
        "frequency_score": col("visits"),
        "breadth_score": col("products"),
    }
    values = materialize(activity, "engagement").withColumns(measures)
    values = values.unpivot(activity.columns, list(measures), "measure", "value")
    score = expr(f"1 + ({num_tiers} * smaller) div total").cast("int")
    return (
        salted_lookup_join(
            values,
            compute_value_positions(values, ["measure"], "value"),
            ["value", "measure"],
            spread_by="user_id",
        )
        .groupBy(activity.columns)
        .agg(
            *(
                F.max(when(col("measure") == name, score)).alias(name)
                for name in measures
            )
        )
    )


def _rank_within_user(*order_by: Column) -> Column:
    return row_number().over(Window.partitionBy("user_id").orderBy(*order_by))


def _share_within_user(col_name: str) -> Column:
    return try_divide(col_name, F.sum(col_name).over(Window.partitionBy("user_id")))
