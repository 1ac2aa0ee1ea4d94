"""Reports per marketing segment and signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from visitloom.config import Period
from visitloom.functions.activities import activity_counts, is_pageload
from visitloom.functions.columns import known, sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.operators.ordered import last_known, with_running_aggregates
from visitloom.operators.quantiles import median, compute_value_positions
from visitloom.operators.ranking import top_n_per_group
from visitloom.operators.repair import filter_to_period
from visitloom.sources.scratch import materialize


def summarize_features(accounts: DataFrame, features: DataFrame) -> DataFrame:
    """Compute feature totals and exact medians per segment and most active operating system, including null keys."""
    group_keys = ["segment", "most_active_os"]
    median_features = {
        "median_products_15d": "products_viewed_15d",
        "median_vintage_days": "user_vintage_days",
    }
    segment_features = materialize(
        features.join(accounts.select("user_id", "segment"), "user_id"),
        "segment-features",
    )
    totals = segment_features.groupBy(group_keys).agg(
        count("*").alias("users"),
        count_if(col("days_visited_7d") > 0).alias("active_users_7d"),
        *sum_columns("pageloads_7d", "clicks_7d"),
        try_divide(F.sum("clicks_7d"), F.sum("pageloads_7d")).alias(
            "clicks_per_pageload"
        ),
    )
    feature_values = segment_features.unpivot(
        group_keys, list(median_features.values()), "feature", "value"
    )
    medians = (
        compute_value_positions(feature_values, [*group_keys, "feature"], "value")
        .groupBy(*group_keys, "feature")
        .agg(median("value").alias("median"))
        .groupBy(group_keys)
        .agg(
            *(
                F.max(when(col("feature") == feature, col("median"))).alias(name)
                for name, feature in median_features.items()
            )
        )
    )
    return lookup_join(totals, medians, group_keys)


def top_products(
    accounts: DataFrame, visits: DataFrame, window: Period, top_n: int = 10
) -> DataFrame:
    """Return each segment's top products by viewers in ``window``, breaking ties by pageloads, then product ID."""
    user_pageloads = (
        filter_to_period(visits, window)
        .where(is_pageload() & known("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(count("*").alias("pageloads"))
    )
    totals = (
        lookup_join(user_pageloads, accounts, ["user_id"], "inner")
        .groupBy("segment", "product_id")
        .agg(count("*").alias("viewers"), *sum_columns("pageloads"))
    )
    order_by = [desc("viewers"), desc("pageloads"), "product_id"]
    ranked = top_n_per_group(totals, ["segment"], order_by, top_n, "product_rank")
    return ranked.select(
        "segment", "product_rank", "product_id", "viewers", "pageloads"
    )


def traffic_by_point_in_time_segment(
    segment_history: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count visits and users by day and segment at visit time, using the output of ``build_segment_history``.

    Visits made without an open account are excluded. This is an as-of join: validity interval boundaries are unioned
    with each user's visits and sorted by time, so no visit is compared with more than one interval.
    """
    # Break timestamp ties in this order: interval ends, interval starts, then visits.
    end_events = segment_history.where(known("valid_to")).select(
        "user_id", col("valid_to").alias("at"), lit(0).alias("turn")
    )
    start_events = segment_history.select(
        "user_id", col("valid_from").alias("at"), lit(1).alias("turn"), "segment"
    )
    hits = visits.where(known("user_id")).select(
        "user_id",
        col("visit_ts").alias("at"),
        lit(2).alias("turn"),
        "log_id",
        "activity",
    )
    timeline = hits.unionByName(start_events, allowMissingColumns=True).unionByName(
        end_events, allowMissingColumns=True
    )
    latest_boundary = last_known(when(col("turn") < 2, struct("turn", "segment")))
    return (
        with_running_aggregates(
            materialize(timeline, "segment-timeline"),
            ["user_id"],
            ["at", "turn", "log_id"],
            bound=latest_boundary,
        )
        .where((col("turn") == 2) & (col("bound.turn") == 1))
        .groupBy(col("at").cast("date").alias("visit_day"), "bound.segment")
        .agg(*activity_counts(), count_distinct("user_id").alias("users"))
    )


def cohort_activity(
    accounts: DataFrame, visits: DataFrame, period: Period
) -> DataFrame:
    """Count active accounts and those retained from the previous week, per signup month and week of the period."""
    week_of_visit = floor(
        datediff(col("visit_ts").cast("date"), lit(period.start)) / 7
    ).cast("int")
    weekly_visits = (
        filter_to_period(visits, period)
        .groupBy("user_id", week_of_visit.alias("week"))
        .count()
    )
    active_weeks = weekly_visits.groupBy("user_id").agg(
        collect_list("week").alias("weeks")
    )
    week = col("week")
    is_active = array_contains("weeks", week)
    was_active = array_contains("weeks", week - 1)
    return (
        accounts.join(active_weeks, "user_id", "left")
        .withColumn("week", explode(sequence(lit(0), lit((period.days - 1) // 7))))
        .groupBy(trunc("signup_day", "month").alias("cohort_month"), week)
        .agg(
            date_add(lit(period.start), week * 7).alias("week_start"),
            count("*").alias("cohort_users"),
            count_if(is_active).alias("active_users"),
            (count_if(is_active) / count("*")).alias("active_share"),
            when(week > 0, count_if(is_active & was_active)).alias("retained_users"),
        )
        .drop("week")
    )
