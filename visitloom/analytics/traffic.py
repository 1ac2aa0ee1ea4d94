"""Site-wide traffic reports with exact distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from visitloom.config import Period
from visitloom.functions.activities import activity_counts, is_click, is_pageload
from visitloom.functions.columns import known, sum_if, sum_columns
from visitloom.operators.joins import zero_fill_missing_keys
from visitloom.operators.repair import filter_to_period
from visitloom.sources.scratch import materialize

WINDOW_DAYS = (1, 7, 15)

# Target number of daily user and client rows per cube task. Each row expands to up to eight cube cells.
CUBE_ROWS_PER_TASK = 100_000


def cube_by_day_os_country(visits: DataFrame) -> DataFrame:
    """Aggregate traffic for every combination and subtotal of visit day, operating system and country.

    ``rolled_up`` is a bitmask of the omitted dimensions (4 = day, 2 = OS, 1 = country), which distinguishes
    subtotals from null dimension values.
    """
    dimension_bits = {"visit_day": 4, "os": 2, "country": 1}
    count_cols = ["visits", "pageloads", "clicks"]
    rolled_up = col("rolled_up")
    is_user_row = col("kind") == "user_id"
    grouping_cols = [
        when(rolled_up.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in dimension_bits.items()
    ]
    # A cube with distinct counts would shuffle every ID once per subtotal. Instead, repartition the small daily
    # aggregates by ID once and compute each ID's cube cells within its partition.
    daily_counts = (
        visits.withColumn("visit_day", col("visit_ts").cast("date"))
        .unpivot(
            [*dimension_bits, "activity"], ["user_id", "web_client_id"], "kind", "id"
        )
        .groupBy("kind", "id", *dimension_bits)
        .agg(*activity_counts())
    )
    daily_counts = materialize(daily_counts, "daily-visitors")
    # Set the partition count explicitly: Spark sizes tasks by input bytes and ignores the fan-out from explode.
    num_partitions = max(1, math.ceil(daily_counts.count() / CUBE_ROWS_PER_TASK))
    return (
        daily_counts.repartition(num_partitions, "kind", "id")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .groupBy("kind", "id", "rolled_up", *grouping_cols)
        .agg(*sum_columns(*count_cols))
        .groupBy("rolled_up", *dimension_bits)
        .agg(
            *(sum_if(is_user_row, col(name)).alias(name) for name in count_cols),
            count_if(is_user_row & known("id")).alias("users"),
            count_if(~is_user_row & known("id")).alias("web_clients"),
        )
    )


def active_users(visits: DataFrame, period: Period) -> DataFrame:
    """Count new users and rolling 1-, 7- and 15-day active users for each day of the period.

    Each user is counted on their first active day in a window, so all windows can be derived from one small table
    of user counts by active day and previous active day.
    """
    active_day = col("day")
    prev_active_day = col("day_before")
    visit_day = col("visit_day")
    user_count = col("users")
    day_transitions = (
        filter_to_period(visits.where(known("user_id")), period)
        .select("user_id", col("visit_ts").cast("date").alias("day"))
        .distinct()
        .withColumn(
            "day_before",
            lag(active_day).over(Window.partitionBy("user_id").orderBy(active_day)),
        )
        .groupBy(active_day, prev_active_day)
        .agg(count("*").alias("users"))
    )
    count_exprs = {}
    for days in WINDOW_DAYS:
        is_first_in_window = prev_active_day.isNull() | (
            datediff(visit_day, prev_active_day) >= days
        )
        count_exprs[f"users_{days}d"] = sum_if(
            (datediff(visit_day, active_day) < days) & is_first_in_window, user_count
        )
    count_exprs["new_users"] = sum_if(
        (visit_day == active_day) & prev_active_day.isNull(), user_count
    )
    report = (
        day_transitions.withColumn(
            "visit_day", explode(sequence(active_day, lit(period.last_day)))
        )
        .groupBy(visit_day)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    date_spine = sequence(lit(period.start), lit(period.last_day))
    report = zero_fill_missing_keys(report, "visit_day", date_spine, list(count_exprs))
    return report.withColumn("stickiness", try_divide("users_1d", "users_7d"))


def funnel_by_product(visits: DataFrame) -> DataFrame:
    """Count users per product at each funnel stage: pageload, click, then a return visit on a later day."""
    group_keys = ["user_id", "product_id"]
    clicked_since_first_load = col("last_click") >= col("first_load")
    return (
        visits.where(known(*group_keys))
        .groupBy(*group_keys, col("visit_ts").cast("date").alias("day"))
        .agg(
            F.min(when(is_pageload(), col("visit_ts"))).alias("first_load"),
            F.max(when(is_click(), col("visit_ts"))).alias("last_click"),
        )
        .withColumn(
            "first_load", F.min("first_load").over(Window.partitionBy(group_keys))
        )
        .where(known("first_load"))
        .groupBy(group_keys)
        .agg(
            F.min(when(clicked_since_first_load, col("day"))).alias("click_day"),
            F.max("day").alias("last_day"),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("loaded_users"),
            count("click_day").alias("clicked_users"),
            count_if(col("last_day") > col("click_day")).alias("returned_users"),
        )
        .withColumn("click_rate", col("clicked_users") / col("loaded_users"))
    )
