"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would shuffle every ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from visitloom.analytics.journeys import CLIENT_KEY, TIME_ORDER, client_hits
from visitloom.analytics.traffic import WINDOW_DAYS
from visitloom.functions.columns import known, sum_columns
from visitloom.functions.times import micros_between
from visitloom.operators.joins import lookup_join
from visitloom.operators.ordered import with_row_index, with_previous
from visitloom.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def distinct_sketches(df: DataFrame, key: str, **columns: str) -> DataFrame:
    """Count ``hits`` and build HyperLogLog sketches of distinct non-null values per ``key``.

    ``columns`` maps each output sketch name to its source column.
    """
    # Hash values first: the sketch would otherwise skip empty strings, which are valid values here.
    sketch_aggs = [
        hll_sketch_agg(when(known(column), xxhash64(column)), REGISTER_BITS).alias(name)
        for name, column in columns.items()
    ]
    return (
        _with_merge_group(df)
        .groupBy(key, "merge_group")
        .agg(count("*").alias("hits"), *sketch_aggs)
        .groupBy(key)
        .agg(
            *sum_columns("hits"), *(hll_union_agg(name).alias(name) for name in columns)
        )
    )


def product_reach(visits: DataFrame) -> DataFrame:
    """Return each product's exact hit count and approximate distinct client and user counts."""
    columns = {"approx_clients": "web_client_id", "approx_users": "user_id"}
    sketches = distinct_sketches(
        visits.where(known("product_id")), "product_id", **columns
    )
    return sketches.withColumns({name: hll_sketch_estimate(name) for name in columns})


def daily_client_sketches(visits: DataFrame) -> DataFrame:
    """Build one ``clients`` sketch per ``visit_day``. Sketches from later batches can be appended incrementally."""
    hits = client_hits(visits).withColumn("visit_day", col("visit_ts").cast("date"))
    return distinct_sketches(hits, "visit_day", clients="web_client_id")


def rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients over the trailing 1, 7 and 15 days for each day that has a sketch."""
    age_days = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age_days < days, col("clients")))).alias(
            f"clients_{days}d"
        )
        for days in WINDOW_DAYS
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(WINDOW_DAYS) - 1))))
        .groupBy(date_add("visit_day", age_days).alias("visit_day"))
        .agg(*estimates, F.min(age_days).alias("age"))
        .where(age_days == 0)
        .drop("age")
    )


def gap_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time between a client's consecutive hits, grouped by the later hit's OS."""
    hits = with_previous(
        client_hits(visits), CLIENT_KEY, TIME_ORDER, ["visit_ts"], "before"
    ).where(known("before"))
    gaps = hits.select(
        "os", micros_between(col("before.visit_ts"), col("visit_ts")).alias("gap_us")
    )
    gap_as_double = col("gap_us").cast("double")
    estimates = percentile_approx(
        gap_as_double, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    quantiles = (
        gaps.groupBy("os")
        .agg(count("*").alias("gaps"), estimates.alias("estimates"))
        .select("os", "gaps", posexplode("estimates").alias("place", "rounded"))
    )
    # The sketch stores doubles, which lose precision above 2^53 microseconds. Map those back to an observed gap.
    large_gaps = gaps.where(col("gap_us") >= 2**53)
    exact_gap_lookup = large_gaps.groupBy("os", gap_as_double.alias("rounded")).agg(
        F.min("gap_us").alias("real")
    )
    gap = coalesce("real", col("rounded").cast("long")).alias("gap_us")
    percentile = lit(list(percentiles))[col("place")].alias("percentile")
    return lookup_join(quantiles, exact_gap_lookup, ["os", "rounded"]).select(
        "os", percentile, "gaps", gap
    )


def heavy_keys(
    df: DataFrame,
    columns: list[str],
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return values that account for at least ``min_share`` of a column's non-null rows, with estimated counts.

    Count error is at most ``max_error`` times the non-null row count, and no value with a share below
    ``min_share - max_error`` is returned.
    """
    # A frequent-items sketch tracking m values has error below 3 / m. Reserve half of max_error as a safety margin.
    max_items_tracked = int(6 / max_error)
    threshold = min_share - max_error / 2
    sketches = (
        _with_merge_group(
            df.unpivot([], columns, "column_name", "value").where(known("value"))
        )
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            *sum_columns("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (min_share - max_error)) + 1})"
    )
    return (
        sketches.select("column_name", "total", inline(top_items))
        .where(col("count") >= threshold * col("total"))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
        )
    )


def audience_overlap(visits: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of operating systems, joining only their sketches."""
    audiences = distinct_sketches(
        visits.where(known("user_id", "os")), "os", users="user_id"
    )
    indexed = with_row_index(materialize(audiences, "audiences"), [], ["os"], "place")
    left = indexed.select(
        "place", col("os").alias("os_a"), col("users").alias("users_a")
    )
    right = indexed.where(col("place") > 0).select(
        explode(sequence(lit(0), col("place") - 1)).alias("place"),
        col("os").alias("os_b"),
        col("users").alias("users_b"),
    )
    union_size = hll_sketch_estimate(hll_union("users_a", "users_b"))
    intersection_size = (
        hll_sketch_estimate("users_a") + hll_sketch_estimate("users_b") - union_size
    )
    return left.join(right, "place").select(
        "os_a",
        "os_b",
        union_size.alias("approx_either"),
        least(greatest(intersection_size, lit(0)), union_size).alias("approx_both"),
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
