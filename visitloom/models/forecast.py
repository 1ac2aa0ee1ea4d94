"""Forecast next week's daily pageloads per product as its traffic share times the shop's expected traffic.

Most products have too few hits to estimate weekday seasonality, so all use the shop-wide pattern. Every historical day
is weighted by recency and by the shop's traffic on that day. Days that are missing from the log, or appear only due to
clock skew, are therefore not mistaken for low-traffic days. The decay half-life is selected by backtesting on the last
observed week, using the weeks before it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
)

from visitloom.config import Period
from visitloom.functions.activities import is_pageload
from visitloom.functions.columns import known, sum_if, sum_columns
from visitloom.functions.times import midnight_lit
from visitloom.models import training
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import materialize

DAYS_PER_WEEK = 7
HALF_LIVES = (3.5, 7.0, 14.0, 28.0, 56.0)


def run_traffic_forecast(
    visits: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Forecast the week after ``period`` for products with pageloads in it, and report the error if actuals exist."""
    counts = (
        visits.where(
            col("visit_ts") < midnight_lit(period.end + timedelta(DAYS_PER_WEEK))
        )
        .where(is_pageload() & known("product_id"))
        .groupBy("product_id", col("visit_ts").cast("date").alias("day"))
        .agg(count("*").alias("pageloads"))
    )
    counts = materialize(counts, "daily-pageloads")
    historical_counts = counts.where(col("day") < lit(period.end))
    forecast = export_parquet(
        forecast_week(historical_counts, period), f"{output_dir}/forecast"
    )

    join_keys = ["product_id", "forecast_day"]
    previous_week = counts.select(
        "product_id", date_add("day", DAYS_PER_WEEK), "pageloads"
    ).toDF(*join_keys, "week_before")
    comparison = (
        forecast.join(counts.toDF(*join_keys, "actual"), join_keys, "left")
        .join(previous_week, join_keys, "left")
        .fillna(0)
    )
    metrics = training.evaluate_regression(
        comparison, col("actual"), col("predicted_pageloads"), col("week_before")
    )
    training.report_metrics(visits.sparkSession, metrics, output_dir)
    return forecast


def forecast_week(counts: DataFrame, period: Period) -> DataFrame:
    """Forecast the seven days after ``period`` from all historical ``pageloads`` per ``product_id`` and ``day``."""
    weight = training.recency_weight(
        "day",
        lit(period.end),
        _select_half_life(counts, period.end - timedelta(DAYS_PER_WEEK)),
    )
    counts = counts.withColumn("weighted", col("pageloads") * weight)
    forecast_days = sequence(
        lit(period.end), lit(period.end + timedelta(DAYS_PER_WEEK - 1))
    )
    prediction = (
        col("weighted")
        * lit(_compute_weekday_factors(counts))[F.weekday("forecast_day")]
    )
    return (
        counts.groupBy("product_id")
        .agg(*sum_columns("weighted"), F.max("day").alias("last_day"))
        .where(col("last_day") >= lit(period.start))
        .withColumn("forecast_day", explode(forecast_days))
        .select("product_id", "forecast_day", prediction.alias("predicted_pageloads"))
    )


def _compute_weekday_factors(counts: DataFrame) -> list[float]:
    """Return the shop's expected pageloads per weekday, Monday first, divided by its total ``weighted`` pageloads.

    Means of the daily totals are weighted by pageloads, so days with almost no traffic have little effect.
    """
    total = col("pageloads").cast("double")
    weighted = col("weighted")
    moments = {
        "loads": total,
        "squares": total * total,
        "weight": weighted,
        "recent": weighted * total,
    }
    weekday_stats = (
        counts.groupBy("day")
        .agg(*sum_columns("pageloads", "weighted"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(*(F.sum(expr).alias(name) for name, expr in moments.items()))
        .collect()
    )
    total_weight = sum(row.weight for row in weekday_stats)
    if not total_weight:
        return [0.0] * DAYS_PER_WEEK
    daily_mean = sum(row.squares for row in weekday_stats) / sum(
        row.loads for row in weekday_stats
    )
    factors = {
        row.weekday: row.squares / row.loads / daily_mean for row in weekday_stats
    }
    level = sum(row.recent for row in weekday_stats) / sum(
        row.weight * factors[row.weekday] for row in weekday_stats
    )
    return [
        level * factors.get(weekday, 1.0) / total_weight
        for weekday in range(DAYS_PER_WEEK)
    ]


def _select_half_life(counts: DataFrame, cutoff: date) -> float:
    """Return the half-life whose weighted product shares before ``cutoff`` best match the actual shares from then on."""
    pageloads = col("pageloads")
    trials = (
        counts.withColumn("half_life", explode(lit(list(HALF_LIVES))))
        .groupBy("half_life", "product_id")
        .agg(
            F.sum(
                pageloads
                * training.recency_weight("day", lit(cutoff), col("half_life"))
            ).alias("before"),
            sum_if(col("day") >= lit(cutoff), pageloads).cast("double").alias("since"),
        )
    )

    def share_dot_product(left_col: str, right_col: str) -> Column:
        return try_divide(
            F.sum(col(left_col) * col(right_col)), F.sum(left_col) * F.sum(right_col)
        )

    # Squared Euclidean distance between the share vectors, omitting the term that is constant across trials.
    error = (
        (
            share_dot_product("before", "before")
            - 2 * share_dot_product("before", "since")
        )
        .cast("float")
        .alias("error")
    )
    best_trial = (
        trials.groupBy("half_life")
        .agg(error)
        .orderBy(asc_nulls_last("error"), desc("half_life"))
        .first()
    )
    return best_trial.half_life if best_trial else max(HALF_LIVES)
