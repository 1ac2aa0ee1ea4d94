"""Predict each account's churn and pageload count for the coming week.

Both models train on earlier cutoffs whose following week has already been observed. Visits on or after the
prediction cutoff are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    when,
)

from visitloom.functions.columns import sum_if
from visitloom.functions.times import to_micros, micros_between
from visitloom.models import training
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import materialize

DAYS_PER_WEEK = 7
ACTIVE_DAYS = 14

# Account rates use the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 28

# Training cutoffs, in days before the prediction cutoff.
TRAINING_LAGS = (7, 9, 11, 14)

HISTORY_FEATURES = [
    "log1p(least(idle_days, 14))",
    "least(idle_days, 14) / 14",
    "days_this_week / 7",
    "sign(days_this_week)",
    "days_week_before / 7",
    "sign(days_week_before)",
    "day_rate",
    "sqrt(day_rate)",
    "log1p(last_week_pageloads)",
    "log1p(7 * pageload_rate)",
    "day_rate * log1p(least(idle_days, 14))",
    "log1p(7 * pageload_rate) * least(idle_days, 14) / 14",
]


def weekly_examples(
    accounts: DataFrame, daily_counts: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build one row per account and cutoff, with history features and the following week's visits and pageloads.

    ``daily_counts`` holds the counts per user and day. Rates are normalized by the days of log coverage so that they
    are comparable across cutoffs.
    """
    cutoff = explode(lit(list(cutoffs))).alias("cutoff")
    age_days = datediff("cutoff", "visit_day")
    is_this_week = age_days.between(1, DAYS_PER_WEEK)
    is_previous_week = age_days.between(DAYS_PER_WEEK + 1, ACTIVE_DAYS)
    is_before_cutoff = age_days >= 1
    is_next_week = age_days < 1
    weight = training.recency_weight("visit_day", col("cutoff"), HALF_LIFE_DAYS)
    covered_days = map_from_arrays(
        lit(list(cutoffs)), lit(_compute_log_coverage(daily_counts, cutoffs))
    )[col("cutoff")]
    idle_micros = micros_between(
        F.max(when(is_before_cutoff, col("last_ts"))),
        col("cutoff").cast("timestamp_ntz"),
    )
    aggregates = {
        "days_this_week": count_if(is_this_week),
        "days_week_before": count_if(is_previous_week),
        "day_rate": F.sum(weight) / covered_days,
        "last_week_pageloads": sum_if(is_this_week, col("pageloads")),
        "pageload_rate": F.sum(weight * col("pageloads")) / covered_days,
        "next_visits": sum_if(is_next_week, col("visits")),
        "next_pageloads": sum_if(is_next_week, col("pageloads")),
    }
    history = (
        daily_counts.select("*", cutoff)
        .where(age_days > -DAYS_PER_WEEK)
        .groupBy("user_id", "cutoff")
        .agg(
            (idle_micros / to_micros(timedelta(1))).alias("idle_days"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    return (
        accounts.select("user_id", cutoff)
        .join(history, ["user_id", "cutoff"], "left")
        .fillna(0, list(aggregates))
    )


def run_churn_model(
    accounts: DataFrame, daily_counts: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Predict the probability that an account active in the 14 days before ``cutoff`` has no visits in the next week."""
    spark = accounts.sparkSession
    is_active = col("days_this_week") + col("days_week_before") > 0
    train_df, scoring_df = _build_examples(
        accounts, daily_counts, cutoff, label=(col("next_visits") == 0).cast("double")
    )
    training.save_model(
        spark,
        training.fit_linear_model(
            train_df.where(is_active), "binomial", HISTORY_FEATURES
        ),
        output_dir,
    )
    scored = training.load_model(spark, output_dir).transform(
        scoring_df.where(is_active)
    )
    scored = scored.select(
        "user_id", training.probability().alias("churn_score"), "label"
    )
    scored = export_parquet(scored, f"{output_dir}/scores")
    training.report_metrics(
        spark, training.evaluate_classification(scored, "churn_score"), output_dir
    )
    return scored.drop("label")


def run_pageload_model(
    accounts: DataFrame, daily_counts: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Return each account's pageloads in the week before ``cutoff`` and its predicted pageloads for the next week.

    Counts are modelled as ln(1 + count), so that a few high-traffic accounts don't dominate the fit.
    """
    spark = accounts.sparkSession
    train_df, scoring_df = _build_examples(
        accounts, daily_counts, cutoff, label=log1p("next_pageloads")
    )
    training.save_model(
        spark,
        training.fit_linear_model(
            train_df, "gaussian", HISTORY_FEATURES, prior_weight=20
        ),
        output_dir,
    )
    prediction = expm1(greatest("prediction", lit(0.0))).alias("predicted_pageloads")
    scored = training.load_model(spark, output_dir).transform(scoring_df)
    scored = export_parquet(
        scored.select("user_id", "last_week_pageloads", prediction, "label"),
        f"{output_dir}/scores",
    )
    metrics = training.evaluate_regression(
        scored,
        col("label"),
        log1p("predicted_pageloads"),
        baseline=log1p("last_week_pageloads"),
    )
    training.report_metrics(spark, metrics, output_dir)
    return scored.drop("label")


def _compute_log_coverage(
    daily_counts: DataFrame, cutoffs: Sequence[date]
) -> list[float]:
    """Return the recency-weighted days of log coverage before each cutoff, with a minimum of 1.

    Each day is scaled by its user count relative to a typical day, so days that appear only due to clock skew add
    almost nothing. For the same reason, the typical day is a user-weighted mean rather than a simple mean over dates.
    """
    user_count = col("count").cast("double")

    def coverage_expr(cutoff: date) -> Column:
        past_user_count = when(col("visit_day") < lit(cutoff), user_count)
        weighted_users = F.sum(
            user_count
            * training.recency_weight("visit_day", lit(cutoff), HALF_LIFE_DAYS)
        )
        return greatest(
            weighted_users
            * F.sum(past_user_count)
            / F.sum(past_user_count * past_user_count),
            lit(1.0),
        )

    return list(
        daily_counts.groupBy("visit_day")
        .count()
        .agg(*map(coverage_expr, cutoffs))
        .first()
    )


def _build_examples(
    accounts: DataFrame, daily_counts: DataFrame, cutoff: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Return labelled examples for training (at the lagged cutoffs) and for scoring (at ``cutoff``)."""
    cutoffs = [cutoff - timedelta(lag) for lag in (0, *TRAINING_LAGS)]
    daily_counts = materialize(daily_counts, "daily-counts")
    examples = weekly_examples(accounts, daily_counts, cutoffs).withColumns(
        {"label": label, "weight": lit(1.0)}
    )
    examples = materialize(examples, "weekly-examples")
    return examples.where(col("cutoff") < lit(cutoff)), examples.where(
        col("cutoff") == lit(cutoff)
    )
