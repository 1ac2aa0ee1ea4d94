"""Imputation metrics: fill rates, backtest accuracy and impact on the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from visitloom.config import RunConfig
from visitloom.functions.columns import known, sum_if
from visitloom.operators.joins import zero_fill_missing_keys
from visitloom.operators.ordered import with_previous
from visitloom.operators.ranking import top_n_per_group
from visitloom.operators.repair import (
    SOURCE_COLUMNS,
    fill_from_previous,
    fill_from_user_mode,
    fill_times,
    filter_to_period,
)
from visitloom.schemas import FEATURE_NAMES
from visitloom.sources.scratch import materialize

_FIELDS = list(SOURCE_COLUMNS)


def count_imputation_sources_by_day(visits: DataFrame, config: RunConfig) -> DataFrame:
    """Compute the row count and share of each imputation source per arrival day and field.

    Timestamps are counted over the whole log; activities and products only over visits within the period.
    """
    received_day = col("received_at").cast("date").alias("received_day")
    visits = materialize(
        visits.select(
            received_day, "log_id", "web_client_id", "user_id", "visit_ts", *_FIELDS
        ),
        "visits",
    )
    timed_visits = fill_times(visits, match_null_keys=config.match_null_keys)
    forward_filled = fill_from_previous(
        filter_to_period(timed_visits, config.period),
        match_null_keys=config.match_null_keys,
    )
    label_sources = [
        col(source).alias(label) for label, source in SOURCE_COLUMNS.items()
    ]
    return (
        fill_from_user_mode(
            materialize(
                forward_filled.drop("web_client_id", "visit_ts"), "previous-filled"
            )
        )
        .unpivot("received_day", label_sources, "field", "source")
        .union(timed_visits.select("received_day", lit("visit_ts"), "time_source"))
        .groupBy("received_day", "field", "source")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share",
            col("row_count")
            / F.sum("row_count").over(Window.partitionBy("received_day", "field")),
        )
    )


def backtest_imputation_rules(visits: DataFrame) -> DataFrame:
    """Measure each imputation rule's leave-one-out accuracy on the reported activities and products."""
    count_columns = ["trials", "guessed", "correct"]

    def build_rule_report(rule: str, results: DataFrame) -> DataFrame:
        zero_filled = zero_fill_missing_keys(
            results, "field", lit(_FIELDS), count_columns
        )
        return zero_filled.select("field", lit(rule).alias("fill_rule"), *count_columns)

    report = build_rule_report("previous", _backtest_forward_fill(visits)).union(
        build_rule_report("user_mode", _backtest_user_mode(visits))
    )
    return report.withColumn("accuracy", try_divide("correct", "guessed"))


def _backtest_forward_fill(visits: DataFrame) -> DataFrame:
    lagged_visits = with_previous(
        visits, ["web_client_id"], ["visit_ts", "log_id"], _FIELDS, "before"
    )
    trials = [
        struct(
            lit(field).alias("field"),
            col(field).alias("value"),
            col("before")[field].alias("guess"),
        )
        for field in _FIELDS
    ]
    return (
        lagged_visits.select(inline(array(*trials)))
        .where(known("value"))
        .groupBy("field")
        .agg(
            count("*").alias("trials"),
            count("guess").alias("guessed"),
            count_if(col("guess") == col("value")).alias("correct"),
        )
    )


def _backtest_user_mode(visits: DataFrame) -> DataFrame:
    """Run a leave-one-out backtest of mode imputation using only each user's two most frequent values.

    Holding out a non-mode value leaves the mode unchanged, so the prediction is wrong. Holding out a mode value gives
    a correct prediction if it still outranks the second value. A user with only one value gets no prediction.
    """
    value_counts = (
        visits.unpivot("user_id", _FIELDS, "field", "value")
        .where(known("value"))
        .groupBy("user_id", "field", "value")
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    is_mode = col("place") == 1
    totals = value_counts.groupBy("field").agg(
        F.sum(row_count).alias("trials"),
        sum_if(known("user_id"), row_count).alias("signed_in"),
    )
    holdout_sort_key = struct(is_mode.cast("long") - row_count, "value")
    results = (
        top_n_per_group(
            value_counts.where(known("user_id")),
            ["user_id", "field"],
            [row_count.desc(), "value"],
            2,
            "place",
        )
        .groupBy("user_id", "field")
        .agg(
            F.sum(row_count).alias("rows"),
            min_by(when(is_mode, row_count), holdout_sort_key).alias("restored"),
        )
        .groupBy("field")
        .agg(
            count_if(row_count == 1).alias("sole"),
            sum_if(row_count > 1, col("restored")).alias("correct"),
        )
    )
    return totals.join(results, "field", "left").withColumn(
        "guessed", col("signed_in") - col("sole")
    )


def count_feature_differences(
    repaired_features: DataFrame, reported_features: DataFrame
) -> DataFrame:
    """Count the accounts whose value differs, per behavioural feature. Both tables must cover the same accounts."""
    feature_names = [name for name in FEATURE_NAMES if name != "user_vintage_days"]
    diff_counts = [
        count_if(~col(name).eqNullSafe(col("other")[name])).alias(name)
        for name in feature_names
    ]
    return (
        repaired_features.join(
            reported_features.select("user_id", struct(feature_names).alias("other")),
            "user_id",
        )
        .agg(count("*").alias("users"), *diff_counts)
        .unpivot("users", feature_names, "feature", "changed_users")
        .select(
            "feature",
            "users",
            "changed_users",
            try_divide("changed_users", "users").alias("changed_share"),
        )
    )
