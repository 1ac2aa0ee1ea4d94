"""Compute the eight marketing features for each account.

Visits are read once and aggregated to one row per user and product, per user and activity, and per user and
operating system. Partial aggregation runs before the shuffle, so hot users cause no skew. The aggregates are then
rolled up to one row per user, from which the features are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.activities import CLICK, PAGELOAD, is_pageload
from visitloom.functions.columns import (
    single_bit_mask,
    known,
    ranking_key,
    sum_if,
    sum_columns,
)
from visitloom.functions.times import interval_since_epoch
from visitloom.operators.normalize import (
    LABEL_COLUMNS,
    normalize_accounts,
    normalize_visits,
)
from visitloom.operators.repair import (
    SOURCE_COLUMNS,
    fill_from_previous,
    filter_to_period,
    staged_period,
)
from visitloom.schemas import COUNT_FEATURES, FEATURE_NAMES, VISIT_COLUMNS
from visitloom.sources.scratch import materialize

VISIT_AGGREGATE_KEYS = ["user_id", "label", "value"]

# The label columns whose aggregates each feature needs. Days visited can be derived from any of them.
_LABELS_BY_FEATURE = {
    "days_visited_7d": [],
    "products_viewed_15d": ["product_id"],
    "user_vintage_days": [],
    "most_viewed_product_15d": ["product_id", "activity"],
    "most_active_os": ["os"],
    "recently_viewed_product": ["product_id", "activity"],
    "pageloads_7d": ["activity"],
    "clicks_7d": ["activity"],
}


def build_user_features(
    users: DataFrame, logs: DataFrame, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Build one feature row per user from the raw users and visit log, sorted by user id."""
    return build_features_from_reported(
        normalize_accounts(users), normalize_visits(logs), config
    ).orderBy("user_id")


def build_features_from_reported(
    accounts: DataFrame,
    visits: DataFrame,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Repair normalized visits and return the requested features for each account, in no particular order.

    ``visits`` is read exactly once, and only ``feature_names`` are computed. The result is materialized, so sorting or
    reusing it triggers no recomputation.
    """
    with staged_period(
        visits.select(VISIT_COLUMNS),
        config.period,
        match_null_keys=config.match_null_keys,
    ) as period_visits:
        return materialize(
            build_features_from_timed(accounts, period_visits, config, feature_names),
            "features",
        )


def build_features_from_timed(
    accounts: DataFrame,
    timed_visits: DataFrame,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Build features from the output of ``fill_times``, which is period-independent and reusable across runs."""
    labels = [
        label
        for label in LABEL_COLUMNS
        if any(label in _LABELS_BY_FEATURE[name] for name in feature_names)
    ] or ["activity"]
    return build_features_from_aggregates(
        accounts, aggregate_repaired_visits(timed_visits, config, labels), config
    ).select("user_id", *feature_names)


def build_account_features(
    accounts: DataFrame, visits: DataFrame, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Build one feature row per account from typed visits as given, without applying any repair."""
    return build_features_from_aggregates(
        accounts, aggregate_visits(visits, config), config
    )


def user_vintage(config: RunConfig) -> Column:
    """Return account age in days: negative for a signup after ``config.vintage_day``, null if the date is unknown."""
    return datediff(lit(config.vintage_day), "signup_day")


def aggregate_visits(
    visits: DataFrame, config: RunConfig, labels: list[str] = LABEL_COLUMNS
) -> DataFrame:
    """Aggregate the period's visits by user, ``label`` (a column name) and its ``value``, including null values."""
    visit_ts = col("visit_ts")
    day_bit = single_bit_mask(
        datediff(visit_ts.cast("date"), lit(config.short_window.start))
    )
    derived_cols = {
        "in_long": config.long_window.contains(visit_ts),
        "short_day": when(config.short_window.contains(visit_ts), day_bit),
        "pageload_ts": when(is_pageload(), visit_ts),
        "unknown_ts": when(~known("activity"), visit_ts),
    }
    period_visits = filter_to_period(
        visits.where(known("user_id")), config.period
    ).withColumns(derived_cols)
    return (
        period_visits.unpivot(["user_id", *derived_cols], labels, "label", "value")
        .groupBy(VISIT_AGGREGATE_KEYS)
        .agg(*_visit_measures())
    )


def merge_visit_aggregates(aggregates_df: DataFrame) -> DataFrame:
    """Merge aggregates with the same user, label and value, keeping only the measures that features need."""
    return aggregates_df.groupBy(VISIT_AGGREGATE_KEYS).agg(
        *sum_columns("visits", "long_visits", "short_visits", "long_pageloads"),
        bit_or("short_days").alias("short_days"),
        F.max("last_pageload_ts").alias("last_pageload_ts"),
    )


def _visit_measures() -> list[Column]:
    """Return the aggregate expressions. Null activities are counted separately, as they may be imputed as pageloads."""
    in_long_window = col("in_long")
    return [
        count("*").alias("visits"),
        count_if(in_long_window).alias("long_visits"),
        count("short_day").alias("short_visits"),
        count_if(in_long_window & known("pageload_ts")).alias("long_pageloads"),
        count_if(in_long_window & known("unknown_ts")).alias("long_unknowns"),
        bit_or("short_day").alias("short_days"),
        F.max("pageload_ts").alias("last_pageload_ts"),
        F.max("unknown_ts").alias("last_unknown_ts"),
    ]


def aggregate_repaired_visits(
    timed_visits: DataFrame, config: RunConfig, labels: list[str] = LABEL_COLUMNS
) -> DataFrame:
    """Compute the aggregates of fully repaired visits from the output of ``fill_times``.

    The last repair stage imputes all of a user's remaining nulls with that user's mode. It is applied directly to the
    aggregates, which already hold the counts it needs, to avoid materializing or rereading the visits.
    """
    visits = fill_from_previous(
        filter_to_period(timed_visits, config.period),
        match_null_keys=config.match_null_keys,
    )

    def compute_user_mode(label: str) -> Column:
        most_frequent = F.min(
            ranking_key(
                col("value"), col("visits"), where=_is_label(label) & known("value")
            )
        )
        return most_frequent.over(Window.partitionBy("user_id"))["value"].alias(
            f"modal_{label}"
        )

    imputed_value = coalesce(
        "value",
        *(when(_is_label(label), col(f"modal_{label}")) for label in SOURCE_COLUMNS),
    )
    mode_is_pageload = col("modal_activity") == PAGELOAD
    pageloads = col("long_pageloads") + when(
        mode_is_pageload, col("long_unknowns")
    ).otherwise(0)
    last_pageload_ts = greatest(
        "last_pageload_ts", when(mode_is_pageload, col("last_unknown_ts"))
    )
    imputed_cols = {
        "value": imputed_value,
        "long_pageloads": pageloads,
        "last_pageload_ts": last_pageload_ts,
    }
    return merge_visit_aggregates(
        aggregate_visits(visits, config, labels)
        .select("*", *map(compute_user_mode, SOURCE_COLUMNS))
        .withColumns(imputed_cols)
    )


def _roll_up_by_user(aggregates_df: DataFrame) -> DataFrame:
    """Roll up aggregates to one row per user: counts, a visit-day bitmask, and each ranking's top value and sort keys.

    A product counts as viewed for any activity, but only pageloads count toward most viewed and most recently viewed.
    A null operating system is ranked like any other value.
    """
    value = col("value")
    pageloads = col("long_pageloads")
    recency = interval_since_epoch(col("last_pageload_ts"))
    is_known_product = _is_label("product_id") & known("value")
    return aggregates_df.groupBy("user_id").agg(
        bit_or("short_days").alias("short_days"),
        count_if(is_known_product & (col("long_visits") > 0)).alias(
            "products_viewed_15d"
        ),
        sum_if(_is_label("activity") & (value == PAGELOAD), col("short_visits")).alias(
            "pageloads_7d"
        ),
        sum_if(_is_label("activity") & (value == CLICK), col("short_visits")).alias(
            "clicks_7d"
        ),
        F.min(
            ranking_key(
                value, pageloads, recency, where=is_known_product & (pageloads > 0)
            )
        ).alias("most_viewed"),
        F.min(
            ranking_key(
                value, recency, where=is_known_product & known("last_pageload_ts")
            )
        ).alias("last_viewed"),
        F.min(ranking_key(value, col("visits"), where=_is_label("os"))).alias(
            "main_os"
        ),
    )


def build_features_from_aggregates(
    accounts: DataFrame, aggregates_df: DataFrame, config: RunConfig, *extra_cols: str
) -> DataFrame:
    """Return each account's features and ``extra_cols``, using defaults for accounts with no aggregates."""
    default_product = lit(config.default_product)
    feature_cols = {
        "days_visited_7d": bit_count("short_days").cast("long"),
        "user_vintage_days": user_vintage(config),
        "most_viewed_product_15d": coalesce("most_viewed.value", default_product),
        "most_active_os": col("main_os.value"),
        "recently_viewed_product": coalesce("last_viewed.value", default_product),
    }
    features_df = accounts.join(
        _roll_up_by_user(aggregates_df), "user_id", "left"
    ).withColumns(feature_cols)
    return features_df.fillna(0, COUNT_FEATURES).select(
        "user_id", *FEATURE_NAMES, *extra_cols
    )


def _is_label(label: str) -> Column:
    return col("label") == label
