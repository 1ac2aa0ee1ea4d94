"""Point-in-time features for each campaign contact.

Joining each contact to its user's visits scales with contacts * visits. Instead, each visit is converted to deltas
on the user's timeline: +1 at the later of its event time and arrival time, and -1 when it expires from the window.
Each contact reads the running totals as of its own timestamp, so the work scales with contacts + visits.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.functions.activities import is_click, is_pageload
from visitloom.functions.columns import known, sum_if
from visitloom.functions.times import interval_since_epoch
from visitloom.operators.joins import salted_lookup_join
from visitloom.operators.ordered import (
    with_running_aggregates,
    max_before,
    min_before,
    sum_before,
)
from visitloom.schemas import COUNT_FEATURES
from visitloom.sources.scratch import materialize


def features_at_contacts(
    contacts: DataFrame, visits: DataFrame, config: RunConfig = DEFAULT_RUN_CONFIG
) -> DataFrame:
    """Compute the count features and recently viewed product for each contact's user as of just before ``sent_at``.

    Only reported values are used, because imputed values could leak data from later rows. Only the length of
    ``config.period`` matters: it sets the lookback window for the recently viewed product.
    """
    lookback = _days_interval(config.period.days)
    deltas = materialize(
        _compute_feature_deltas(_visible_visits(contacts, visits, lookback), config),
        "feature-changes",
    )
    timeline = contacts.select(
        "contact_id", "user_id", col("sent_at").alias("at")
    ).unionByName(deltas, allowMissingColumns=True)
    # Contacts sort before deltas with the same timestamp; contacts with a null timestamp sort before all deltas.
    order = ["at", col("contact_id").isNull(), xxhash64("at", "contact_id")]
    totals = {f"{name}_total": sum_before(col(name)) for name in COUNT_FEATURES}
    states = with_running_aggregates(
        timeline, ["user_id"], order, latest=min_before(col("view")), **totals
    )
    recent_product = when(
        col("latest.visit_ts") >= col("at") - lookback, col("latest.product_id")
    )
    return states.where(known("contact_id")).select(
        "contact_id",
        "user_id",
        *(col(f"{name}_total").alias(name) for name in COUNT_FEATURES),
        coalesce(recent_product, lit(config.default_product)).alias(
            "recently_viewed_product"
        ),
    )


def _visible_visits(
    contacts: DataFrame, visits: DataFrame, lookback: Column
) -> DataFrame:
    """Return visits that may affect a contact's features, with the time each became available as ``since``."""
    contact_ranges = (
        contacts.where(known("user_id", "sent_at"))
        .groupBy("user_id")
        .agg(F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    )
    reported = visits.where(known("user_id", "visit_ts")).select(
        "log_id",
        "user_id",
        "visit_ts",
        "product_id",
        "activity",
        greatest("visit_ts", "received_at").alias("since"),
    )
    is_visible = (col("since") < col("last_sent")) & (
        col("visit_ts") >= col("first_sent") - lookback
    )
    return materialize(
        salted_lookup_join(reported, contact_ranges, ["user_id"], "inner").where(
            is_visible
        ),
        "visible-visits",
    )


def _compute_feature_deltas(visits: DataFrame, config: RunConfig) -> DataFrame:
    """Compute count deltas and the latest newly available product ``view`` per user and timestamp ``at``."""
    visit_ts = col("visit_ts")
    since = col("since")
    until = col("until")
    short_end = visit_ts + _days_interval(config.short_days)
    long_end = visit_ts + _days_interval(config.long_days)
    user_cols = ["user_id", "first_sent", "last_sent"]

    # The minimum view struct is the latest pageload, with ties broken by the lowest product ID.
    view = when(
        is_pageload() & known("product_id"),
        struct(-interval_since_epoch(visit_ts), "product_id", "visit_ts"),
    )
    feature = when(is_pageload(), "pageloads_7d").when(is_click(), "clicks_7d")
    event_intervals = visits.where(feature.isNotNull()).select(
        *user_cols,
        feature.alias("feature"),
        since,
        short_end.alias("until"),
        view.alias("view"),
    )

    # Days and products are distinct counts, so trim each interval to exclude overlap with earlier ones for that value.
    def make_entry(name: str, value: Column, end: Column) -> Column:
        return struct(
            lit(name).alias("feature"),
            value.cast("string").alias("value"),
            end.alias("until"),
        )

    entries = array(
        make_entry("days_visited_7d", visit_ts.cast("date"), short_end),
        make_entry("products_viewed_15d", col("product_id"), long_end),
    )
    intervals = visits.select(*user_cols, "log_id", since, inline(entries)).where(
        known("value") & (since < until)
    )
    distinct_intervals = (
        with_running_aggregates(
            intervals,
            ["user_id", "feature", "value"],
            [since, "log_id"],
            covered=max_before(until),
        )
        .select(*user_cols, "feature", greatest(since, "covered").alias("since"), until)
        .where(since < until)
    )

    increment = struct(since.alias("at"), lit(1).alias("step"))
    decrement = struct(greatest(since, until).alias("at"), lit(-1).alias("step"))
    step, delta_ts = col("step"), col("at")
    # Deltas before a user's first contact are aggregated into one row with a null timestamp, which sorts first.
    return (
        event_intervals.unionByName(distinct_intervals, allowMissingColumns=True)
        .select("*", inline(array(increment, decrement)))
        .where(delta_ts < col("last_sent"))
        .groupBy("user_id", when(delta_ts >= col("first_sent"), delta_ts).alias("at"))
        .agg(
            *(
                sum_if(col("feature") == name, step).alias(name)
                for name in COUNT_FEATURES
            ),
            F.min(when(step == 1, col("view"))).alias("view"),
        )
        .where(
            known("view") | (greatest(*(F.abs(name) for name in COUNT_FEATURES)) > 0)
        )
    )


def _days_interval(days: int) -> Column:
    return lit(timedelta(days=days))
