"""Clickstream analysis of each client's hits, ordered by reported event time. Imputed values are not used."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from visitloom.functions.activities import activity_counts, is_click, is_pageload
from visitloom.functions.columns import single_bit_mask, known, sum_if, sum_columns
from visitloom.functions.times import micros_between
from visitloom.operators.joins import (
    build_hot_key_predicate,
    lookup_join,
    salted_lookup_join,
)
from visitloom.operators.ordered import (
    last_known,
    with_running_aggregates,
    sum_before,
    with_previous,
)
from visitloom.operators.sessions import (
    SESSION_GAP,
    assign_session_numbers,
    session_bounds,
    span_number,
    aggregate_spans,
)
from visitloom.sources.scratch import materialize

CLIENT_KEY = ["web_client_id"]
TIME_ORDER = ["visit_ts", "log_id"]


def client_hits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null client ID and timestamp."""
    return visits.where(known("web_client_id", "visit_ts"))


def describe_sessions(visits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per client session with its bounds, counts, entry and exit products, and first signed-in user."""
    hits = client_hits(visits)
    session_key = ["web_client_id", "session_no"]
    first_last_aggs = [
        F.min(_with_time_order("product_id")).alias("entry"),
        F.max(_with_time_order("product_id")).alias("exit"),
        F.min(_with_time_order("user_id")).alias("sign_in"),
    ]
    spans = aggregate_spans(
        hits, "web_client_id", *activity_counts("hits"), *first_last_aggs, gap=gap
    )
    spans = materialize(
        assign_session_numbers(spans, "web_client_id", gap), "session-spans"
    )
    span_products = (
        hits.where(known("product_id"))
        .select("web_client_id", span_number(gap), "product_id")
        .distinct()
    )
    product_counts = (
        lookup_join(
            span_products,
            spans.select(*session_key, "span"),
            ["web_client_id", "span"],
            "inner",
        )
        .groupBy(session_key)
        .agg(count_distinct("product_id").alias("products"))
    )
    sessions = spans.groupBy(session_key).agg(
        *session_bounds(),
        *sum_columns("hits", "pageloads", "clicks"),
        F.min("entry")["product_id"].alias("entry_product"),
        F.max("exit")["product_id"].alias("exit_product"),
        F.min("sign_in")["user_id"].alias("user_id"),
    )
    count_cols = ["hits", "pageloads", "clicks", "products"]
    return (
        sessions.join(product_counts, session_key, "left")
        .fillna(0, ["products"])
        .select(
            *session_key,
            "start_ts",
            "end_ts",
            *count_cols,
            "entry_product",
            "exit_product",
            "user_id",
        )
    )


def attribute_clicks(visits: DataFrame, lookback: timedelta = SESSION_GAP) -> DataFrame:
    """Attribute each click to the latest pageload for the same client and product within ``lookback``, if any."""
    keys = ["web_client_id", "product_id"]
    hits = visits.where(
        known("visit_ts") & (is_click() | (is_pageload() & known(*keys)))
    )
    # Sort pageloads first on ties so a click can be attributed to a pageload with the same timestamp.
    order = ["visit_ts", is_click(), "log_id"]
    enriched = with_running_aggregates(
        hits, keys, order, load=last_known(when(is_pageload(), struct(TIME_ORDER)))
    )
    pageload = when(
        col("load.visit_ts") >= col("visit_ts") - lit(lookback), col("load")
    )
    return enriched.where(is_click()).select(
        "log_id",
        *keys,
        col("visit_ts").alias("click_ts"),
        pageload["log_id"].alias("pageload_log_id"),
        micros_between(pageload["visit_ts"], col("visit_ts")).alias("delay_us"),
    )


def stitch_anonymous_visits(visits: DataFrame) -> DataFrame:
    """Attribute each anonymous hit to the previous signed-in user on its client, falling back to the next one.

    ``client_users`` counts the client's distinct users so that matches on shared devices can be discounted.
    """
    hits = client_hits(visits).select(*CLIENT_KEY, *TIME_ORDER, "user_id")
    sign_ins = (
        hits.where(known("user_id"))
        .groupBy("web_client_id", "user_id")
        .agg(F.min(struct(TIME_ORDER)).alias("first_seen"))
        .groupBy(CLIENT_KEY)
        .agg(
            min_by("user_id", "first_seen").alias("first_user"),
            count("*").alias("client_users"),
        )
    )
    anonymous = with_running_aggregates(
        hits, CLIENT_KEY, TIME_ORDER, earlier=last_known(col("user_id"))
    ).where(~known("user_id"))
    return salted_lookup_join(
        anonymous,
        sign_ins,
        CLIENT_KEY,
        is_hot=build_hot_key_predicate(hits, CLIENT_KEY),
    ).select(
        "log_id",
        "web_client_id",
        "visit_ts",
        coalesce("earlier", "first_user").alias("stitched_user_id"),
        when(known("earlier"), "earlier")
        .when(known("first_user"), "later")
        .otherwise("none")
        .alias("direction"),
        coalesce("client_users", lit(0)).alias("client_users"),
    )


def product_moves(visits: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per client transition between different product pages loaded at most ``max_gap`` apart."""
    pageloads = client_hits(visits).where(is_pageload() & known("product_id"))
    product_changed = col("before.product_id") != col("product_id")
    within_gap = col("before.visit_ts") >= col("visit_ts") - lit(max_gap)
    return (
        with_previous(
            pageloads, CLIENT_KEY, TIME_ORDER, ["product_id", "visit_ts"], "before"
        )
        .where(product_changed & within_gap)
        .select(
            *CLIENT_KEY,
            col("before.product_id").alias("from_product"),
            col("product_id").alias("to_product"),
        )
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Compute the transition count, distinct client count and transition probability for each product pair."""
    return (
        transitions.groupBy("from_product", "to_product")
        .agg(
            count("*").alias("moves"),
            count_distinct("web_client_id").alias("web_clients"),
        )
        .withColumn(
            "probability",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_product")),
        )
    )


def profile_clients(
    visits: DataFrame, hits_per_minute: int = 30, hours_per_day: int = 20
) -> DataFrame:
    """Profile each client and flag it as automated if its activity reaches ``hits_per_minute`` or ``hours_per_day``.

    The peak hit rate uses a one-minute sliding window. Each hit emits +1 at its timestamp and -1 a minute later, so a
    running sum gives the window count in a single pass, regardless of hit density.
    """
    visit_ts = col("visit_ts")
    increment = struct(visit_ts.alias("at"), lit(1).alias("step"))
    decrement = struct(
        (visit_ts + lit(timedelta(minutes=1))).alias("at"), lit(-1).alias("step")
    )
    events = client_hits(visits).select(
        *CLIENT_KEY, "user_id", "log_id", inline(array(increment, decrement))
    )
    hits = (
        with_running_aggregates(
            events, CLIENT_KEY, ["at", "step", "log_id"], recent=sum_before(col("step"))
        )
        .where(col("step") == 1)
        .withColumn("day", col("at").cast("date"))
    )
    client = col("web_client_id")
    per_day_or_user = hits.groupingSets(
        [[client, "day"], [client, "user_id"]], client, "day", "user_id"
    ).agg(
        count("*").alias("hits"),
        (F.max("recent") + 1).alias("minute_hits"),
        bit_count(bit_or(single_bit_mask(hour("at")))).alias("hours"),
    )
    profile = per_day_or_user.groupBy(CLIENT_KEY).agg(
        sum_if(known("day"), col("hits")).alias("hits"),
        count("user_id").alias("users"),
        count("day").alias("active_days"),
        F.max("minute_hits").alias("peak_minute_hits"),
        F.max(when(known("day"), col("hours"))).alias("peak_day_hours"),
    )
    is_automated = (col("peak_minute_hits") >= hits_per_minute) | (
        col("peak_day_hours") >= hours_per_day
    )
    return profile.withColumn("automated", is_automated)


def _with_time_order(col_name: str) -> Column:
    """Wrap non-null values in a struct that sorts by time, so ``min`` and ``max`` return the first and last."""
    return when(known(col_name), struct(*TIME_ORDER, col_name))
