"""Derive current accounts and segment history from the change feed of account upserts and closures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from visitloom.functions.columns import known
from visitloom.functions.times import parse_signup_day
from visitloom.operators.ordered import (
    with_running_aggregates,
    sum_before,
    with_previous,
)
from visitloom.sources.scratch import materialize


def is_valid_update() -> Column:
    """Check that an update has a user id, a timestamp and a supported ``update_kind``."""
    return known("user_id", "updated_at", "update_kind") & col("update_kind").isin(
        "upsert", "close"
    )


def states_from_accounts(accounts: DataFrame) -> DataFrame:
    """Convert accounts to initial open states, which any update supersedes."""
    null_update_cols = {
        "updated_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("long"),
    }
    return accounts.select("user_id", "signup_day", "segment").withColumns(
        {**null_update_cols, "closed": lit(False)}
    )


def states_from_updates(updates: DataFrame) -> DataFrame:
    """Convert each valid update to the resulting account state."""
    return updates.where(is_valid_update()).select(
        "user_id",
        parse_signup_day(col("signup_date")).alias("signup_day"),
        "segment",
        "updated_at",
        "update_id",
        (col("update_kind") == "close").alias("closed"),
    )


def get_latest_states(
    states: DataFrame, keys: tuple[str, ...] = ("user_id",)
) -> DataFrame:
    """Return the latest state per ``keys`` (per user by default), by ``updated_at`` and then ``update_id``."""
    latest_state = max_by(struct(*states.columns), struct("updated_at", "update_id"))
    return states.groupBy(*keys).agg(latest_state.alias("state")).select("state.*")


def filter_open_accounts(states: DataFrame) -> DataFrame:
    return states.where(~col("closed")).select(
        "user_id", "signup_day", "segment", "updated_at"
    )


def get_current_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` and return the open accounts. Out-of-order and duplicate updates don't affect the result."""
    return filter_open_accounts(
        get_latest_states(
            states_from_accounts(accounts).unionByName(states_from_updates(updates))
        )
    )


def closed_users(updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest valid update is a closure."""
    return (
        get_latest_states(states_from_updates(updates))
        .where("closed")
        .select("user_id")
    )


def build_segment_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per continuous period an account was open in a segment, numbered by time.

    ``valid_from`` is inclusive and null for periods from the initial snapshot; ``valid_to`` is exclusive
    and null for the current period.
    """
    keys, order_by = ["user_id"], ["updated_at"]
    states = states_from_accounts(accounts).unionByName(
        get_latest_states(states_from_updates(updates), ("user_id", "updated_at"))
    )
    # The struct distinguishes an open account with a null segment from a closed account (null struct).
    open_state = when(~col("closed"), struct("segment")).alias("standing")
    timeline_df = materialize(
        states.select("user_id", "updated_at", open_state), "account-steps"
    )
    lagged_df = with_previous(timeline_df, keys, order_by, ["standing"], "before")
    transitions_df = materialize(
        lagged_df.where(~col("standing").eqNullSafe(col("before.standing"))),
        "account-turns",
    )

    # Each transition ends the previous period if the account was open, and may start a new one.
    numbered_df = with_running_aggregates(
        transitions_df, keys, order_by, opened=sum_before(known("standing").cast("int"))
    )
    prior_period_count = col("opened").cast("int")
    starts_df = numbered_df.where(known("standing")).select(
        "user_id",
        (prior_period_count + 1).alias("period_no"),
        "standing.segment",
        col("updated_at").alias("valid_from"),
    )
    ends_df = numbered_df.where(known("before.standing")).select(
        "user_id",
        prior_period_count.alias("period_no"),
        col("updated_at").alias("valid_to"),
    )
    return starts_df.join(ends_df, ["user_id", "period_no"], "left")
