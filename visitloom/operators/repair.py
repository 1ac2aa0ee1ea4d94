"""Impute missing timestamps, activities and products in the visit log.

The stages run in a fixed order, because each depends on the output of the previous one:

1. ``fill_times`` imputes timestamps from the whole log, including visits outside the period.
2. The log is filtered to the period.
3. ``fill_from_previous`` fills nulls from the client's previous visit.
4. ``fill_from_user_mode`` fills the remaining nulls with the user's most frequent value.

Each stage records where a value came from in ``time_source``, ``activity_source`` or ``product_source``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, lit, struct, when

from visitloom.config import Period
from visitloom.functions.columns import best, known, sum_if, quoted_col
from visitloom.operators.joins import lookup_join_by_salt_mask, collect_salt_mask
from visitloom.operators.ordered import (
    last_known,
    with_running_aggregates,
    with_previous,
)
from visitloom.operators.slices import Order
from visitloom.schemas import VISIT_COLUMNS
from visitloom.sources.scratch import materialize, staged

# Maps each imputed label column to the column that records the source of its value.
SOURCE_COLUMNS = {"activity": "activity_source", "product_id": "product_source"}

# Missing timestamps are first filled with the earliest timestamp among visits that share these keys.
CLIENT_PRODUCT_KEYS = ["web_client_id", "product_id"]

# A tie-break order for visits with equal timestamps must end with the name of a column that distinguishes rows.
ORDER_BY_LOG_ID: Order = ("log_id",)


def order_by_content() -> list[Column]:
    """Return tie-break expressions for visits without an ID, independent of delivery order."""
    names = ["activity", "product_id", "os", "user_id"]
    return [expr for name in names for expr in (col(name).isNull(), col(name))]


def repair_visits(
    visits: DataFrame,
    period: Period,
    *,
    match_null_keys: bool = True,
    tie_break: Order = ORDER_BY_LOG_ID,
) -> DataFrame:
    """Run all repair stages on normalised visits and return those within ``period``.

    ``visits`` is read exactly once, into a scratch table. Only visits with a missing timestamp or label are
    materialized again, and only their payload columns are shuffled.
    """
    stored_visits = materialize(_prune_for_storage(visits, period), "visits")
    complete, filled = repair_stored_visits(
        stored_visits, period, match_null_keys=match_null_keys, tie_break=tie_break
    )
    return complete.unionByName(filled)


def repair_stored_visits(
    stored_visits: DataFrame,
    period: Period,
    *,
    match_null_keys: bool = True,
    tie_break: Order = ORDER_BY_LOG_ID,
) -> tuple[DataFrame, DataFrame]:
    """Repair a table that is cheap to rescan. Return the visits that reported both labels, and the rest separately."""
    in_period = filter_to_period(
        fill_times(
            stored_visits, match_null_keys=match_null_keys, row_id=tie_break[-1]
        ),
        period,
    )

    is_complete = known(*SOURCE_COLUMNS)
    # Complete visits are shuffled only to supply fill values, so null out all but their key, label and sort columns.
    sort_cols = (
        tie_break
        if all(isinstance(expr, str) for expr in tie_break)
        else (*VISIT_COLUMNS, tie_break[-1])
    )
    payload_cols = [
        name
        for name in in_period.columns
        if name not in ("web_client_id", "visit_ts", *SOURCE_COLUMNS, *sort_cols)
    ]
    pruned = in_period.withColumns(
        {name: when(~is_complete, quoted_col(name)) for name in payload_cols}
    )
    lag_filled = fill_from_previous(
        pruned, match_null_keys=match_null_keys, tie_break=tie_break
    )
    had_missing_label = (col("activity_source") != "own") | (
        col("product_source") != "own"
    )
    complete = in_period.where(is_complete).withColumns(
        dict.fromkeys(SOURCE_COLUMNS.values(), lit("own"))
    )
    filled = fill_from_user_mode(
        materialize(lag_filled.where(had_missing_label), "previous-filled"),
        complete,
        tie_break[-1],
    )
    return complete, filled


@contextmanager
def staged_period(
    visits: DataFrame, period: Period, *, match_null_keys: bool = True
) -> Iterator[DataFrame]:
    """Impute timestamps and filter to ``period``, using a scratch copy of ``visits`` that is deleted on exit."""
    with staged(_prune_for_storage(visits, period), "visits") as stored_visits:
        yield filter_to_period(
            fill_times(stored_visits, match_null_keys=match_null_keys), period
        )


def filter_to_period(visits: DataFrame, period: Period) -> DataFrame:
    return visits.where(period.contains(col("visit_ts")))


def fill_times(
    visits: DataFrame, *, match_null_keys: bool = True, row_id: str = "log_id"
) -> DataFrame:
    """Fill null timestamps with the earliest one for the client and product, falling back to the user's earliest.

    Visits that have a timestamp are only aggregated for the minimum and are never joined. The rest are salted by
    ``row_id``. A few columns of ``visits`` are scanned several times, so it should be materialized.
    """

    def fill_from_earliest(
        targets: DataFrame, reference: DataFrame, keys: list[str], source: str
    ) -> DataFrame:
        lookup = (
            (reference if match_null_keys else reference.where(known(*keys)))
            .groupBy(keys)
            .agg(
                F.min("visit_ts").alias("_earliest"),
                collect_salt_mask(row_id, ~known("visit_ts")),
            )
            .where(known("_earliest"))
        )
        fill_exprs = _fill_expressions(
            "visit_ts", "time_source", col("_earliest"), source
        )
        return (
            lookup_join_by_salt_mask(targets, lookup, keys, row_id)
            .withColumns(fill_exprs)
            .drop("_earliest")
        )

    with_ts = visits.where(known("visit_ts")).withColumn("time_source", lit("own"))
    missing_ts = visits.where(~known("visit_ts")).withColumn("time_source", lit("none"))
    by_pair = materialize(
        fill_from_earliest(missing_ts, visits, CLIENT_PRODUCT_KEYS, "client_product"),
        "borrowed-times",
    )
    # A timestamp imputed on a shared client may come from another user, so the per-user minimum must include it.
    by_user = fill_from_earliest(
        by_pair.where(~known("visit_ts")),
        with_ts.unionByName(by_pair),
        ["user_id"],
        "user",
    )
    return with_ts.unionByName(by_pair.where(known("visit_ts"))).unionByName(
        materialize(by_user, "user-times")
    )


def fill_from_previous(
    visits: DataFrame,
    *,
    match_null_keys: bool = True,
    tie_break: Order = ORDER_BY_LOG_ID,
) -> DataFrame:
    """Fill a missing activity or product with the reported value of the client's directly preceding visit.

    Imputed values are not propagated, so only the first of several consecutive nulls is filled.
    """
    lagged = with_previous(
        visits,
        ["web_client_id"],
        ["visit_ts", *tie_break],
        list(SOURCE_COLUMNS),
        "_previous",
    )
    previous = (
        col("_previous")
        if match_null_keys
        else when(known("web_client_id"), col("_previous"))
    )
    with_sources = lagged.withColumns(
        {
            source: when(known(label), "own").otherwise("none")
            for label, source in SOURCE_COLUMNS.items()
        }
    )
    return _fill_labels(with_sources, previous, "previous").drop("_previous")


def fill_from_user_mode(
    visits: DataFrame, other_visits: DataFrame | None = None, row_id: str = "log_id"
) -> DataFrame:
    """Fill the nulls left by ``fill_from_previous`` with the user's mode. Anonymous visits are unchanged.

    ``other_visits`` count towards the mode but aren't returned. ``visits`` is scanned several times, so it should be
    materialized. Rows to fill are salted by ``row_id`` to spread each user across tasks.
    """
    is_fillable = known("user_id") & ~known(*SOURCE_COLUMNS)
    mode = struct(
        col("modal_activity").alias("activity"),
        col("modal_product").alias("product_id"),
    )
    modes = _compute_modes_and_salts(
        visits if other_visits is None else visits.unionByName(other_visits), row_id
    )
    modes = modes.select("user_id", mode.alias("_mode"), "_salts")
    with_modes = lookup_join_by_salt_mask(
        visits.where(is_fillable), modes, ["user_id"], row_id
    )
    return visits.where(~is_fillable).unionByName(
        _fill_labels(with_modes, col("_mode"), "user_mode").drop("_mode")
    )


def compute_user_modes(visits: DataFrame) -> DataFrame:
    """Return each user's most frequent activity and product, with their frequencies and null counts."""
    return _compute_modes_and_salts(visits, "user_id").drop("_salts")


def _compute_modes_and_salts(visits: DataFrame, row_id: str) -> DataFrame:
    counts = (
        visits.where(known("user_id"))
        .unpivot(
            ["user_id", col(row_id).alias("row_id")],
            list(SOURCE_COLUMNS),
            "label",
            "value",
        )
        .groupBy("user_id", "label", "value")
        .agg(count("*").alias("rows"), collect_salt_mask("row_id", ~known("value")))
    )
    row_count = col("rows")
    has_value = known("value")
    aggregates = [sum_if(col("label") == "activity", row_count).alias("visits")]
    for label, name in {"activity": "activity", "product_id": "product"}.items():
        is_label = col("label") == label
        aggregates += [
            best(col("value"), row_count, where=is_label & has_value).alias(
                f"modal_{name}"
            ),
            F.max(when(is_label & has_value, row_count).otherwise(0)).alias(
                f"modal_{name}_rows"
            ),
            sum_if(is_label & ~has_value, row_count).alias(f"missing_{name}_rows"),
        ]
    return counts.groupBy("user_id").agg(*aggregates, bit_or("_salts").alias("_salts"))


def fill_from_last_known(visits: DataFrame) -> DataFrame:
    """Forward-fill each client's last reported activity and product across consecutive nulls.

    ``activity_from`` and ``product_from`` hold the ID of the log row that supplied each value. Visits with a null
    client ID use only their own values.
    """
    lineage_cols = {"activity": "activity_from", "product_id": "product_from"}
    reported = {
        label: when(known(label), struct(label, "log_id")) for label in lineage_cols
    }
    aggs = {f"_earlier_{label}": last_known(value) for label, value in reported.items()}
    fill_exprs = {}
    for label, lineage_col in lineage_cols.items():
        resolved = coalesce(
            reported[label], when(known("web_client_id"), col(f"_earlier_{label}"))
        )
        fill_exprs |= {label: resolved[label], lineage_col: resolved["log_id"]}
    return (
        with_running_aggregates(
            visits, ["web_client_id"], ["visit_ts", "log_id"], **aggs
        )
        .withColumns(fill_exprs)
        .drop(*aggs)
    )


def revert_fills(visits: DataFrame, *sources: str) -> DataFrame:
    """Reset to null the activities and products imputed from ``sources`` (``previous`` or ``user_mode``)."""
    revert_exprs = {}
    for label, source_column in SOURCE_COLUMNS.items():
        should_keep = ~col(source_column).isin(*sources)
        revert_exprs[label] = when(should_keep, col(label))
        revert_exprs[source_column] = when(should_keep, col(source_column)).otherwise(
            "none"
        )
    return visits.withColumns(revert_exprs)


def _prune_for_storage(visits: DataFrame, period: Period) -> DataFrame:
    """Null out the columns that timestamp imputation doesn't need for visits outside the period.

    Everything else is kept, because storing it is cheaper than parsing it again.
    """
    may_be_in_period = ~known("visit_ts") | period.contains(col("visit_ts"))
    payload_cols = [
        name
        for name in visits.columns
        if name not in (*CLIENT_PRODUCT_KEYS, "user_id", "visit_ts")
    ]
    return visits.withColumns(
        {name: when(may_be_in_period, quoted_col(name)) for name in payload_cols}
    )


def _fill_expressions(
    name: str, source_column: str, fill_value: Column, source: str
) -> dict[str, Column]:
    is_filled = col(name).isNull() & fill_value.isNotNull()
    return {
        name: coalesce(name, fill_value),
        source_column: when(is_filled, source).otherwise(col(source_column)),
    }


def _fill_labels(visits: DataFrame, fill_values: Column, source: str) -> DataFrame:
    fill_exprs = {}
    for label, source_column in SOURCE_COLUMNS.items():
        fill_exprs |= _fill_expressions(
            label, source_column, fill_values[label], source
        )
    return visits.withColumns(fill_exprs)
