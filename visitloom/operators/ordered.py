"""Skew-safe lag and running aggregates that avoid sending a hot key to a single task.

Windows are partitioned by key and slice (see ``slices``); non-skewed keys have a single slice. State from earlier
slices is carried over separately, so the result equals that of one window over the whole key.

For both operations, null keys form their own group, and empty ``keys`` put all rows in one group. ``order_by`` is
ascending with nulls first, and its last entry should break ties within a key. ``df`` is evaluated more than once,
so it must be deterministic, and should be materialized first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from visitloom.operators.slices import Order, find_slices


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the previous row's ``columns``; null for a key's first row."""
    previous_row = lag(struct(*columns))
    slices = find_slices(df, keys, order_by)
    if slices is None:
        return df.withColumn(
            output_col, previous_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    # Copy each slice's last row into the next slice, where it sorts first and only supplies the lag value.
    slice_offset = explode(when(slices.ends_slice(), lit([0, 1])).otherwise(lit([0])))
    return (
        slices.number(df)
        .withColumn("_shift", slice_offset)
        .withColumn("_slice", col("_slice") + col("_shift"))
        .withColumn(
            output_col,
            previous_row.over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
        )
        .where(col("_shift") == 0)
        .drop("_slice", "_shift")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows that can be computed per slice and merged across slices.

    Attributes:
        value: the input expression, evaluated for each row.
        fold: the window function applied to the values of all preceding rows.
        summarize: the aggregate function that reduces a slice to one value, given value and sort position.
        combine: merges the result within a slice with the result carried over from earlier slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_known(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null ``value`` among all preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda value: last(value, ignorenulls=True),
        summarize=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        combine=coalesce,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over all preceding rows; 0 for a key's first row."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda value, _: F.sum(value),
        combine=lambda slice_sum, carryover_sum: coalesce(slice_sum, lit(0))
        + coalesce(carryover_sum, lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over all preceding rows."""
    return RunningAggregate(
        value, fold=F.max, summarize=lambda value, _: F.max(value), combine=greatest
    )


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over all preceding rows."""
    return RunningAggregate(
        value, fold=F.min, summarize=lambda value, _: F.min(value), combine=least
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over all preceding rows with the same key.

    Each slice of a hot key is reduced to one summary row, and a small window over the summaries computes the value
    carried over into each slice.
    """
    slices = find_slices(df, keys, order_by)
    if slices is None:
        row_window = _preceding_rows_window(keys, order_by)
        return df.withColumns(
            {
                name: agg.combine(agg.fold(agg.value).over(row_window), lit(None))
                for name, agg in aggregates.items()
            }
        )

    sliced_df = slices.number(df)
    slice_key = struct(*keys, "_slice")
    row_window, summary_window = _preceding_rows_window(
        [*keys, "_slice"], order_by
    ), _preceding_rows_window(keys, ["_slice"])
    carryover = struct(
        *(
            agg.fold(col(name)).over(summary_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carryover_df = (
        sliced_df.where(slices.is_hot)
        .groupBy("_slice", *keys)
        .agg(
            *(
                agg.summarize(agg.value, slices.position).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(slice_key.alias("_into"), carryover.alias("_carried"))
    )
    # Safe to broadcast: there are at most two summary rows per slice boundary, and the boundary count is bounded.
    return (
        sliced_df.withColumns(
            {
                name: agg.fold(agg.value).over(row_window)
                for name, agg in aggregates.items()
            }
        )
        .join(broadcast(carryover_df), slice_key == col("_into"), "left")
        .withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop("_slice", "_into", "_carried")
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row index within each key."""
    return with_running_aggregates(
        df, keys, order_by, **{output_col: sum_before(lit(1))}
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
