"""General-purpose column expressions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, struct, when

# Lower edges of the bins in which count features are reported.
COUNT_BINS = [0, 1, 2, 4, 8, 16]


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so names with dots, such as CSV headers, resolve literally."""
    return col("`" + name.replace("`", "``") + "`")


def known(*col_names: str) -> Column:
    """Return a predicate that is true where all the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in col_names))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def ranking_key(value: Column, *scores: Column, where: Column) -> Column:
    """Build a struct sort key that orders ``value`` by numeric ``scores`` descending; null unless ``where`` is true.

    Ties are broken by value ascending, nulls last, so the result is independent of row order.
    """
    return when(
        where,
        struct(*(-score for score in scores), value.isNull(), value.alias("value")),
    )


def best(value: Column, *scores: Column, where: Column) -> Column:
    """Return an aggregate that selects the top-ranked ``value`` according to ``ranking_key``."""
    return F.min(ranking_key(value, *scores, where=where))["value"]


def count_bin(count: Column) -> Column:
    """Return the lower edge of the ``COUNT_BINS`` bin that contains a non-negative count."""
    return coalesce(*(when(count >= edge, edge) for edge in reversed(COUNT_BINS)))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set. Use with ``bit_or`` and ``bit_count`` for cheap small distinct counts."""
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
