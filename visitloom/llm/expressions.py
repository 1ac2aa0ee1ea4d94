"""Helpers for operators implemented entirely as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    lit,
    replace,
    split,
    transform,
)

from visitloom.llm.tables import unique_column_name

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def split_into_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. This is several times faster than a regular expression."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def has_word(text: Column) -> Column:
    first_is_printable = F.ascii(text) > 0x20
    return first_is_printable | text.rlike(WORD_CHARACTER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns of the same name.

    The struct passes through a generator so that Spark cannot inline and recompute it in later filters and projections.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
