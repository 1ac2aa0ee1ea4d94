"""Profile the raw inputs: CSV structure, column statistics and arrival delays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    size,
    trim,
    when,
)

from visitloom.functions.columns import best, known, sum_if
from visitloom.functions.times import to_micros, micros_between
from visitloom.operators.joins import zero_fill_missing_keys
from visitloom.operators.quantiles import percentile, compute_value_positions
from visitloom.sources.csv_delivery import FeedSpec, validate_headers, split_raw_fields


def audit_csv_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Validate each file's header, and count lines with the expected, too few, too many or no fields."""
    is_header = col("line_no") == 1
    line_text = col("line_text")
    line_counts = lines.groupBy(
        "file_name",
        when(is_header, line_text).alias("header"),
        when(~is_header, size(split_raw_fields(line_text))).alias("fields"),
    ).agg(count("*").alias("lines"))
    validated = validate_headers(
        line_counts.withColumn(
            "header", F.max("header").over(Window.partitionBy("file_name"))
        ),
        feed,
    )
    field_count = col("fields")
    expected_count = size("names")
    line_count = col("lines")
    return validated.groupBy(
        lit(feed.name).alias("feed"), "file_name", "accepted", "missing_columns"
    ).agg(
        sum_if((field_count > 0) & (field_count == expected_count), line_count).alias(
            "regular_lines"
        ),
        sum_if((field_count > 0) & (field_count < expected_count), line_count).alias(
            "short_lines"
        ),
        sum_if(field_count > expected_count, line_count).alias("long_lines"),
        sum_if(field_count == 0, line_count).alias("blank_lines"),
    )


def profile_columns(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Profile string columns: null, blank and padded counts, cardinality before and after lowercasing, and mode."""
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    value = col("value")
    trimmed = trim("value")
    row_count = col("rows")
    metrics = {
        "row_count": F.sum(row_count),
        "null_rows": sum_if(value.isNull(), row_count),
        "blank_rows": sum_if(trimmed == "", row_count),
        "padded_rows": sum_if((trimmed != "") & (trimmed != value), row_count),
        "distinct_values": count(value),
        "distinct_lowered": count_distinct(lower(value)),
    }
    summary = value_counts.groupBy("column_name").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max(length(value)).alias("max_length"),
    )
    # Aggregate separately so the summary stays a hash aggregate; both branches reuse the same shuffle.
    top_values = value_counts.groupBy("column_name").agg(
        best(value, row_count, where=known("value")).alias("top_value"),
        F.max(when(known("value"), row_count)).alias("top_rows"),
    )
    profile = summary.join(top_values, "column_name")
    profile = zero_fill_missing_keys(
        profile, "column_name", lit(columns), [*metrics, "top_rows"]
    )
    return profile.select(lit(table_name).alias("table_name"), "*")


def profile_lateness_by_day(
    visits: DataFrame, late_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count null-timestamp, future-dated and late rows per arrival day, with the exact p50, p99 and maximum delay."""
    delays = visits.select(
        col("received_at").cast("date").alias("received_day"),
        micros_between(col("visit_ts"), col("received_at")).alias("delay"),
    )
    delay = col("delay")
    counts = delays.groupBy("received_day").agg(
        count("*").alias("row_count"),
        count_if(delay.isNull()).alias("untimed_rows"),
        count_if(delay < 0).alias("early_rows"),
        count_if(delay > to_micros(late_threshold)).alias("late_rows"),
    )
    quantiles = (
        compute_value_positions(delays.where(delay >= 0), ["received_day"], "delay")
        .groupBy("received_day")
        .agg(
            percentile("delay", 50).alias("p50_delay_us"),
            percentile("delay", 99).alias("p99_delay_us"),
            F.max(delay).alias("max_delay_us"),
        )
    )
    return counts.join(quantiles, "received_day", "left")
