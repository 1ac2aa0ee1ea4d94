"""Jobs that parse delivered CSV files by header name, from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.functions.times import parse_signup_day
from visitloom.sources.csv_delivery import USER_FEED, VISIT_FEED, read_csv_lines
from visitloom.sources.scratch import resolve_work_folder
from visitloom.sources.tables import read_table


def read_visit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw visits from every accepted file, regardless of column order, and report rejected files."""
    read_result = read_csv_lines(
        read_table(spark, data_dir, "visit_csv_lines"), VISIT_FEED
    )
    return read_result.accepted_rows(resolve_work_folder(spark, output_dir))


def read_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw users from every accepted file, add the parsed ``signup_day``, and report rejected files."""
    read_result = read_csv_lines(
        read_table(spark, data_dir, "user_csv_lines"), USER_FEED
    )
    users = read_result.accepted_rows(resolve_work_folder(spark, output_dir))
    return users.withColumn("signup_day", parse_signup_day(col("signup_date")))
