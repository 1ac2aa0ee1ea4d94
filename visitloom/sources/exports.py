"""Versioned, full-refresh outputs: CSV exports, reports and models.

Each run writes a new numbered directory, and the latest complete one is the current output. Consumers never see a
partial write, and a failed run leaves the previous output in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitloom.sources import files

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _list_run_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    matches = (
        re.fullmatch(r"run-([0-9]+)", name)
        for name in files.list_names(spark, output_dir)
    )
    return sorted(int(match[1]) for match in matches if match)


def _get_run_path(output_dir: str, run_number: int) -> str:
    return f"{output_dir}/run-{run_number:06d}"


def get_next_run_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path for the next run in ``output_dir``, without creating it."""
    return _get_run_path(
        output_dir, max(_list_run_numbers(spark, output_dir), default=0) + 1
    )


def get_latest_complete_run_path(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest run in ``output_dir`` with a ``_SUCCESS`` marker, if any."""
    paths = (
        _get_run_path(output_dir, run_number)
        for run_number in reversed(_list_run_numbers(spark, output_dir))
    )
    return next(
        (path for path in paths if files.exists(spark, f"{path}/_SUCCESS")), None
    )


def export_csv(df: DataFrame, output_dir: str) -> str:
    """Write ``df`` as CSV to a new run and return its path. Part files read in name order preserve any sort order."""
    path = get_next_run_path(df.sparkSession, output_dir)
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def export_parquet(
    df: DataFrame, output_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new run and read it back."""
    path = get_next_run_path(df.sparkSession, output_dir)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``, failing if its header doesn't match ``schema``."""
    # With a null marker that never occurs, an empty field is null while a quoted empty field is an empty string.
    options = CSV_OPTIONS | {
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**options).csv(path)
