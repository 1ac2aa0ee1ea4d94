"""The main job: read a user list and a visit log, and write a snapshot of repaired visits and a feature CSV.

Output directory layout::

    snapshots/<start>_<end>/         repaired visits, one table per period
    features/run-<n>/                the feature CSV; the latest complete run is the current one
    rejected_files/<feed>/run-<n>/   rejected input files and their missing columns
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.operators.features import build_account_features
from visitloom.operators.normalize import normalize_accounts
from visitloom.plans.snapshot import ROW_NUMBER, LogSource, Snapshot
from visitloom.schemas import FEATURE_HEADERS, FEATURES
from visitloom.sources.csv_delivery import (
    USER_FEED,
    VISIT_FEED,
    read_csv_files,
    read_csv_lines,
)
from visitloom.sources.exports import (
    get_latest_complete_run_path,
    export_csv,
    read_exported_csv,
)
from visitloom.sources.fingerprints import fingerprint_files, fingerprint_rows


def run_on_csv(
    spark: SparkSession,
    users_path: str,
    visits_path: str,
    output_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
) -> DataFrame:
    """Run the job on two CSV inputs, each a file, directory or glob, and return the written features.

    Raises ``MissingColumnsError`` if any file lacks a required column. The snapshot is reused as long as the
    names, sizes and modification times of the visit files are unchanged.
    """
    users = read_csv_files(spark, users_path, USER_FEED).all_rows()
    source = LogSource(
        f"files {fingerprint_files(spark, visits_path)}",
        lambda: _with_row_ids(
            read_csv_files(spark, visits_path, VISIT_FEED).all_rows()
        ),
    )
    return run_on_tables(users, source, output_dir, config)


def run_on_csv_lines(
    user_lines: DataFrame,
    visit_lines: DataFrame,
    output_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
) -> DataFrame:
    """Run the job on DataFrames of raw CSV lines, skipping and reporting invalid files."""
    users = read_csv_lines(user_lines, USER_FEED).accepted_rows(output_dir)
    source = LogSource(
        f"lines {fingerprint_rows(visit_lines)}",
        lambda: _with_row_ids(
            read_csv_lines(visit_lines, VISIT_FEED).accepted_rows(output_dir)
        ),
    )
    return run_on_tables(users, source, output_dir, config)


def run_on_tables(
    users: DataFrame,
    source: LogSource,
    output_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
) -> DataFrame:
    """Run the job on a raw user list and any log source, and return the written features.

    Features are always computed from the stored snapshot, so the first run and any rerun give the same result.
    """
    spark = users.sparkSession
    visits = Snapshot.for_run(spark, output_dir, config).visits(source)
    write_features(
        build_account_features(normalize_accounts(users), visits, config), output_dir
    )
    return read_features(spark, output_dir)


def write_features(features: DataFrame, output_dir: str) -> str:
    """Write the feature CSV, sorted lexicographically by user id, and return its directory."""
    output_columns = [
        col(name).alias(header) for name, header in FEATURE_HEADERS.items()
    ]
    return export_csv(
        features.orderBy("user_id").select(output_columns), f"{output_dir}/features"
    )


def features_path(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest complete feature CSV."""
    path = get_latest_complete_run_path(spark, f"{output_dir}/features")
    if path is None:
        raise FileNotFoundError(f"no complete feature file in {output_dir}")
    return path


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete feature CSV with the column names and types of the ``FEATURES`` schema."""
    schema = StructType(
        [StructField(FEATURE_HEADERS[field.name], field.dataType) for field in FEATURES]
    )
    return read_exported_csv(spark, features_path(spark, output_dir), schema).toDF(
        *FEATURES.names
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Cast ``log_id`` to long if present, drop ``file_name``, and add a unique row id to distinguish duplicates."""
    if "log_id" in df.columns:
        df = df.withColumn("log_id", col("log_id").try_cast("long"))
    return df.drop("file_name").withColumn(ROW_NUMBER, monotonically_increasing_id())
