"""Read the shop's source tables from ``<data_dir>/<table>.parquet`` with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from visitloom import schemas

TABLE_SCHEMAS = {
    "visitor_logs": schemas.VISITOR_LOGS,
    "user_accounts": schemas.USER_ACCOUNTS,
    "visit_csv_lines": schemas.CSV_LINES,
    "user_csv_lines": schemas.CSV_LINES,
    "log_resends": schemas.LOG_RESENDS,
    "account_updates": schemas.ACCOUNT_UPDATES,
    "campaign_contacts": schemas.CAMPAIGN_CONTACTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
