"""Helpers for building test data and comparing Spark results with DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom import schemas
from visitloom.operators.normalize import normalize_visits
from visitloom.sources.tables import TABLE_SCHEMAS

# A single small query leaves most cores idle, so tests run this many concurrently where possible.
CONCURRENT_QUERIES = 6

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def at(text):
    return datetime.fromisoformat(text)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_hit(
    log_id,
    time,
    client="W1",
    user="U1",
    product="p1",
    activity="pageload",
    os="linux",
    received="2018-06-10",
):
    """Build one raw visitor log row."""
    return {
        "log_id": log_id,
        "visit_datetime": time,
        "web_client_id": client,
        "user_id": user,
        "product_id": product,
        "activity": activity,
        "os": os,
        "received_at": at(received),
    }


def make_logs_df(spark, hits):
    return make_df(spark, schemas.VISITOR_LOGS, hits)


def make_visits_df(spark, hits):
    return normalize_visits(make_logs_df(spark, hits))


def make_users_df(spark, rows):
    return make_df(spark, schemas.USER_ACCOUNTS, rows)


def run_queries_concurrently(spark, queries, data_dirs):
    """Run each query on each directory and return a ``(query, data_dir)`` result lookup that re-raises query errors."""
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        futures = {
            (query, data_dir): pool.submit(query, spark, data_dir)
            for query in queries
            for data_dir in data_dirs
        }
    return lambda query, data_dir: futures[query, data_dir].result()


def capture_shuffle_reads(spark):
    """Return a context manager whose list is filled on exit with shuffle records read per task, grouped by stage."""
    return task_figures(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


@contextmanager
def task_figures(spark, figure):
    """Yield a list that is filled on exit with ``figure(metrics)`` for each task run in the block, grouped by stage."""
    context = spark.sparkContext
    job_group = uuid4().hex
    stage_metrics = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 1_000)
        task_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        stage_metrics.append(
            [figure(metrics.get()) for metrics in task_metrics if metrics.isDefined()]
        )


def make_skewed_logs_df(spark, n_rows, hot_user="'gateway'"):
    """Create four weeks of raw logs with many nulls, where one hot client and user account for a third of the rows."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        "id AS log_id",
        "if(id % 3 = 0, 'gateway', concat('W', id % 9001)) AS web_client_id",
        f"if(id % 5 = 0, null, string((1525132800 + id * 2419200 div {n_rows}) * 1000000000)) AS visit_datetime",
        "if(id % 7 = 0, null, concat('p', if(id % 10 = 0, id, id % 11))) AS product_id",
        f"if(id % 3 = 0, {hot_user}, concat('U', id % 9001)) AS user_id",
        "if(id % 16 < 8, null, 'pageload') AS activity",
        "'linux' AS os",
    )


def collect_as_dict(df, key, *columns):
    """Collect a DataFrame into a dict mapping the unique ``key`` to one column's value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result, sql, data_dir):
    """Assert that ``result`` has the column names, types and rows DuckDB returns for ``sql`` on the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result.collect(), expected.fetchall())


def queries_with_sql(query_module, sql_module):
    """Return ``(query, sql)`` pytest parameters for each query whose uppercased name is defined in ``sql_module``."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]
