"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_tables, write_tables
from tests.support import CONCURRENT_QUERIES, assert_matches_sql
from visitloom.operators.slices import SLICE_ROWS_SETTING
from visitloom.session import create_session_builder
from visitloom.sources.scratch import scratch_scope

# With slices this small, a key with only a few dozen rows counts as a hot key.
TINY_SLICE_ROWS = "16"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("visitloom-tests")
        # Allow each task to fail once, as on a cluster, so that tests can exercise task retries.
        .master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one that is far from UTC and observes DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sliced_spark(spark):
    """Return a separate session in which small inputs trigger the hot-key code path."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, TINY_SLICE_ROWS)
    return session


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, sliced_spark, shop_dir, awkward_dir, empty_dir):
    """Run the module's selected SQL comparisons concurrently and yield futures keyed by ``(query, sql, tables)``."""
    inputs = {
        "shop": (spark, shop_dir),
        "awkward": (sliced_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(query, sql, tables):
        session, data_dir = inputs[tables]
        with scratch_scope():
            assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], params["sql"], params["tables"]) for params in selected_params
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(settings):
    """Make small inputs trigger the hot-key code path for one test."""
    settings({SLICE_ROWS_SETTING: TINY_SLICE_ROWS})
