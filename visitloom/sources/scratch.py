"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from visitloom.sources.files import TemporaryFolder

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitloom-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, name: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), f"visitloom-{name}")


def create_application_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application, whatever the scope."""
    return _create_temp_folder(spark, name).path


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the ``scratch_scope`` or the application."""
    temp_folder = _create_temp_folder(spark, name)
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(temp_folder)
    return temp_folder.path


def resolve_work_folder(
    spark: SparkSession, output_dir: str | None, *subfolders: str
) -> str:
    """Return a path under ``output_dir``, or under a new scratch directory if ``output_dir`` is not set."""
    return "/".join([output_dir or create_scratch_folder(spark, "output"), *subfolders])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long-running applications.

    Any data needed after the block must be written elsewhere before it exits.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for temp_folder in scoped_folders:
            temp_folder.remove()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``, and also allows column pruning downstream and gives the
    optimizer accurate size statistics.
    """
    return materialize_to_folder(rows, create_scratch_folder(rows.sparkSession, name))


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize a large table for the duration of the block and delete it on exit."""
    temp_folder = _create_temp_folder(rows.sparkSession, name)
    try:
        yield materialize_to_folder(rows, temp_folder.path)
    finally:
        temp_folder.remove()


def materialize_to_folder(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize ``rows`` in the given scratch directory, such as one that outlives the current scope."""
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
