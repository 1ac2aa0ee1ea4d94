"""Shared streaming components: the log source, the late-data policy, and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from visitloom.schemas import VISITOR_LOGS
from visitloom.sources.scratch import create_scratch_folder, scratch_scope
from visitloom.sources.stored_table import VersionedTable
from visitloom.sources.upserts import UpsertTable

ALLOWED_DELAY = timedelta(hours=24)


def read_log_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw log rows from the Parquet files that arrive in ``input_dir``.

    Files delivered together may overlap in time and be read in any order. Results are independent of batch size.
    """
    options = (
        {}
        if max_files_per_batch is None
        else {"maxFilesPerTrigger": max_files_per_batch}
    )
    return spark.readStream.schema(VISITOR_LOGS).options(**options).parquet(input_dir)


def is_on_time() -> Column:
    """Return whether a row has an event time and arrived between that time and ``ALLOWED_DELAY`` later.

    Using each row's own arrival time keeps results independent of batch size. A Spark watermark would silently drop
    on-time rows whenever one file's event times run ahead of the next file's.
    """
    received_at = col("received_at")
    return coalesce(
        col("visit_ts").between(received_at - lit(ALLOWED_DELAY), received_at),
        lit(False),
    )


def is_batch_committed(table: VersionedTable | UpsertTable, batch_id: int) -> bool:
    return table.marks.get("batch", -1) >= batch_id


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """A streaming job with outputs and checkpoints under ``folder``. Starting it on the same folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output."""

    def start(self, logs: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries on a raw log stream. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(logs).items()
        ]

    def catch_up(self, logs: DataFrame) -> None:
        """Process all available data, then stop."""
        _await_all(self.start(logs, availableNow=True))

    def follow(self, logs: DataFrame, every: str) -> None:
        """Process new data at a trigger interval such as ``1 minute``, until the job is stopped or fails."""
        _await_all(self.start(logs, processingTime=every))

    def parquet_sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet writer that appends to subfolder ``name``. The file sink's log makes it exactly-once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def read_sink(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(schema.names)
        )


class IncrementalTableJob(StreamJob):
    """A streaming job that applies each micro-batch to a table.

    The batch ID is committed with its changes, so a batch that Spark replays after a restart is skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: VersionedTable | UpsertTable
    ) -> None:
        super().__init__(spark, folder)
        self.table = table

    @abstractmethod
    def prepare(self, logs: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations to the stream."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a prepared micro-batch to the input of ``apply``. The result is computed only once."""
        return batch

    def store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a reduced batch and read it back in the job's session, as the stream's may have AQE disabled."""
        path = f"{create_scratch_folder(self.spark, 'batch')}/rows"
        batch.write.parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table in a single commit that records the batch ID in ``marks["batch"]``."""

    def result(self) -> DataFrame:
        return self.table.read()

    def writers(self, logs: DataFrame) -> dict[str, DataStreamWriter]:
        return {"table": self.prepare(logs).writeStream.foreachBatch(self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        with scratch_scope():
            batch = self.store(self.reduce(batch), batch_id)
            if not (self.table.exists and batch.isEmpty()):
                self.apply(batch, batch_id)

    def with_stored(self, df: DataFrame, partitions: list[str]) -> DataFrame:
        """Union ``df`` with the matching columns of the given table partitions, if the table exists."""
        return (
            self.table.read(partitions).select(df.columns).union(df)
            if self.table.exists
            else df
        )
