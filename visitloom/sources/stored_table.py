"""A partitioned Parquet table with atomic commits, so jobs can be interrupted safely at any point.

Overwriting partitions in place deletes the old files before the new ones exist, so a failure in between loses
data. Instead, every write goes to a new folder, and a small JSON manifest then lists the folders that make up
the table::

    <table>/data/<write>/<partition name>=<value>/part-*.parquet
    <table>/versions/00000007.json

The latest manifest defines the table. Uncommitted writes have no effect, unaffected partitions are not copied,
and files are never deleted. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from visitloom.sources import files

BUCKETS_SETTING = "spark.visitloom.tableBuckets"
DEFAULT_BUCKETS = 8

# An append compacts partitions that reach this many folders, so streaming jobs don't accumulate small files.
MAX_PARTITION_FOLDERS = 32


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and expression. Values must be low-cardinality, non-null, path-safe strings."""

    name: str
    value: Column


def partition_by_day(name: str, column: str) -> Partitioning:
    """Partition by the UTC day of a date or timestamp column. Partition values sort chronologically."""
    return Partitioning(name, col(column).cast("date").cast("string"))


def partition_by_hash(spark: SparkSession, column: str) -> Partitioning:
    """Hash-partition into a fixed number of buckets. The name includes the count, so a mismatch is detected."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return Partitioning(
        f"bucket_of_{num_buckets}",
        pmod(xxhash64(column), lit(num_buckets)).cast("string"),
    )


class VersionedTable:
    """The table at ``path``, pinned to the latest version as of opening or this instance's last commit."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        empty_manifest = {
            "version": 0,
            "partitioning": partitioning.name,
            "schema": None,
            "folders": [],
            "marks": {},
        }
        self._state = _read_latest_manifest(spark, path) or empty_manifest
        if self._state["partitioning"] != partitioning.name:
            raise ValueError(
                f"{path} is partitioned by {self._state['partitioning']}, not by {partitioning.name}"
            )

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        return sorted(
            {_parse_partition_value(folder) for folder in self._state["folders"]}
        )

    @property
    def marks(self) -> Mapping[str, object]:
        """Metadata committed atomically with the data, such as the last applied batch ID."""
        return self._state["marks"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't change the result."""
        if not self.exists:
            raise FileNotFoundError(f"no complete table at {self.path}")
        selected = set(self.partitions if partitions is None else partitions)
        return self._read_folders(
            folder
            for folder in self._state["folders"]
            if _parse_partition_value(folder) in selected
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit, including any existing rows it rewrote."""
        prefix = f"data/{self.version:08d}-"
        return self._read_folders(
            folder for folder in self._state["folders"] if folder.startswith(prefix)
        )

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        return sorted(
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        )

    def write(self, df: DataFrame, marks: Mapping[str, object] | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.append(df, self.partitions, marks)

    def append(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        marks: Mapping[str, object] | None = None,
        *,
        grouped: bool = False,
    ) -> None:
        """Append ``df``, dropping the existing rows of the partitions in ``replacing``.

        Set ``grouped`` to skip the shuffle when each task's rows already fall into only a few partitions.
        """
        replaced = set(replacing)
        folder_counts = Counter(map(_parse_partition_value, self._state["folders"]))
        to_compact = {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_PARTITION_FOLDERS
        } - replaced
        if to_compact:
            df = df.unionByName(self.read(to_compact))
        staged = (
            self.stage(df.limit(0), df)
            if grouped and not to_compact
            else self.stage(df)
        )
        self.commit(staged, df.schema, replaced | to_compact, marks)

    def merge(
        self,
        upserts: DataFrame,
        keys: list[str],
        outdated: DataFrame | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert rows by ``keys``, rewriting only the affected partitions.

        ``outdated`` holds the keys and partitioning columns of additional rows to remove: rows that were
        deleted or moved to another partition. Both inputs are evaluated more than once.
        """
        if not self.exists:
            self.write(upserts, marks=marks)
            return
        key_cols = [*keys, self.partitioning.value.alias("_partition")]
        affected_keys = (
            upserts.select(key_cols)
            if outdated is None
            else upserts.select(key_cols).union(outdated.select(key_cols))
        )
        partitions = [
            row[0] for row in affected_keys.select("_partition").distinct().collect()
        ]
        if partitions or marks:
            join_condition = [
                col(f"stored.{key}").eqNullSafe(col(f"touched.{key}")) for key in keys
            ]
            unchanged = (
                self.read(partitions)
                .alias("stored")
                .join(affected_keys.alias("touched"), join_condition, "left_anti")
            )
            self.commit(
                self.stage(upserts, unchanged), unchanged.schema, partitions, marks
            )

    def stage(self, df: DataFrame, kept: DataFrame | None = None) -> list[str]:
        """Write data files and return their folders. Readers don't see them until they are committed.

        ``kept`` holds additional rows that are already clustered by partition and need no shuffle, such as rows read
        from this table.
        """
        partition_col = self.partitioning.name
        write_id = f"{self.version + 1:08d}-{uuid4().hex[:12]}"
        # Rebalancing gives small partitions one file each and spreads a large one over many tasks.
        output_df = df.withColumn(partition_col, self.partitioning.value).hint(
            "rebalance", partition_col
        )
        if kept is not None:
            output_df = kept.withColumn(
                partition_col, self.partitioning.value
            ).unionByName(output_df)
        output_df.write.partitionBy(partition_col).parquet(
            f"{self.path}/data/{write_id}"
        )
        return _list_partition_folders(self.spark, self.path, write_id)

    def commit(
        self,
        staged: list[str],
        schema: StructType,
        replacing: Iterable[str],
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Publish the staged folders by writing the next version's manifest."""
        replaced = set(replacing)
        manifest = self._state | {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "folders": [
                folder
                for folder in self._state["folders"]
                if _parse_partition_value(folder) not in replaced
            ]
            + staged,
            "marks": {**self.marks, **(marks or {})},
        }
        files.create_text_file(
            self.spark,
            f"{self.path}/versions/{manifest['version']:08d}.json",
            json.dumps(manifest),
        )
        self._state = manifest


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of superseded or uncommitted writes. They are safe to delete while no job uses the table."""
    manifest = _read_latest_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no complete table at {path}")
    write_ids = files.list_names(spark, f"{path}/data")
    all_folders = {
        folder
        for write_id in write_ids
        for folder in _list_partition_folders(spark, path, write_id)
    }
    return [
        f"{path}/{folder}" for folder in sorted(all_folders - set(manifest["folders"]))
    ]


def _read_latest_manifest(spark: SparkSession, path: str) -> dict | None:
    versions = [
        name
        for name in files.list_names(spark, f"{path}/versions")
        if name.endswith(".json")
    ]
    return (
        json.loads(files.read_text(spark, f"{path}/versions/{versions[-1]}"))
        if versions
        else None
    )


def _list_partition_folders(spark: SparkSession, path: str, write: str) -> list[str]:
    return [
        f"data/{write}/{entry}"
        for entry in files.list_names(spark, f"{path}/data/{write}")
        if "=" in entry
    ]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
