"""Compare two replicas of a web archive using Merkle trees.

One tree is built per file. Records are hashed as stored; each leaf hashes the offsets and digests of the records that
start in one byte range, and each internal node hashes consecutive child ranges. The comparison starts at the roots and
descends only into nodes that differ, so records in matching ranges are never compared. Tasks read byte ranges, and
each level is a single aggregation of the level below, so the work is distributed across the cluster regardless of
file size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from visitloom.llm.shuffles import prompt_shuffle_cleanup
from visitloom.llm.warc import (
    HEADER_BYTES,
    RANGE_BYTES,
    Record,
    list_archives,
    map_records,
)
from visitloom.operators.joins import lookup_join_by_salt_mask, collect_salt_mask
from visitloom.sources.scratch import materialize

_RECORDS_SCHEMA = "node long, parent long, digest binary, length long, is_intact boolean, record_id string, url string"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Granularity settings for the Merkle trees. These don't affect the audit results.

    Attributes:
        leaf_bytes: size of the byte range covered by each leaf.
        fanout: maximum number of children per internal node.
        range_bytes: approximate number of bytes hashed per task.
    """

    leaf_bytes: int = 64 << 10
    fanout: int = 32
    range_bytes: int = RANGE_BYTES

    def __post_init__(self) -> None:
        if self.fanout < 2 or min(self.leaf_bytes, self.range_bytes) < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2, and ranges of at least one byte"
            )

    def height(self, file_bytes: int) -> int:
        """Return the level of the root for a file of this size. Records are level 0 and leaves are level 1."""
        level = 1
        while self.leaf_bytes * self.fanout ** (level - 1) < file_bytes:
            level += 1
        return level


def audit_replicas(
    spark: SparkSession,
    primary: str,
    mirror: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return one row per byte range that has no match at the same file name and offset in the other replica.

    The columns are ``file``, ``replica`` (``primary`` or ``mirror``), ``offset``, ``length``, the ``record_id`` and
    ``url`` of a readable record, and ``finding``:

    - ``damaged``: the bytes can't be read as a record;
    - ``only_here``: the record is missing from the other replica's file and can be restored from this one;
    - ``moved``: the other file has the record at a different offset, e.g. after bytes were lost or inserted.

    Identical replicas and empty directories produce no rows. A missing file is treated as empty.
    """
    primary_df = list_archives(spark, primary)
    mirror_df = list_archives(spark, mirror)
    archives = primary_df.withColumn("replica", lit("primary")).union(
        mirror_df.withColumn("replica", lit("mirror"))
    )
    height = config.height(archives.agg(F.max("size")).first()[0] or 0)
    with prompt_shuffle_cleanup(spark):
        records = materialize(
            _find_differing_records(
                build_merkle_trees(archives, height, config), height
            ),
            "differing-records",
        )

    in_both = (F.min("replica") != F.max("replica")).alias("in_both")
    digest_lookup = records.groupBy("file", "digest").agg(
        in_both, collect_salt_mask("node", lit(True))
    )
    finding = (
        when(~col("is_intact"), "damaged")
        .when(col("in_both"), "moved")
        .otherwise("only_here")
    )
    return lookup_join_by_salt_mask(
        records, digest_lookup, ["file", "digest"], "node"
    ).select(
        "file",
        "replica",
        col("node").alias("offset"),
        "length",
        "record_id",
        "url",
        finding.alias("finding"),
    )


def build_merkle_trees(
    archives: DataFrame, height: int, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Build a Merkle tree per file, with one row per node: ``level``, ``node`` id, ``parent`` id and ``digest``.

    A record's node id is its offset. Internal nodes have at most ``fanout`` children; leaves have one per record in range.
    """

    def record_to_node(record: Record) -> tuple:
        node_and_parent = record.offset, record.offset // config.leaf_bytes
        headers = record.header("WARC-Record-ID"), record.header("WARC-Target-URI")
        return (
            *node_and_parent,
            record.digest,
            record.length,
            record.content is not None,
            *headers,
        )

    children = sort_array(collect_list(struct("node", "digest")))
    hash_input = array_join(
        transform(
            children, lambda child: concat_ws(":", child.node, F.hex(child.digest))
        ),
        ",",
    )
    digest = unhex(sha2(hash_input, 256)).alias("digest")
    levels = [
        materialize(
            map_records(
                archives,
                record_to_node,
                _RECORDS_SCHEMA,
                HEADER_BYTES,
                config.range_bytes,
            ),
            "record-digests",
        )
    ]
    for _ in range(height):
        nodes = (
            levels[-1]
            .groupBy(
                *archives.drop("path", "size").columns, col("parent").alias("node")
            )
            .agg(digest)
        )
        levels.append(
            materialize(
                nodes.withColumn("parent", floor(col("node") / config.fanout)),
                "tree-level",
            )
        )
    level_dfs = (
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )


def _find_differing_records(trees: DataFrame, height: int) -> DataFrame:
    """Traverse the trees top-down, keeping only the nodes at each level that have no match in the other replica."""
    replica_count = count("*").over(Window.partitionBy("file", "node", "digest"))

    def find_unmatched(nodes: DataFrame) -> DataFrame:
        return (
            nodes.withColumn("copies", replica_count).where("copies = 1").drop("copies")
        )

    unmatched = find_unmatched(trees.where(col("level") == height))
    for level in reversed(range(height)):
        parents = unmatched.select("file", col("node").alias("parent"))
        unmatched = find_unmatched(
            trees.where(col("level") == level).join(
                parents, ["file", "parent"], "left_semi"
            )
        )
    return unmatched
