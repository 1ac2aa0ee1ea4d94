"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are bucketed by the anchor points of a covering code (Afrati, Das Sarma, Menestrina, Parameswaran and
Ullman, 2012). Each is indexed under an anchor within the covering radius and probes every anchor within that radius
plus the threshold. By the triangle inequality, this includes the anchor under which each of its neighbours is indexed.

A useful code over all 64 bits would need thousands of probes. However, two close fingerprints differ by at most half
the threshold in at least one of their halves, so each half is covered separately, using the Hamming code of length 31
plus one free bit: 2^27 anchors of radius 1. At distance 3, each fingerprint then needs at most 34 probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    when,
)
from xxhash import xxh64_intdigest

from visitloom.graph.identities import connected_components
from visitloom.llm.batches import map_rows
from visitloom.llm.shuffles import (
    CELL_SIZE,
    in_cells,
    prompt_shuffle_cleanup,
    filter_candidate_buckets,
)
from visitloom.llm.tables import doc_join_key, unique_column_name, text_or_empty
from visitloom.operators.joins import (
    lookup_join_by_salt_mask,
    salted_lookup_join,
    collect_salt_mask,
)
from visitloom.sources.scratch import materialize, staged

SHINGLE_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1

_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. The last two attributes limit task memory and don't affect the result.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between matching fingerprints.
        cell_side: approximate number of fingerprints on each side of a comparison cell in a large bucket.
        links_per_task: number of edges each task merges locally before components are merged across tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_side: int = CELL_SIZE
    links_per_task: int = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest id in its group).

    Groups are connected components, so matches are transitive. Null and blank texts have fingerprint 0 and are matched
    like any other. Duplicate rows each produce an output row. Null ids are ignored when taking the minimum, so
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints_df, groups_df = _build_fingerprint_groups(docs, config)
    joined_df = salted_lookup_join(
        fingerprints_df.drop("doc"),
        groups_df.drop("first_doc"),
        ["fingerprint"],
        spread_by="row_id",
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicate_groups`` group, with all its columns.

    Ties are broken by the smallest text hash. Rows with the same id and text are deduplicated.
    """
    join_key = unique_column_name(docs, "doc")
    canonical_df = (
        _build_fingerprint_groups(docs, config)[1]
        .select(col("first_doc").alias(join_key))
        .distinct()
        .hint("merge")
    )
    return (
        docs.withColumn(join_key, doc_join_key())
        .dropDuplicates([join_key])
        .join(canonical_df, join_key, "left_semi")
        .drop(join_key)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bitwise majority of the XXH64 word shingle hashes. A short text forms one shingle."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_fingerprint_components(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Given distinct ``fingerprint`` values, map each matched one (``node``) to its component's minimum (``root``)."""
    bucketed_df = _assign_anchor_buckets(fingerprints_df, config.max_distance)
    with staged(
        filter_candidate_buckets(bucketed_df, "fingerprint"), "shared-anchors"
    ) as candidates_df:
        indexed_df, probes_df = in_cells(candidates_df, "fingerprint", config.cell_side)
        cells_df = (
            indexed_df.union(probes_df.withColumn("is_host", lit(False)))
            .groupBy("bucket", "cell")
            .agg(
                collect_list(when(col("is_host"), col("fingerprint"))).alias("hosts"),
                collect_list(when(~col("is_host"), col("fingerprint"))).alias("guests"),
            )
        )

        def compare_cells(probes: pa.Array, indexed: pa.Array) -> list[pa.Array]:
            forests = [
                _find_cell_edges(*cell, config.max_distance)
                for cell in zip(probes, indexed)
            ]
            return [
                pa.array(endpoints, pa.list_(pa.int64())) for endpoints in zip(*forests)
            ]

        forests_df = map_rows(
            cells_df,
            [col("guests"), col("hosts")],
            compare_cells,
            "node array<long>, root array<long>",
            [],
        )
        edges_df = materialize(
            forests_df.select(inline(arrays_zip("node", "root"))), "fingerprint-links"
        )
    n_partitions = max(1, math.ceil(edges_df.count() / config.links_per_task))
    return connected_components(
        edges_df.repartition(n_partitions).mapInArrow(_merge_edges, _EDGE_SCHEMA)
    )


def _build_fingerprint_groups(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a lookup from each fingerprint to its group's smallest id and document key."""

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, config.shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        ]

    keyed_df = docs.select("doc_id", "text", doc_join_key().alias("doc"))
    fingerprints_df = map_rows(
        keyed_df,
        [text_or_empty().cast("binary")],
        compute_fingerprints,
        "fingerprint long",
        ["doc_id", "doc"],
    )
    min_aggs = F.min("doc_id").alias("doc_id"), F.min("doc").alias("doc")
    with prompt_shuffle_cleanup(docs.sparkSession):
        fingerprints_df = materialize(
            fingerprints_df.withColumn("row_id", monotonically_increasing_id()),
            "fingerprints",
        )
        components_df = find_fingerprint_components(
            fingerprints_df.select("fingerprint").distinct(), config
        )
        distinct_df = (
            fingerprints_df.groupBy("fingerprint")
            .agg(*min_aggs)
            .join(components_df, col("fingerprint") == col("node"), "left")
        )
        members_df = distinct_df.select(
            "fingerprint",
            "doc_id",
            "doc",
            coalesce("root", "fingerprint").alias("root"),
        )
        members_df = materialize(members_df, "fingerprint-groups")
    canonical_df = members_df.groupBy("root").agg(
        *min_aggs, collect_salt_mask("fingerprint", lit(True))
    )
    # Use a sort-merge join: there are nearly as many groups as documents, and a broadcast would take many times their
    # size on disk.
    canonical_df = canonical_df.withColumnsRenamed(
        {"doc_id": "component_id", "doc": "first_doc"}
    ).hint("merge")
    return fingerprints_df, lookup_join_by_salt_mask(
        members_df.select("fingerprint", "root"), canonical_df, ["root"], "fingerprint"
    ).drop("root")


def _assign_anchor_buckets(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and probed anchor (``bucket``). ``is_host`` marks the two it is indexed under.

    A half is an anchor if the XOR of its set bit positions, the syndrome, is zero. Otherwise the syndrome is the
    position of the one bit to flip to reach its index anchor. Any flip mask with that syndrome also yields an anchor.
    """
    probe_radius = COVERING_RADIUS + max_distance // 2
    masks_by_syndrome: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for n_flips in range(probe_radius + 1):
        for bits in combinations(range(HALF_BITS), n_flips):
            masks_by_syndrome[reduce(xor, bits, 0)].append(sum(2**bit for bit in bits))
    flip_masks = from_json(lit(str(masks_by_syndrome)), "array<array<long>>")

    low = col("fingerprint").bitwiseAND(2**HALF_BITS - 1)
    high = shiftrightunsigned("fingerprint", HALF_BITS)
    halves_df = fingerprints_df.select(
        "fingerprint", explode(array(low, high + 2**HALF_BITS)).alias("half")
    )
    probes_df = halves_df.select(
        "*", posexplode(flip_masks[_syndrome(col("half"))]).alias("nth", "flips")
    )
    anchor = col("half").bitwiseXOR(col("flips"))
    return probes_df.select(
        "fingerprint", anchor.alias("bucket"), (col("nth") == 0).alias("is_host")
    )


def _syndrome(half: Column) -> Column:
    syndrome = lit(0)
    for parity_bit in range((HALF_BITS - 1).bit_length()):
        parity_mask = sum(2**bit for bit in range(HALF_BITS) if bit >> parity_bit & 1)
        syndrome += bit_count(half.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    return syndrome


def _find_cell_edges(
    probes: pa.ListScalar, indexed: pa.ListScalar, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints in one cell and return a spanning forest of the matches instead of all pairs."""
    left = probes.values.to_numpy()
    right = indexed.values.to_numpy()
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    return _to_star_edges(left[rows], right[columns])


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(list(_to_star_edges(*endpoints)), ["node", "root"])


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]
