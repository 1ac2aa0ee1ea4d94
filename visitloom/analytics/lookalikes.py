"""Find lookalike users whose visited products are similar to those of a campaign responder.

This is an exact set similarity join that avoids an all-pairs comparison in three ways:

* Identical product sets are deduplicated.
* Sets are compared only if they share a two-product signature, so one popular product alone generates no candidate
  pairs. Products are hashed into few enough buckets that similar sets must share two products from one bucket in
  their prefixes, ordered by ascending frequency. The number of signatures is proportional to the set size.
* Each user needs only one match. Each signature's responders are probed in rounds of increasing size, and matched
  users are excluded from later rounds.

Sets are compared as arrays. The few oversized sets, such as a crawler's, are kept as one row per product and joined
only to sets that are large enough to reach the similarity threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from visitloom.functions.columns import known
from visitloom.operators.joins import lookup_join
from visitloom.operators.ordered import with_row_index
from visitloom.sources.scratch import materialize

# Each signature's responders are split into blocks of this size to spread hot signatures across tasks.
BLOCK_RESPONDERS = 16
ROUND_GROWTH_FACTOR = 8

# Maximum number of products collected into a single array.
MAX_ARRAY_ITEMS = 10_000

# Tolerance that prevents floating-point error from filtering out valid candidate pairs.
_EPSILON = 1e-9


def find_lookalikes(
    visits: DataFrame,
    responders: DataFrame,
    min_similarity: float = 0.25,
    min_products: int = 3,
    block_responders: int = BLOCK_RESPONDERS,
    max_listed: int = MAX_ARRAY_ITEMS,
) -> DataFrame:
    """Find non-responders whose product set has a Jaccard similarity of at least ``min_similarity`` to a responder's.

    Returns ``user_id``, one matching ``responder_id`` and the pair's ``similarity``.
    """
    items = materialize(
        _rank_items_by_rarity(visits, responders).where(col("size") >= min_products),
        "numbered-items",
    )
    small_matches = _match_small_baskets(
        items.where(col("size") <= max_listed),
        min_similarity,
        min_products,
        block_responders,
    )
    return _select_best_match(
        small_matches.union(_match_large_baskets(items, min_similarity, max_listed)),
        "user_id",
        min_similarity,
    )


def _match_large_baskets(
    items: DataFrame, min_similarity: float, max_listed: int
) -> DataFrame:
    """Score (non-responder, responder) pairs in which at least one side has more than ``max_listed`` products."""
    large_items = items.where(col("size") >= min_similarity * max_listed)
    responder_items = (
        large_items.where("responded")
        .select("number", "user_id", "size")
        .toDF("number", "responder_id", "their_size")
    )
    return (
        lookup_join(
            large_items.where(~col("responded")), responder_items, ["number"], "inner"
        )
        .where(greatest("size", "their_size") > max_listed)
        .groupBy("user_id", "responder_id", "size", "their_size")
        .agg(_jaccard(count("*"), col("size"), col("their_size")).alias("similarity"))
        .select("user_id", "responder_id", "similarity")
    )


def _match_small_baskets(
    items: DataFrame, min_similarity: float, min_products: int, block_responders: int
) -> DataFrame:
    """Find one similar responder in ``items`` for each non-responder, if any, by probing the index in rounds."""
    users = items.groupBy("user_id", "responded").agg(
        sort_array(collect_list("number")).alias("products")
    )
    users = materialize(users, "product-sets")
    sets = users.groupBy("products", "responded").agg(F.min("user_id").alias("set_id"))
    sets = materialize(sets, "distinct-sets")
    set_signatures = materialize(
        signatures(sets, min_similarity, min_products), "signatures"
    )
    index = materialize(
        _build_responder_index(set_signatures.where("responded"), block_responders),
        "responder-index",
    )
    block_count = index.agg(F.max("block") + 1).first()[0] or 1

    unmatched = set_signatures.where(~col("responded"))
    round_matches = []
    start, end = 0, 1
    while start < block_count:
        blocks = index.where(col("block").between(start, end - 1))
        round_matches.append(
            materialize(
                _match_within_blocks(unmatched, blocks, sets, min_similarity),
                "lookalikes",
            )
        )
        unmatched = unmatched.join(round_matches[-1], "set_id", "left_anti")
        start, end = end, end * ROUND_GROWTH_FACTOR
    matches = reduce(DataFrame.union, round_matches).join(sets, "set_id")
    return lookup_join(users, matches, ["products", "responded"], "inner").select(
        "user_id", "responder_id", "similarity"
    )


def _rank_items_by_rarity(visits: DataFrame, responders: DataFrame) -> DataFrame:
    """Return each user's products as frequency ranks (``number``, rarest first), with ``size`` and ``responded``."""
    items = (
        visits.where(known("user_id", "product_id"))
        .select("user_id", "product_id")
        .distinct()
    )
    items = materialize(items, "visited-products")
    product_counts = materialize(items.groupBy("product_id").count(), "catalogue")
    product_ranks = with_row_index(
        product_counts, [], ["count", "product_id"], "number"
    )
    responder_flags = responders.select(
        "user_id", lit(True).alias("responded")
    ).distinct()
    users = (
        items.groupBy("user_id")
        .agg(count("*").alias("size"))
        .join(responder_flags, "user_id", "left")
    )
    ranked_items = lookup_join(
        lookup_join(items, product_ranks, ["product_id"], "inner"),
        users,
        ["user_id"],
        "inner",
    )
    return ranked_items.select(
        "user_id", "size", known("responded").alias("responded"), "number"
    )


def signatures(sets: DataFrame, min_similarity: float, min_products: int) -> DataFrame:
    """Generate ``signature`` rows for each ascending ``products`` array, such that similar sets share at least one.

    The larger of two similar sets shares k >= min_similarity * size products with the other. With c <= k / 2 hash
    buckets, two of their first c + 1 common products must fall in the same bucket. Each set emits signatures for every
    power of two c required by itself or a larger match. ``remaining`` is an upper bound on the overlap of a pair that
    the signature is meant to find.
    """
    size = col("size")
    num_buckets = col("colours")

    def min_overlap(larger_size: Column) -> Column:
        return ceil(min_similarity * larger_size - _EPSILON)

    def log2_buckets(larger_size: Column) -> Column:
        return floor(log2(greatest(min_overlap(larger_size) / 2, lit(1))) + _EPSILON)

    buckets = (
        sets.withColumn("size", F.size("products"))
        .withColumn(
            "doublings",
            explode(sequence(log2_buckets(size), log2_buckets(size / min_similarity))),
        )
        .withColumn("colours", F.pow(2, "doublings").cast("int"))
        .select("*", posexplode("products").alias("place", "product"))
        .where(
            size - col("place")
            >= greatest(min_overlap(size) - num_buckets, num_buckets)
        )
        .groupBy(
            "set_id",
            "responded",
            size,
            num_buckets,
            pmod(xxhash64("product"), num_buckets),
        )
        .agg(sort_array(collect_list(struct("place", "product"))).alias("members"))
    )
    # Include self-pairs for sets small enough to match on a single shared product.
    include_self_pairs = (
        min_similarity * (size + min_products - 1) <= 1 + _EPSILON
    ).cast("int")
    return (
        buckets.select("*", posexplode("members").alias("nth", "second"))
        .withColumn(
            "first",
            explode(F.slice("members", lit(1), col("nth") + include_self_pairs)),
        )
        .withColumn(
            "signature", xxhash64(num_buckets, "first.product", "second.product")
        )
        .select(
            "set_id",
            "responded",
            size,
            "signature",
            (size - col("second.place") + num_buckets).alias("remaining"),
        )
    )


def _build_responder_index(
    responder_signatures: DataFrame, block_responders: int
) -> DataFrame:
    """Build an inverted index from signature to sets, in blocks of up to ``block_responders``, smallest sets first."""
    return (
        with_row_index(responder_signatures, ["signature"], ["size", "set_id"], "nth")
        .groupBy("signature", floor(col("nth") / block_responders).alias("block"))
        .agg(
            collect_list(struct("set_id", "size", "remaining")).alias("entries"),
            F.min("size").alias("smallest"),
        )
    )


def _match_within_blocks(
    queries: DataFrame, blocks: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the most similar responder in ``blocks`` for each query set, if it reaches ``min_similarity``."""

    def min_overlap(other_size_col: str) -> Column:
        return (
            min_similarity / (1 + min_similarity) * (col("size") + col(other_size_col))
            - _EPSILON
        )

    block_ranges = blocks.groupBy("signature").agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.min("smallest").alias("smallest"),
    )
    # Prune queries that can't reach the minimum overlap before exploding: popular product pairs have many blocks.
    probes = (
        lookup_join(queries, block_ranges, ["signature"], "inner")
        .where(col("remaining") >= min_overlap("smallest"))
        .withColumn("block", explode(sequence("first", "last")))
    )
    candidates = (
        lookup_join(probes, blocks, ["signature", "block"], "inner")
        .withColumn("entry", explode("entries"))
        .where(least("remaining", "entry.remaining") >= min_overlap("entry.size"))
        .select("set_id", col("entry.set_id").alias("responder_id"))
        .distinct()
    )
    responders = sets.where("responded").select(
        col("set_id").alias("responder_id"), col("products").alias("theirs")
    )
    pairs = lookup_join(
        lookup_join(candidates, responders, ["responder_id"], "inner"),
        sets,
        ["set_id"],
        "inner",
    )
    similarity = _jaccard(
        F.size(array_intersect("products", "theirs")),
        F.size("products"),
        F.size("theirs"),
    )
    return _select_best_match(
        pairs.withColumn("similarity", similarity), "set_id", min_similarity
    )


def _select_best_match(
    pairs: DataFrame, key_col: str, min_similarity: float
) -> DataFrame:
    return (
        pairs.groupBy(key_col)
        .agg(F.max(struct("similarity", "responder_id")).alias("best"))
        .select(key_col, "best.responder_id", "best.similarity")
        .where(col("similarity") >= min_similarity)
    )


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)
