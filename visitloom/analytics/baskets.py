"""Market basket analysis of product views. A basket is the set of products whose pages a user loaded."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from visitloom.functions.activities import is_pageload
from visitloom.functions.columns import single_bit_mask, known, sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.operators.ranking import top_n_per_group
from visitloom.sources.scratch import materialize

# Groups larger than this are split into blocks to spread the self-join across tasks.
BLOCK_ITEMS = 200

# Each large basket gets one bit in a per-product bitmask, which uses as many words as needed, up to 512 bytes.
MAX_MASKED_BASKETS = 4096
WORD_BITS = 64

MIN_SHARED_USERS = 2


def basket_items(visits: DataFrame) -> DataFrame:
    """Return the distinct (user, product) pairs that have a pageload."""
    return (
        visits.where(is_pageload() & known("user_id", "product_id"))
        .select("user_id", "product_id")
        .distinct()
    )


def top_coviews(
    items: DataFrame,
    top_n: int = 10,
    block_items: int = BLOCK_ITEMS,
    max_masked: int = MAX_MASKED_BASKETS,
) -> DataFrame:
    """Return each product's exact ``top_n`` neighbours by number of shared viewers, requiring at least two.

    A crawler that viewed the whole catalogue would generate a quadratic number of pairs, so the largest baskets are
    never expanded into pairs. Instead, each product has a bitmask of the large baskets that contain it, and the
    number of bits set in both masks is added to the pair's count from unmasked baskets.
    """
    items = materialize(items, "basket-items")
    basket_bits = _assign_bits_to_largest_baskets(items, block_items, max_masked)
    word_indices = range(math.ceil(basket_bits.count() / WORD_BITS))
    # Safe to broadcast: at most max_masked rows.
    items = items.join(broadcast(basket_bits), "user_id", "left")
    mask = [
        bit_or(when(col("word") == i, single_bit_mask(col("bit"))).otherwise(0))
        for i in word_indices
    ]
    mask = array(*mask).cast("array<long>").alias("mask")
    products = items.groupBy("product_id").agg(count("*").alias("viewers"), mask)
    products = materialize(
        products.where(col("viewers") >= MIN_SHARED_USERS), "product-viewers"
    )

    unmasked_items = lookup_join(
        items.where(~known("bit")), products, ["product_id"], "inner"
    )
    shared_users = col("shared_users")
    rank_order = [shared_users.desc(), "other_product_id"]
    pair_counts = (
        _count_unmasked_coviews(
            unmasked_items.select("user_id", "product_id", "mask"),
            word_indices,
            block_items,
        )
        .unionByName(
            _top_coviews_by_mask(products, word_indices, top_n + 1, block_items)
        )
        .where(col("product_id") != col("other_product_id"))
    )
    # Deduplicate pairs: each appears at most twice, and the larger count is the complete one.
    candidates = (
        top_n_per_group(pair_counts, ["product_id"], rank_order, 2 * top_n, "place")
        .groupBy("product_id", "other_product_id")
        .agg(F.max(shared_users).alias("shared_users"))
    )
    ranked = top_n_per_group(
        candidates, ["product_id"], rank_order, top_n, "neighbour_rank"
    )
    enriched = lookup_join(
        ranked.join(products, "product_id"),
        _add_other_prefix(products),
        ["other_product_id"],
        "inner",
    )
    jaccard = shared_users / (col("viewers") + col("other_viewers") - shared_users)
    return enriched.select(
        "product_id",
        "neighbour_rank",
        "other_product_id",
        shared_users,
        jaccard.alias("jaccard"),
    )


def _assign_bits_to_largest_baskets(
    items: DataFrame, block_items: int, max_masked: int
) -> DataFrame:
    """Assign a bitmask position (``word``, ``bit``) to the ``max_masked`` largest baskets above ``block_items``."""
    large_baskets = items.groupBy("user_id").count().where(col("count") > block_items)
    top_baskets = large_baskets.orderBy(desc("count"), "user_id").limit(max_masked)
    users = top_baskets.agg(
        sort_array(collect_list(struct("count", "user_id"))).user_id.alias("users")
    )
    position = {"word": floor(col("bit") / WORD_BITS), "bit": col("bit") % WORD_BITS}
    return materialize(
        users.select(posexplode("users").alias("bit", "user_id")).withColumns(position),
        "basket-bits",
    )


def _count_unmasked_coviews(
    items: DataFrame, word_indices: range, block_items: int
) -> DataFrame:
    """Count total ``shared_users`` once per pair that co-occurs in an unmasked basket, and emit both directions."""
    pair_cols = ["product_id", "other_product_id"]
    return (
        pairs_within_groups(items, "user_id", "product_id", block_items)
        .groupBy(least(*pair_cols).alias("low"), greatest(*pair_cols).alias("high"))
        .agg(
            (count("*") + F.max(_count_common_bits(word_indices))).alias("shared_users")
        )
        .where(col("shared_users") >= MIN_SHARED_USERS)
        .select(
            stack(lit(2), "low", "high", "high", "low").alias(*pair_cols),
            "shared_users",
        )
    )


def _top_coviews_by_mask(
    products: DataFrame, word_indices: range, top_n: int, block_items: int
) -> DataFrame:
    """Return each product's top neighbours, including itself, by ``shared_users`` from masked baskets only.

    Unmasked baskets can only increase a count, so any other neighbour needs a shared unmasked basket to reach the
    final top N. Products with identical masks have the same neighbours, so the self-join runs on distinct masks.
    """
    eligible = products.where(
        _count_common_bits(word_indices, "mask") >= MIN_SHARED_USERS
    ).select("product_id", "mask")
    top_products = top_n_per_group(eligible, ["mask"], ["product_id"], top_n, "place")
    masks = top_products.groupBy("mask").agg(
        collect_list("product_id").alias("leaders")
    )

    # Two masks may share several blocking keys; deduplicate by keeping the key with their lowest common bit.
    common_bits = zip_with(
        "mask", "other_mask", lambda left, right: left.bitwiseAND(right)
    )
    word_index = col("venue.word")
    shared_users = col("shared_users")
    key_has_common_bit = common_bits[word_index].bitwiseAND(col("venue.bits")) != 0
    no_lower_bits = common_bits[word_index].bitwiseAND(col("venue.lower_bits")) == 0
    no_earlier_words = forall(
        F.slice(common_bits, lit(1), word_index), lambda bits: bits == 0
    )
    both_directions = array(
        struct("mask", col("other_leaders").alias("partners")),
        struct(col("other_mask").alias("mask"), col("leaders").alias("partners")),
    )
    candidates = (
        pairs_within_groups(_explode_blocking_keys(masks), "venue", "mask", block_items)
        .withColumn("shared_users", _count_common_bits(word_indices))
        .where(
            (shared_users >= MIN_SHARED_USERS)
            & key_has_common_bit
            & no_lower_bits
            & no_earlier_words
        )
        .select(inline(array_distinct(both_directions)), shared_users)
        .select("mask", explode("partners").alias("other_product_id"), shared_users)
    )
    neighbours = top_n_per_group(
        candidates, ["mask"], [shared_users.desc(), "other_product_id"], top_n, "place"
    )
    return lookup_join(eligible, neighbours, ["mask"], "inner").select(
        "product_id", "other_product_id", shared_users
    )


def _explode_blocking_keys(masks: DataFrame) -> DataFrame:
    """Explode masks by blocking key (``venue``): one per set bit, or one per word if that generates fewer pairs.

    When the 64 crawlers in a word view mostly the same products, pairs are generated once instead of once per bit.
    """
    mask_words = masks.select("*", posexplode("mask").alias("word", "bits")).where(
        col("bits") != 0
    )
    mask_words = materialize(mask_words, "mask-words")
    per_bit = mask_words.withColumn(
        "bit", explode(sequence(lit(0), lit(WORD_BITS - 1)))
    )
    counts = per_bit.groupBy("word", "bit").agg(
        count("*").alias("all"), F.sum(getbit("bits", "bit")).alias("set")
    )
    word_density = counts.groupBy("word").agg(
        (F.max("all") ** 2 < F.sum(col("set") ** 2)).alias("is_dense")
    )

    bit, is_dense = col("bit"), col("is_dense")
    lower_bits = bitwise_not(
        call_function("shiftleft", lit(-1).cast("long"), bit)
    ).alias("lower_bits")
    blocking_key = struct(
        "word",
        when(is_dense, -1).otherwise(single_bit_mask(bit)).alias("bits"),
        lower_bits,
    )
    # Safe to broadcast: one row per word.
    return (
        per_bit.join(broadcast(word_density), "word")
        .where(when(is_dense, bit == 0).otherwise(getbit("bits", bit) == 1))
        .select(*masks.columns, blocking_key.alias("venue"))
    )


def pairs_within_groups(
    df: DataFrame, group_col: str, item_col: str, block_items: int
) -> DataFrame:
    """Self-join each group into unordered pairs, including self-pairs. Right-side columns are prefixed ``other_``.

    Large groups are hashed into blocks, and each block is joined to itself and all later blocks in one task.
    """
    blocks = df.groupBy(group_col).agg(ceil(count("*") / block_items).alias("blocks"))
    left = lookup_join(df, blocks, [group_col], "inner").withColumn(
        "block", pmod(xxhash64(item_col), "blocks")
    )
    left = materialize(left.drop("blocks"), "blocked-items")
    right = _add_other_prefix(left).withColumnRenamed(f"other_{group_col}", group_col)
    right = right.withColumn("block", explode(sequence(lit(0), col("other_block"))))
    # The join output is much larger than its input, so AQE must not coalesce these partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, group_col, "block").join(
        right, [group_col, "block"]
    )
    return pairs.where(
        (col("block") < col("other_block"))
        | (col(item_col) <= col(f"other_{item_col}"))
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _count_common_bits(word_indices: range, other_col: str = "other_mask") -> Column:
    return sum(
        (bit_count(col("mask")[i].bitwiseAND(col(other_col)[i])) for i in word_indices),
        lit(0),
    )


def frequent_sets(
    items: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_users: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Mine all frequent itemsets of two to ``max_size`` products, with exact user counts.

    Itemsets grow one product at a time. Each projection holds a frequent prefix and the suffix of products that can
    extend it in some baskets. Identical projections are merged and infrequent extensions are pruned. Projections
    contain only frequent products, whose number is bounded by the mean basket size divided by ``min_support``,
    regardless of log size.
    """
    items = materialize(items, "basket-items")
    num_baskets = items.select("user_id").distinct().count()
    is_frequent = col("users") >= max(min_users, math.ceil(num_baskets * min_support))
    frequent_items = (
        items.groupBy("product_id").agg(count("*").alias("users")).where(is_frequent)
    )
    projections = (
        lookup_join(items, frequent_items, ["product_id"], "left_semi")
        .groupBy("user_id")
        .agg(sort_array(collect_list("product_id")).alias("followers"))
        .select(
            array().cast("array<string>").alias("stem"),
            "followers",
            lit(1).alias("users"),
        )
    )
    levels = []
    for _ in range(max_size - 1):
        merged = (
            projections.where(size("followers") >= 2)
            .groupBy("stem", "followers")
            .agg(*sum_columns("users"))
        )
        extended = (
            materialize(merged, "branches")
            .select("*", posexplode("followers").alias("place", "next"))
            .select(
                array_append("stem", col("next")).alias("stem"),
                F.slice("followers", col("place") + 2, size("followers")).alias(
                    "followers"
                ),
                "users",
            )
        )
        counts = (
            extended.withColumn("last", explode("followers"))
            .groupBy("stem", "last")
            .agg(*sum_columns("users"))
        )
        levels.append(materialize(counts.where(is_frequent), "frequent-sets"))
        frequent_extensions = (
            levels[-1].groupBy("stem").agg(collect_list("last").alias("passed"))
        )
        projections = lookup_join(
            extended, frequent_extensions, ["stem"], "inner"
        ).withColumn("followers", sort_array(array_intersect("followers", "passed")))
    return reduce(DataFrame.union, levels).select(
        array_append("stem", col("last")).alias("product_ids"),
        (size("stem") + 1).alias("set_size"),
        "users",
        try_divide("users", lit(num_baskets)).alias("support"),
    )
