"""Recommend unvisited products to each user.

This is a class-based model: products whose first visits by a user are consecutive are linked and grouped into
communities (the ``family`` column). A product's score is the user's interest in its community times its share of the
community's visitors. The model uses every edge and visit. The ranking within a community is the same for all users, so
candidates come only from the top of each relevant ranking, which avoids scoring users against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, log1p, sequence, when

from visitloom.functions.columns import known
from visitloom.graph.communities import find_communities
from visitloom.graph.product_links import build_product_edges
from visitloom.operators.joins import salted_lookup_join
from visitloom.operators.ordered import with_row_index, with_previous
from visitloom.operators.ranking import top_n_per_group
from visitloom.sources.scratch import materialize

USER_PRODUCT_KEYS = ["user_id", "product_id"]

# Every user's baseline interest in the whole catalogue, which is treated as an extra community with a null ``family``.
CATALOGUE_INTEREST = 0.2


def recommend_products(visits: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unvisited products per user by ``score``, or all of them if fewer remain."""
    visit_aggregates = F.count("*").alias("visits"), F.min("visit_ts").alias("first_ts")
    visited_products = materialize(
        visits.where(known(*USER_PRODUCT_KEYS))
        .groupBy(USER_PRODUCT_KEYS)
        .agg(*visit_aggregates),
        "visited-products",
    )
    community_visits = salted_lookup_join(
        visited_products.drop("first_ts"),
        _find_product_communities(visited_products),
        ["product_id"],
        "inner",
        spread_by="user_id",
    )
    catalogue_visits = visited_products.select(
        *USER_PRODUCT_KEYS, "visits", lit(None).cast("string").alias("family")
    )
    memberships = materialize(community_visits, "visited-families").unionByName(
        catalogue_visits
    )

    # Take enough candidates from each community that ``count`` remain after excluding visited products.
    interest = (
        when(known("family"), F.sum(log1p("visits")))
        .otherwise(CATALOGUE_INTEREST)
        .alias("interest")
    )
    interests = memberships.groupBy("user_id", "family").agg(
        interest, (F.count("*") + count).alias("depth")
    )
    rank = explode(sequence(lit(0), col("depth") - 1))
    candidate_ranks = materialize(interests, "interests").withColumn("place", rank)
    # Round to single precision to drop floating-point noise that depends on summation order.
    score = (
        F.max(col("interest") * col("share"))
        .cast("float")
        .cast("double")
        .alias("score")
    )
    candidates = (
        salted_lookup_join(
            candidate_ranks,
            _rank_products_by_community(memberships),
            ["family", "place"],
            "inner",
            spread_by="user_id",
        )
        .groupBy(USER_PRODUCT_KEYS)
        .agg(score)
        .join(visited_products, USER_PRODUCT_KEYS, "left_anti")
    )
    ranked = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], count, "product_rank"
    )
    return ranked.select("user_id", "product_rank", "product_id", "score")


def _find_product_communities(visited_products: DataFrame) -> DataFrame:
    visits_with_previous = with_previous(
        visited_products,
        ["user_id"],
        ["first_ts", "product_id"],
        ["product_id"],
        "before",
    )
    transitions = visits_with_previous.where(known("before")).select(
        "user_id",
        col("before.product_id").alias("from_product"),
        col("product_id").alias("to_product"),
    )
    return find_communities(
        materialize(build_product_edges(transitions, "user_id"), "product-links")
    ).toDF("product_id", "family")


def _rank_products_by_community(memberships: DataFrame) -> DataFrame:
    """Rank each community's products by descending visitor count, with a zero-based ``place`` and visitor ``share``."""
    visitor_counts = materialize(
        memberships.groupBy("family", "product_id").agg(F.count("*").alias("users")),
        "catalogue",
    )
    totals = visitor_counts.groupBy("family").agg(F.sum("users").alias("total"))
    rankings = with_row_index(
        visitor_counts, ["family"], [-col("users"), "product_id"], "place"
    )
    rankings = salted_lookup_join(
        rankings,
        totals,
        ["family"],
        "inner",
        is_hot=~known("family"),
        spread_by="product_id",
    )
    return rankings.select(
        "family", "place", "product_id", (col("users") / col("total")).alias("share")
    )
