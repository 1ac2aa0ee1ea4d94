"""Batch jobs on the user, client and product graphs. Each reads from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.analytics.journeys import count_transitions, product_moves
from visitloom.config import DEFAULT_RUN_CONFIG, RunConfig
from visitloom.graph.communities import find_families
from visitloom.graph.embeddings import embed_products
from visitloom.graph.identities import cluster_identities, features_per_identity
from visitloom.graph.pagerank import pagerank
from visitloom.graph.product_links import distinct_products, build_product_edges
from visitloom.operators.normalize import lowercase_labels
from visitloom.shop import Shop


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users and clients that are linked through shared devices."""
    return cluster_identities(Shop(spark, data_dir).logs())


def household_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the eight features per identity cluster, including anonymous visits, for household-level campaigns."""
    shop = Shop(spark, data_dir, config, output_dir)
    return features_per_identity(
        shop.accounts(), shop.repaired_visits(), cluster_identities(shop.logs()), config
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank from visitor transitions between product pages."""
    return pagerank(count_transitions(product_moves(Shop(spark, data_dir).visits())))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product families from visitor transitions, as a substitute for a missing catalogue."""
    shop = Shop(spark, data_dir)
    return find_families(
        distinct_products(lowercase_labels(shop.logs())),
        build_product_edges(product_moves(shop.visits())),
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dense embedding per product, so that models can use the two product features."""
    shop = Shop(spark, data_dir)
    return embed_products(
        distinct_products(lowercase_labels(shop.logs())),
        build_product_edges(product_moves(shop.visits())),
    )
