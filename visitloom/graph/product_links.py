"""The undirected product graph used for community detection and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, stack

from visitloom.functions.columns import known, sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.sources.scratch import materialize


def build_product_edges(
    transitions: DataFrame, visitor_col: str = "web_client_id"
) -> DataFrame:
    """Build edges (``node``, ``neighbour``, ``weight``) in both directions for each product pair with a transition.

    Each visitor counts once per pair, weighted by the inverse square root of their number of pairs, so that a
    crawler traversing the whole catalogue doesn't obscure the graph's structure.
    """
    endpoints = least("from_product", "to_product").alias("low"), greatest(
        "from_product", "to_product"
    ).alias("high")
    pairs = materialize(
        transitions.select(visitor_col, *endpoints).distinct(), "moved-pairs"
    )
    visitor_weights = pairs.groupBy(visitor_col).agg(
        F.pow(count("*"), -0.5).alias("weight")
    )
    both_directions = stack(lit(2), "low", "high", "high", "low").alias(
        "node", "neighbour"
    )
    edge_weights = (
        lookup_join(pairs, visitor_weights, [visitor_col], "inner")
        .groupBy("low", "high")
        .agg(*sum_columns("weight"))
    )
    return edge_weights.select(both_directions, "weight")


def distinct_products(visits: DataFrame) -> DataFrame:
    return visits.where(known("product_id")).select("product_id").distinct()
