"""Community detection for product families: groups with more internal transitions than expected by chance.

Uses modularity-based label propagation (Barber and Clark, 2009). Each product starts in its own community and
repeatedly moves to the neighbouring one with the highest modularity gain. Communities are deliberately not merged
afterwards: in a large catalogue, modularity's resolution limit would combine small, unrelated families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, when, xxhash64

from visitloom.functions.columns import best, sum_if, sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.sources.scratch import materialize

# Iteration stops when at most this fraction of the products could improve modularity by changing community.
CONVERGENCE_THRESHOLD = 0.02

# Convergence typically takes about ten passes. This limit only guards against graphs that never converge.
MAX_PASSES = 200


def find_families(
    products: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return each product's ``family_id`` (the family's smallest product id), ``family_size`` and ``inside_share``.

    ``inside_share`` is the fraction of the product's edge weight within its family; a product without edges forms
    a singleton family with a null share. A higher ``resolution`` gives smaller families.
    """
    edges = materialize(edges, "product-links")
    communities = find_communities(edges, resolution)
    labelled_edges = lookup_join(edges, communities, ["node"], "inner")
    labelled_edges = lookup_join(
        labelled_edges, communities.toDF("neighbour", "other"), ["neighbour"], "inner"
    )
    inside_share = sum_if(col("community") == col("other"), col("weight")) / F.sum(
        "weight"
    )
    members = labelled_edges.groupBy("node", "community").agg(
        inside_share.alias("inside_share")
    )
    families = communities.groupBy("community").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    product_families = lookup_join(
        members, families, ["community"], "inner"
    ).withColumnRenamed("node", "product_id")
    return products.join(product_families, "product_id", "left").select(
        "product_id",
        coalesce("first", "product_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
        "inside_share",
    )


def find_communities(
    edges: DataFrame, resolution: float = 1.0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Assign each ``node`` a ``community``. Raise ``RuntimeError`` if not converged within ``max_passes``."""
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1.0
    state = edges.groupBy("node").agg(
        col("node").alias("community"), F.sum("weight").alias("degree")
    )
    for pass_index in range(max_passes):
        # Update only a subset of nodes per pass; updating all at once would make neighbours' labels oscillate.
        skip_update = pmod(xxhash64(lit(pass_index), "node"), lit(3)) == 0
        best_communities = _select_best_communities(
            edges, state, resolution / total_weight
        )
        state = best_communities.select(
            "node",
            when(skip_update, col("community"))
            .otherwise(col("wish"))
            .alias("community"),
            "degree",
            (col("wish") != col("community")).cast("int").alias("restless"),
        )
        state = materialize(state, "communities")
        if (state.agg(avg("restless")).first()[0] or 0) <= CONVERGENCE_THRESHOLD:
            return state.select("node", "community")
    raise RuntimeError(f"the communities have not settled after {max_passes} passes")


def _select_best_communities(
    edges: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add a ``wish`` column: each node's current or neighbouring community with the highest modularity gain."""
    targets = state.select(
        col("node").alias("neighbour"), col("community").alias("target")
    )
    candidates = (
        lookup_join(
            edges.where(col("node") != col("neighbour")),
            targets,
            ["neighbour"],
            "inner",
        )
        .select("node", "target", "weight")
        .union(state.select("node", "community", lit(0.0)))
        .groupBy("node", "target")
        .agg(*sum_columns("weight"))
    )
    volumes = state.groupBy(col("community").alias("target")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = (col("target") == col("community")).cast("int")
    gain = col("weight") - penalty * col("degree") * (
        col("volume") - is_current * col("degree")
    )
    # Floating-point sums depend on summation order; cast to float so that rounding error doesn't break ties.
    best_community = best(
        col("target"), gain.cast("float"), is_current, where=lit(True)
    )
    scored = lookup_join(
        lookup_join(candidates, volumes, ["target"], "inner"), state, ["node"], "inner"
    )
    return scored.groupBy("node", "community", "degree").agg(
        best_community.alias("wish")
    )
