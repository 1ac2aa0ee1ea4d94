"""Dense product embeddings, in which products visited in the same contexts have similar vectors.

Word2Vec implicitly factorises the pointwise mutual information of items and contexts (Levy and Goldberg, 2014),
but holds the whole model in each task. Here that matrix stays a DataFrame. Every product starts with a random vector
and is then averaged with its neighbours a few times, which is a random projection of the matrix's powers (Chen et
al., 2019). Each iteration is one join and one aggregation, and the vectors are never collected on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    log,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from visitloom.operators.joins import lookup_join
from visitloom.sources.scratch import materialize

# Self-loop weight relative to a product's total edge weight. Without it, a pair would just swap vectors.
SELF_WEIGHT = 0.5


def embed_products(
    products: DataFrame, edges: DataFrame, dimensions: int = 32, iterations: int = 4
) -> DataFrame:
    """Compute a unit-length ``embedding`` per product. Products without edges keep their random initial vector."""
    edges = materialize(
        _weight_links_by_ppmi(materialize(edges, "product-links")), "link-information"
    )
    nodes = products.select(col("product_id").alias("node")).unionByName(
        edges, allowMissingColumns=True
    )
    self_loop_weight = coalesce(SELF_WEIGHT * F.sum("weight"), lit(1.0)).alias("weight")
    self_loops = materialize(
        nodes.groupBy("node").agg(col("node").alias("neighbour"), self_loop_weight),
        "self-links",
    )
    adjacency = edges.unionByName(self_loops)

    def random_component(index: Column) -> Column:
        return xxhash64(index, "node") / float(2**63)

    initial_vector = transform(sequence(lit(1), lit(dimensions)), random_component)
    weighted_sum = array(
        *(F.sum(col("weight") * col("vector")[index]) for index in range(dimensions))
    )
    vectors = _normalize_vectors(
        self_loops.select("node", initial_vector.alias("vector"))
    )
    for _ in range(iterations):
        neighbour_vectors = lookup_join(
            adjacency, vectors.toDF("neighbour", "vector"), ["neighbour"], "inner"
        )
        vectors = materialize(
            _normalize_vectors(
                neighbour_vectors.groupBy("node").agg(weighted_sum.alias("vector"))
            ),
            "vectors",
        )
    return vectors.select(
        col("node").alias("product_id"),
        col("vector").cast("array<float>").alias("embedding"),
    )


def _weight_links_by_ppmi(edges: DataFrame) -> DataFrame:
    """Weight edges by positive pointwise mutual information (PPMI), which downweights popular products."""
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1.0
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    edges_with_degrees = lookup_join(
        lookup_join(edges, degrees, ["node"], "inner"),
        degrees.toDF("neighbour", "other"),
        ["neighbour"],
        "inner",
    )
    pmi = log(col("weight") * total_weight / (col("degree") * col("other")))
    return edges_with_degrees.where(pmi > 0).select(
        "node", "neighbour", (col("weight") * pmi).alias("weight")
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    norms = array_repeat(norm, size("vector"))
    return vectors.withColumn(
        "vector", zip_with("vector", norms, lambda x, divisor: x / divisor)
    )
