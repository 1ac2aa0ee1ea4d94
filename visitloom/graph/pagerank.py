"""PageRank centrality on the product transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from visitloom.functions.columns import sum_if
from visitloom.sources.scratch import materialize

ITERATIONS_PER_CHECK = 8


def pagerank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every product in a table of transition probabilities.

    Sinks (products with no outgoing edges) redistribute their score uniformly, like a random restart, so they only
    affect the base score that every product receives. Any base score gives the right proportions; the scores are
    normalised to sum to 1 at the end. Iteration stops once no score changes by more than a third of ``tolerance``
    times the base score, which bounds the relative error of each score by ``tolerance``.
    """
    edges = materialize(
        transitions.select("from_product", "to_product", "probability"), "transitions"
    )
    products = (
        edges.unpivot([], ["from_product", "to_product"], "end", "product_id")
        .groupBy("product_id")
        .agg(bool_and(col("end") == "to_product").alias("is_sink"))
    )
    products = materialize(products, "products")
    # Zero-weight self-loops keep every product in the result and carry its score and sink flag to the next iteration.
    self_loops = products.select(
        col("product_id").alias("from_product"), "product_id", lit(0.0), "is_sink"
    )
    edges = edges.withColumn("is_sink", lit(None).cast("boolean")).union(self_loops)
    # All iterations between two convergence checks reuse this shuffle of the edges; only scores are reshuffled.
    edges = edges.repartition(
        int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "from_product"
    )

    scores = products.withColumn("score", lit(1.0))
    base_score = 1 - damping
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            scores = _run_iteration(edges, scores, damping, base_score)
        scores = materialize(scores, "scores")
        num_products, total_score, sink_score, max_delta = scores.agg(
            count("*"),
            F.sum("score"),
            sum_if(col("is_sink"), col("score")),
            F.max(F.abs("move")),
        ).first()
        if not num_products or max_delta <= base_score * tolerance / 3:
            return scores.select(
                "product_id", (col("score") / lit(total_score)).alias("score")
            )
        # Choosing the base score that preserves the total removes the slowest-converging error component.
        base_score = ((1 - damping) * total_score + damping * sink_score) / num_products


def _run_iteration(
    edges: DataFrame, scores: DataFrame, damping: float, base_score: float
) -> DataFrame:
    score = base_score + damping * F.sum(col("score") * col("probability"))
    previous_score = F.max(when(col("is_sink").isNotNull(), col("score")))
    # A shuffle hash join on the scores avoids sorting the much larger edge partitions.
    source_scores = scores.select(
        col("product_id").alias("from_product"), "score"
    ).hint("shuffle_hash")
    return (
        edges.join(source_scores, "from_product")
        .groupBy(col("to_product").alias("product_id"))
        .agg(
            score.alias("score"),
            (score - previous_score).alias("move"),
            bool_or("is_sink").alias("is_sink"),
        )
    )
