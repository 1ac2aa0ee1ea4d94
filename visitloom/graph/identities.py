"""Identity resolution: cluster the users and clients transitively linked by sign-ins, such as households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from visitloom.config import RunConfig
from visitloom.functions.columns import known
from visitloom.operators.features import build_account_features
from visitloom.operators.joins import lookup_join, salted_lookup_join
from visitloom.sources.scratch import materialize


def cluster_identities(logs: DataFrame) -> DataFrame:
    """Return one row per linked user or client, with its cluster's id (the smallest user id) and member counts."""
    sign_ins = (
        logs.select("web_client_id", "user_id")
        .where(known("web_client_id", "user_id"))
        .distinct()
    )
    sign_ins = materialize(sign_ins, "sign-ins")
    # Represent each client by its smallest user id, so only shared clients produce edges to iterate on.
    client_owners = sign_ins.groupBy("web_client_id").agg(
        F.min("user_id").alias("owner")
    )
    user_edges = lookup_join(
        sign_ins, client_owners, ["web_client_id"], "inner"
    ).select("user_id", "owner")
    users = sign_ins.select(
        lit("user").alias("member_kind"), col("user_id").alias("member_id"), "user_id"
    ).distinct()
    members = users.union(
        client_owners.select(lit("client"), "web_client_id", "owner")
    ).withColumnRenamed("user_id", "node")
    assignments = lookup_join(members, connected_components(user_edges), ["node"])
    assignments = assignments.select(
        "member_kind", "member_id", coalesce("root", "node").alias("cluster_id")
    )
    assignments = materialize(assignments, "cluster-members")
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count_if(col("member_kind") == "user").alias("cluster_users"),
        count_if(col("member_kind") == "client").alias("cluster_clients"),
    )
    return lookup_join(assignments, cluster_sizes, ["cluster_id"], "inner")


def features_per_identity(
    accounts: DataFrame, visits: DataFrame, members: DataFrame, config: RunConfig
) -> DataFrame:
    """Compute the eight features per cluster in ``members``, treating it as one account with its earliest signup day.

    Visits are attributed to their user's cluster. Anonymous visits, which per-user features exclude, are
    attributed to their client's cluster.
    """
    join_keys = ["member_kind", "member_id"]
    clusters = members.select(*join_keys, "cluster_id")
    identities = (
        clusters.where(col("member_kind") == "user")
        .join(accounts, col("member_id") == col("user_id"), "left")
        .groupBy(col("cluster_id").alias("user_id"))
        .agg(F.min("signup_day").alias("signup_day"))
    )
    member_cols = {
        "member_kind": when(known("user_id"), "user").otherwise("client"),
        "member_id": coalesce("user_id", "web_client_id"),
    }
    attributed_visits = salted_lookup_join(
        visits.withColumns(member_cols), clusters, join_keys, "inner"
    )
    attributed_visits = attributed_visits.withColumn("user_id", col("cluster_id"))
    return build_account_features(
        identities, attributed_visits, config
    ).withColumnRenamed("user_id", "cluster_id")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Uses the large-star and small-star steps of Kiveris et al. (2014). The number of edges never grows, no
    neighbourhood is collected, and a chain of length n takes about log n iterations.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = materialize(
        pairs.select(*endpoints).where(col("node") != col("root")).distinct(),
        "component-edges",
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
    return edges


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = lookup_join(edges, _smallest_neighbours(edges, "root"), ["root"])
    return edges_with_min.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    edges_with_min = lookup_join(
        edges, _smallest_neighbours(edges, "node"), ["node"], "inner"
    )
    return edges_with_min.select(
        child.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        bool_or(col("role") == "node").alias("has_root"), count("*").alias("edges")
    )
    return node_stats.where(col("has_root") & (col("edges") > 1)).isEmpty()
