"""Test the graph jobs against reference solutions and on graphs with known structure."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.awkward_data import write_tables
from tests.support import (
    at,
    make_df,
    make_hit,
    collect_as_dict,
    run_queries_concurrently,
    fetch_sql_rows,
)
from visitloom.analytics.sql import PRODUCT_TRANSITIONS
from visitloom.graph import queries
from visitloom.graph.communities import find_communities
from visitloom.graph.identities import connected_components
from visitloom.graph.pagerank import pagerank

FAMILIES, FAMILY_SIZE = 6, 8


@pytest.fixture(scope="module")
def result_of(spark, shop_dir, family_dir, awkward_dir, empty_dir):
    jobs = [
        queries.product_pagerank,
        queries.product_communities,
        queries.product_embeddings,
    ]
    return run_queries_concurrently(
        spark, jobs, [shop_dir, family_dir, awkward_dir, empty_dir]
    )


def solve_pagerank(transitions, damping=0.85):
    products = sorted(
        {product for *endpoints, _ in transitions for product in endpoints}
    )
    n_products = len(products)
    transition_matrix = np.zeros((n_products, n_products))
    for source, target, probability in transitions:
        transition_matrix[products.index(target), products.index(source)] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / max(n_products, 1)
    return dict(
        zip(
            products,
            np.linalg.solve(
                np.eye(n_products) - damping * transition_matrix,
                np.ones(n_products) * (1 - damping),
            )
            / n_products,
        )
    )


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir", "empty_dir"])
def test_pagerank_matches_linear_system_solution(result_of, request, folder):
    data_dir = request.getfixturevalue(folder)
    transitions = fetch_sql_rows(
        data_dir,
        f"SELECT from_product, to_product, probability FROM ({PRODUCT_TRANSITIONS})",
    )
    scores = collect_as_dict(
        result_of(queries.product_pagerank, data_dir), "product_id", "score"
    )
    assert scores == pytest.approx(solve_pagerank(transitions), rel=1e-4)


def test_pagerank_handles_long_chain_spider_trap_and_dangling_node(spark):
    chain = [(f"p{i}", f"p{i + 1}", 1.0) for i in range(30)]
    transitions = [
        *chain,
        ("p30", "trap", 0.5),
        ("p30", "", 0.5),
        ("trap", "trap2", 1.0),
        ("trap2", "trap", 1.0),
    ]
    edges_df = make_df(
        spark, "from_product string, to_product string, probability double", transitions
    )
    assert collect_as_dict(pagerank(edges_df), "product_id", "score") == pytest.approx(
        solve_pagerank(transitions), rel=1e-4
    )


def test_connected_components_on_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(1000, 2000), 300)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(100)), (7000, 7000)]
    roots = collect_as_dict(
        connected_components(make_df(spark, "a long, b long", edges)), "node", "root"
    )
    assert roots == dict.fromkeys(sorted(chain)[1:], min(chain)) | dict.fromkeys(
        range(1, 100), 0
    )


@pytest.fixture(scope="module")
def family_dir(tmp_path_factory):
    """Write synthetic logs: visitors who mostly browse one family, a cross-family crawler and an isolated product."""
    rng, paths = random.Random(3), {}

    def sample_product(family):
        return f"Family{family}-{rng.randrange(FAMILY_SIZE)}"

    for client in range(240):
        families = [
            client % FAMILIES if rng.random() < 0.93 else rng.randrange(FAMILIES)
            for _ in range(8)
        ]
        paths[f"W{client}"] = [sample_product(family) for family in families]
    paths["crawler"] = [sample_product(rng.randrange(FAMILIES)) for _ in range(1000)]
    paths |= {"lost": ["Alone", None], None: ["Alone"]}
    visits = [
        (client, position, product_id)
        for client, path in paths.items()
        for position, product_id in enumerate(path)
    ]
    logs = [
        make_hit(
            log_id,
            str(at("2018-05-10") + timedelta(minutes=position)),
            client,
            product=product_id,
        )
        for log_id, (client, position, product_id) in enumerate(visits)
    ]
    return write_tables(tmp_path_factory.mktemp("families"), visitor_logs=logs)


def test_communities_recover_ground_truth_families(result_of, family_dir):
    families = collect_as_dict(
        result_of(queries.product_communities, family_dir),
        "product_id",
        "family_id",
        "family_size",
    )
    assert families.pop("alone") == ("alone", 1)
    assert len(families) == FAMILIES * FAMILY_SIZE
    assert families == {
        product: (f"{product[:-1]}0", FAMILY_SIZE) for product in families
    }


def test_community_detection_raises_when_not_converged(spark):
    edges_df = make_df(
        spark,
        "node string, neighbour string, weight double",
        [("a", "b", 1.0), ("b", "a", 1.0)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        find_communities(edges_df, max_passes=1)


def test_nearest_embeddings_belong_to_the_same_family(result_of, family_dir):
    vectors = collect_as_dict(
        result_of(queries.product_embeddings, family_dir), "product_id", "embedding"
    )
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )
    products = sorted(vectors.keys() - {"alone"})
    assert len(products) == FAMILIES * FAMILY_SIZE
    for product in products:
        nearest = max(
            set(products) - {product},
            key=lambda candidate: np.dot(vectors[product], vectors[candidate]),
        )
        assert nearest[:-1] == product[:-1]


@pytest.mark.parametrize(
    "query", [queries.product_communities, queries.product_embeddings]
)
@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir", "empty_dir"])
def test_returns_one_row_per_product(result_of, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    products = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT lower(product_id) FROM visitor_logs WHERE product_id IS NOT NULL",
    )
    rows = result_of(query, data_dir).collect()
    assert sorted((row.product_id,) for row in rows) == sorted(products)
    assert all(row[1] is not None for row in rows)
