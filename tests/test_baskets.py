"""Tests for co-views, frequent itemsets and lookalikes against brute force, including crawler and duplicate baskets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tests.support import assert_same_rows, make_df, collect_as_dict, fetch_sql_rows
from visitloom.analytics.baskets import (
    MAX_MASKED_BASKETS,
    frequent_sets,
    pairs_within_groups,
    top_coviews,
)
from visitloom.analytics.lookalikes import MAX_ARRAY_ITEMS, find_lookalikes, signatures
from visitloom.analytics.queries import lookalike_audience
from visitloom.operators.sql import REPAIRED

CATALOGUE = ["", "é", *(f"p{index}" for index in range(38))]


def generate_baskets(n_users, n_crawlers, seed=5):
    """Generate small baskets skewed towards the first products, large crawler baskets and six identical baskets."""
    rng = random.Random(seed)
    popularity = [1 / (rank + 1) for rank in range(len(CATALOGUE))]
    baskets = {
        f"U{user}": set(rng.choices(CATALOGUE, popularity, k=rng.randint(1, 7)))
        for user in range(n_users)
    }
    baskets |= {
        f"crawler{index}": set(rng.sample(CATALOGUE, rng.randint(9, 30)))
        for index in range(n_crawlers)
    }
    return baskets | {f"copy{index}": {"p20", "p21", "p22"} for index in range(6)}


def make_items_df(spark, baskets):
    pairs = [(user, product) for user, basket in baskets.items() for product in basket]
    return make_df(spark, "user_id string, product_id string", pairs)


def generate_chained_crawler_baskets(count):
    """Generate large baskets that overlap only with neighbouring baskets."""
    return {
        f"crawler{index}": {f"q{index * 4 + offset}" for offset in range(9)}
        for index in range(count)
    }


@pytest.mark.parametrize(
    ("baskets", "max_masked"),
    [
        (generate_baskets(10, 4), MAX_MASKED_BASKETS),
        (generate_baskets(100, 73), 63),
        (
            generate_baskets(100, 150) | generate_chained_crawler_baskets(70),
            MAX_MASKED_BASKETS,
        ),
    ],
)
def test_coviews_stay_exact_when_large_baskets_are_masked(spark, baskets, max_masked):
    viewer_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for product in viewer_counts:
        coviewed = sorted(
            (-count, other)
            for (source, other), count in pair_counts.items()
            if source == product and count >= 2
        )
        for rank, (_, other) in enumerate(coviewed[:10], 1):
            n_coviews = pair_counts[product, other]
            expected.append(
                (
                    product,
                    rank,
                    other,
                    n_coviews,
                    n_coviews
                    / (viewer_counts[product] + viewer_counts[other] - n_coviews),
                )
            )
    assert_same_rows(
        top_coviews(
            make_items_df(spark, baskets), block_items=8, max_masked=max_masked
        ).collect(),
        expected,
    )


def test_large_basket_generates_each_unordered_pair_once(spark):
    pairs = pairs_within_groups(
        make_items_df(spark, {"U1": CATALOGUE}), "user_id", "product_id", 8
    ).collect()
    assert (
        len(pairs)
        == len({frozenset((pair.product_id, pair.other_product_id)) for pair in pairs})
        == 40 * 41 / 2
    )


def test_frequent_itemsets_match_brute_force(spark):
    baskets = generate_baskets(150, 5)
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(ids), len(ids), n_users, n_users / len(baskets))
        for ids, n_users in counts.items()
        if n_users >= 4
    ]
    assert {size for _, size, *_ in expected} == {2, 3, 4}
    assert_same_rows(
        frequent_sets(
            make_items_df(spark, baskets), Fraction(1, 50), min_users=2
        ).collect(),
        expected,
    )


def assert_finds_all_lookalikes(result, baskets, responders, min_similarity=0.25):
    def jaccard(user_a, user_b):
        return len(baskets[user_a] & baskets[user_b]) / len(
            baskets[user_a] | baskets[user_b]
        )

    eligible = {user for user, basket in baskets.items() if len(basket) >= 3}
    seed_users = eligible & responders
    expected = {
        user
        for user in eligible - seed_users
        if any(jaccard(user, seed_user) >= min_similarity for seed_user in seed_users)
    }
    matches = collect_as_dict(result, "user_id", "responder_id", "similarity")
    assert matches.keys() == expected
    for user, (responder, similarity) in matches.items():
        assert (
            responder in seed_users
            and min_similarity <= similarity == pytest.approx(jaccard(user, responder))
        )


@pytest.mark.parametrize(
    ("min_similarity", "max_listed"),
    [(0.25, MAX_ARRAY_ITEMS), (0.6, MAX_ARRAY_ITEMS), (0.5, 5)],
)
def test_finds_lookalikes_across_multiple_rounds_and_with_oversized_sets(
    spark, min_similarity, max_listed
):
    baskets = generate_baskets(300, 5)
    responders = {
        "copy0",
        "crawler0",
        "stranger",
        None,
        *(f"U{user}" for user in range(0, 300, 4)),
    }
    contacts = make_df(spark, "user_id string", [(user,) for user in responders] * 2)
    items = make_items_df(spark, baskets)
    result = find_lookalikes(
        items, contacts, min_similarity, block_responders=1, max_listed=max_listed
    )
    assert_finds_all_lookalikes(result, baskets, responders, min_similarity)


@pytest.mark.parametrize(("min_similarity", "min_products"), [(0.25, 3), (0.3, 1)])
def test_signatures_match_similar_sets_but_not_on_one_popular_product(
    spark, min_similarity, min_products
):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(2 * size), size))
        for size in range(min_products, 90)
        for _ in range(3)
    ]
    dissimilar_sets = [
        {1000 + 9 * index + offset for offset in range(5)} | {999}
        for index in range(20)
    ]
    rows = [
        (set_id, False, sorted(products))
        for set_id, products in enumerate(sets + dissimilar_sets)
    ]
    sets_df = make_df(
        spark, "set_id long, responded boolean, products array<long>", rows
    )
    signatures_by_set = defaultdict(set)
    for set_id, signature in (
        signatures(sets_df, min_similarity, min_products)
        .select("set_id", "signature")
        .collect()
    ):
        signatures_by_set[set_id].add(signature)
    for (id_a, a), (id_b, b) in combinations(enumerate(sets + dissimilar_sets), 2):
        if len(a & b) / len(a | b) >= min_similarity or b in dissimilar_sets:
            assert signatures_by_set[id_a].isdisjoint(signatures_by_set[id_b]) == (
                b in dissimilar_sets
            )


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir", "empty_dir"])
def test_lookalike_audience(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    baskets_sql = f"""WITH {REPAIRED} SELECT user_id, list(product_id) FROM repaired
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id"""
    baskets = {
        user: set(products) for user, products in fetch_sql_rows(data_dir, baskets_sql)
    }
    responders = {
        user
        for (user,) in fetch_sql_rows(
            data_dir, "SELECT user_id FROM campaign_contacts WHERE responded = 1"
        )
    }
    assert_finds_all_lookalikes(
        lookalike_audience(spark, data_dir), baskets, responders
    )
