"""Tests for SimHash fingerprints and near-duplicate groups, checked against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    add_edge_case_rows,
    words,
)
from tests.support import make_df, collect_as_dict, task_figures
from visitloom.llm.queries import simhash_groups
from visitloom.llm.shuffles import in_cells, filter_candidate_buckets
from visitloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from visitloom.llm.tables import read_table
from visitloom.sources.scratch import materialize

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def reference_fingerprint(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_components(value for _, value in fingerprints)

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "settings",
    [SimHashConfig(cell_side=8, links_per_task=200), SimHashConfig(max_distance=4)],
)
def test_fingerprint_components_match_brute_force(spark, settings):
    rng = random.Random(3)
    values = [0, 2**64 - 1, 2**63]
    values += [rng.getrandbits(64) for _ in range(60)]
    for _ in range(900):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    # Skew one anchor with fingerprints that share their lower 32 bits but have random upper bits.
    values += [rng.getrandbits(12) << 40 | 77 for _ in range(60)]
    groups = reference_components(values, settings.max_distance)
    roots = {signed(value): min(map(signed, group)) for value, group in groups.items()}
    actual = find_fingerprint_components(
        make_df(spark, "fingerprint long", [(value,) for value in roots]), settings
    )
    assert collect_as_dict(actual, "node", "root") == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.fixture(scope="module")
def rows():
    original = random_sentence(1, 900)
    texts = [
        original,
        original.upper(),
        f"{original} more",
        random_sentence(2, 900),
        random_sentence(3, 70_000),
        "a b c d",
        "A  b\nc D",
    ]
    return add_edge_case_rows(
        [(10 - index, text) for index, text in enumerate(texts)]
    ) + [(None, "without any id")]


def test_edge_case_groups_match_reference(spark, rows):
    groups = find_near_duplicate_groups(
        make_docs_df(spark, rows, clashing=["fingerprint", "doc", "row_id"])
    )
    expected = [
        (doc_id, signed(value), component)
        for doc_id, value, component in reference_groups(rows)
    ]
    assert count_rows(groups, *groups.columns) == count_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(
        make_docs_df(spark, rows + rows[3:4], clashing=["doc", "fingerprint"])
    )
    expected = [8, 7, 6, 4, 9, 9000, *range(9003, 9008), None]
    assert count_rows(deduplicated, "doc_id", "doc", "fingerprint") == count_rows(
        (doc_id, "extra", "extra") for doc_id in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, shop_dir):
    rows = read_table(spark, shop_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_groups(rows)
    ]
    assert count_rows(
        simhash_groups(spark, shop_dir), "doc_id", "fingerprint", "component_id"
    ) == count_rows(expected)


def test_skewed_bucket_splits_into_small_cells_covering_each_pair_once(spark):
    entries = spark.range(600).select(
        "id", lit(1).alias("bucket"), (col("id") < 200).alias("is_host")
    )
    left, right = in_cells(filter_candidate_buckets(entries, "id"), "id", side=50)
    cell_sizes = [
        collect_as_dict(side.groupBy("cell").count(), "cell", "count")
        for side in (left, right)
    ]
    assert max(*cell_sizes[0].values(), *cell_sizes[1].values()) < 80
    assert (
        sum(n_left * cell_sizes[1][cell] for cell, n_left in cell_sizes[0].items())
        == 200 * 600
    )


def test_does_not_collect_anchor_entries_to_driver(spark):
    fingerprints = materialize(
        spark.range(20_000).select(xxhash64("id").alias("fingerprint")), "fingerprints"
    )
    with task_figures(spark, lambda metrics: metrics.resultSize()) as result_sizes:
        assert find_fingerprint_components(fingerprints).isEmpty()
    assert max(map(sum, result_sizes)) < 500_000
