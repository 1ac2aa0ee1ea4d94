"""Test greedy string tiling against brute force, and detection of synthetic benchmark items injected into documents."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    add_edge_case_rows,
)
from tests.support import make_df
from visitloom.llm.decontamination import (
    OverlapConfig,
    benchmark_matches,
    flag_contaminated,
)
from visitloom.llm.queries import benchmark_contamination
from visitloom.llm.tables import read_table
from visitloom.llm.tiling import find_greedy_tiles

ITEMS_SCHEMA = "item_id long, text string"
TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=30)


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(item_start, text_start):
        pairs = zip(item[item_start:], text[text_start:])
        return next(
            n
            for n, (left, right) in enumerate([*pairs, (None, None)])
            if left is None or left != right
        )

    while True:
        candidates = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        neg_length, item_start, text_start = min(candidates, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, text_start, -neg_length))


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    assert find_greedy_tiles(item, text, min_match) == reference_tiles(
        item, text, min_match
    )


def test_seed_join_finds_all_matches_across_blocks(spark):
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abcd", k=rng.randrange(size)) for _ in range(n)]
        for n, size in [(12, 20), (40, 50)]
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            lengths = [length for _, _, length in reference_tiles(item, text, 3)]
            if lengths and sum(lengths) / len(item) >= 0.6:
                expected.append(
                    (doc_id, item_id, sum(lengths) / len(item), len(lengths))
                )
    docs = make_docs_df(spark, list(enumerate(map(" ".join, texts))))
    matches_df = benchmark_matches(
        docs,
        make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        OverlapConfig(3, 0.6, 90),
    )
    assert len(expected) > 20 and count_rows(
        matches_df, *matches_df.columns
    ) == count_rows(expected)


def test_flags_reordered_and_reformatted_items_but_not_clean_documents(spark):
    first, second, third, fourth = (random_sentence(seed, 10) for seed in range(4))
    item = f"{first} {second} {third} {fourth}"
    leak_coverage = {
        f"{random_sentence(5, 100_000)} {item}": 1.0,
        f"{fourth} and {second}\n{random_sentence(6, 30)} {third} then {first}": 1.0,
        item.upper().replace(" ", ", — “"): 1.0,
        f"{first} {second.replace(second.split()[4], 'changed')} {third}": 29 / 40,
    }
    clean_texts = [
        f"{first} {first} {first} {first}",
        " ".join(reversed(item.split())),
        random_sentence(7, 200),
    ]
    rows = add_edge_case_rows(list(enumerate([*leak_coverage, *clean_texts])))
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (8, item),
            (7, item),
            (7, item),
            (1, None),
            (2, ""),
            (3, "word"),
            (None, "x y"),
        ],
    )
    flagged_df = flag_contaminated(
        make_docs_df(spark, rows, clashing=["item_id", "doc", "contaminated"]),
        benchmark_df,
    )
    expected = [
        (
            (True, 2, 7, leak_coverage[text])
            if text in leak_coverage
            else (False, 0, None, None)
        )
        for _, text in rows
    ]
    columns = ["doc_id", "contaminated", "n_items", "item_id", "coverage"]
    assert count_rows(flagged_df, *columns) == count_rows(
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    )


def test_large_benchmark_gives_same_matches_in_at_most_two_corpus_scans(
    spark, tiny_slices
):
    items = [
        (i, f"{random_sentence('shared', 5)} {random_sentence(i, 12)}")
        for i in range(6)
    ]
    texts = [
        f"{random_sentence(100 + i, 9)} {items[i % 6][1][: 30 + i]}" for i in range(90)
    ]
    rows = add_edge_case_rows(list(enumerate(reversed(texts))))
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [*items, items[0], (None, items[1][1]), (7, None), (8, "word")],
    )
    docs = make_docs_df(spark, rows)
    n_rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    matches_df = benchmark_matches(
        docs.mapInArrow(track_rows_read, docs.schema),
        benchmark_df,
        OverlapConfig(block_bytes=100),
    )
    expected = count_rows(benchmark_matches(docs, benchmark_df), *matches_df.columns)
    assert (
        len(expected) > 30 and count_rows(matches_df, *matches_df.columns) == expected
    )
    assert n_rows_read.value <= 2 * len(rows)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    text = random_sentence(1, 20)
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, text)])
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_docs_df(spark, [(1, text)]), make_df(spark, ITEMS_SCHEMA, [])
        )
        .first()
        .contaminated
    )


def test_flags_all_sample_documents_containing_a_benchmark_item(spark, shop_dir):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, shop_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in read_table(spark, shop_dir, "documents").collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, shop_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < len(texts) / 10
    )
