"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import random

import pytest

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    add_edge_case_rows,
    words,
)
from tests.support import collect_as_dict
from visitloom.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
    count_duplicates_by_length,
)


def find_removed_word_indices(rows, window):
    """For each row, yield the indices of the words that deduplication should remove."""

    def iter_windows(doc_id, text):
        tokens = words(text)
        for start in range(len(tokens) - window + 1):
            yield tuple(tokens[start : start + window]), (
                doc_id is None,
                doc_id or 0,
                start,
            )

    first_positions = {}
    for ngram, position in (
        occurrence for row in rows for occurrence in iter_windows(*row)
    ):
        first_positions[ngram] = min(position, first_positions.get(ngram, position))
    for doc_id, text in rows:
        starts = [
            position[2]
            for ngram, position in iter_windows(doc_id, text)
            if first_positions[ngram] < position
        ]
        yield {start + offset for start in starts for offset in range(window)}


def reference_substring_dedup(rows, window):
    for (doc_id, text), removed in zip(rows, find_removed_word_indices(rows, window)):
        remaining_words = [
            word for index, word in enumerate(words(text)) if index not in removed
        ]
        yield doc_id, len(words(text)), len(removed), remaining_words


def assert_matches_brute_force(spark, rows, config):
    docs = make_docs_df(
        spark, rows, clashing=["doc", "n_words", "chunk", "start", "removed_spans"]
    )
    cleaned = remove_duplicate_substrings(docs, config).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.clean_text))
        for row in cleaned
    ]
    assert count_rows(actual) == count_rows(
        reference_substring_dedup(rows, config.window)
    )
    assert all(row.doc == row.chunk == "extra" for row in cleaned)


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(chunk_bytes=900, bucket_windows=150),
        SubstringDedupConfig(7, 2, chunk_bytes=5_000),
    ],
)
def test_random_shared_passages_match_brute_force(spark, repeats):
    rng = random.Random(repeats.window)
    source_words = words(random_sentence(1, 150, vocabulary=9))

    def generate_text():
        starts = rng.choices(range(len(source_words)), k=rng.randrange(4))
        tokens = [
            word
            for start in starts
            for word in [
                *source_words[start : start + rng.randrange(45)],
                f"é{rng.random()}",
            ]
        ]
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in tokens)

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(-40, 40), 80)]
    assert_matches_brute_force(
        spark,
        add_edge_case_rows([(100, random_sentence(2, 30)), (101, "la " * 70), *rows]),
        repeats,
    )


def test_handles_long_text_and_high_frequency_passage(spark):
    long_text = random_sentence(3, 120_000)
    passage = random_sentence(4, 55)
    rows = [
        (1, f"{long_text} {long_text[:5000]}"),
        *((doc_id, f"{doc_id} {passage}") for doc_id in range(2, 900)),
    ]
    assert_matches_brute_force(spark, rows, SubstringDedupConfig(chunk_bytes=20_000))


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    passage = random_sentence(5, 20)
    rows = [
        (1, f" {passage}"),
        (2, f"First\tline\n{passage} last\n\nline"),
        (3, passage.rpartition(" ")[0]),
    ]
    cleaned = collect_as_dict(
        remove_duplicate_substrings(make_docs_df(spark, rows)),
        "doc_id",
        "clean_text",
        "removed_spans",
    )
    assert cleaned == {
        1: (rows[0][1], []),
        2: ("First\tline\nlast\n\nline", [(2, 22)]),
        3: (rows[2][1], []),
    }


def test_window_size_doubles_until_no_duplicates_remain(spark):
    passage = random_sentence(8, 19)
    rows = add_edge_case_rows(
        [
            (1, f"{passage} end"),
            (2, f"new {passage} {passage[:30]}"),
            (3, random_sentence(9, 9)),
            (4, "la " * 11),
        ]
    )
    spans = count_duplicates_by_length(
        make_docs_df(spark, rows, clashing=["window", "id"]),
        SubstringDedupConfig(4, 4, chunk_bytes=200),
    ).collect()
    actual = {
        (span.doc_id, span.window, index)
        for span in spans
        for index in range(span.start, span.stop)
    }
    assert {span.window for span in spans} == {4, 8, 16}
    assert actual == {
        (doc_id, window, index)
        for window in (4, 8, 16, 32)
        for (doc_id, _), removed in zip(rows, find_removed_word_indices(rows, window))
        for index in removed
    }


def test_empty_input_returns_no_duplicate_spans(spark):
    spans = count_duplicates_by_length(make_docs_df(spark, []))
    assert (
        spans.columns == ["doc_id", "window", "start", "stop"] and spans.collect() == []
    )


def test_config_rejects_zero_first_window():
    with pytest.raises(ValueError):
        SubstringDedupConfig(first_window=0)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, " ")],
        [(1, random_sentence(6, 50)), (2, random_sentence(7, 50))],
    ],
)
def test_window_doubling_stops_when_no_candidates_remain(spark, rows):
    assert_matches_brute_force(spark, rows, SubstringDedupConfig())
