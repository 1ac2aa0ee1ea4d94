"""Tests for the quality rules on synthetic web text, checked against a reference implementation and labels."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    uses_python_worker,
    add_edge_case_rows,
    words,
)
from tests.support import collect_as_dict
from visitloom.llm.quality_rules import QualityRules, assess_quality
from visitloom.llm.queries import quality_verdicts

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é\n", "#|\t", "\n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += ["a " * n for n in range(4, 12)] + [
        "a b c d x a b c d y",
        random_sentence(1, 150_000, 12),
        "same " * 100_000,
    ]
    rows = add_edge_case_rows(list(enumerate(texts)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert count_rows(
        assess_quality(make_docs_df(spark, rows)), "doc_id", *METRIC_COLUMNS
    ) == count_rows(expected)


def test_each_rule_removes_only_matching_lines(spark):
    violations = {
        "Home | News | Shop | Contact": "navigation",
        "Start > Garden > Tools > Spades.": "navigation",
        "« Read more »": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading without any mark": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "free### money$$$ here***.": "punctuation",
        'She asked: "Is it true?"': None,
        "これは文です。": None,
        "It costs 5$ | roughly. A cut-off sentence may follow": None,
        f"{random_sentence(2, 40)} We discussed the privacy policy.": None,
        " \r": None,
    }
    body = random_sentence(3, 60)
    assessed = assess_quality(
        make_docs_df(
            spark,
            [(doc_id, f"{body}\n{line}") for doc_id, line in enumerate(violations)],
        )
    )
    rules = ["boilerplate", "navigation", "punctuation"]
    actual = collect_as_dict(
        assessed, "doc_id", "clean_text", "kept", *(f"n_{rule}_lines" for rule in rules)
    )
    for doc_id, (line, violation) in enumerate(violations.items()):
        assert actual[doc_id] == (
            body if violation else f"{body}\n{line}",
            True,
            *(int(violation == rule) for rule in rules),
        )


@pytest.mark.parametrize(
    ("percent", "kept"), [(30, {30: True, 31: False}), (50, {30: True, 31: True})]
)
def test_rejects_documents_exceeding_max_lost_percent(spark, percent, kept):
    rows = [
        (
            n_removed,
            f"{random_sentence(4, 100 - n_removed)}\n{random_sentence(5, n_removed)[:-1]}",
        )
        for n_removed in (30, 31)
    ]
    assert (
        collect_as_dict(
            assess_quality(
                make_docs_df(spark, rows), QualityRules(max_lost_percent=percent)
            ),
            "doc_id",
            "kept",
        )
        == kept
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    (row,) = assess_quality(
        make_docs_df(spark, [(1, None)], clashing=["kept", "n_words", "record", "a.b"])
    ).collect()
    assert (row.kept, row.n_words, row.clean_text, row.record, row["a.b"]) == (
        False,
        0,
        "",
        "extra",
        "extra",
    )
    assert assess_quality(make_docs_df(spark, [])).collect() == []


def test_verdicts_match_labels_without_python_workers(spark, shop_dir):
    verdicts = quality_verdicts(spark, shop_dir)
    labelled = verdicts.where("NOT base_failed").join(
        spark.read.parquet(f"{shop_dir}/labels.parquet"), "doc_id"
    )
    confusion = count_rows(labelled, "quality", "kept")
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 9 * confusion[0, True]
    )
    assert not uses_python_worker(verdicts)
