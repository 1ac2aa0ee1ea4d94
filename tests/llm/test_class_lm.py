"""Test class-based language model scores against reference formulas, and word clustering on a synthetic grammar."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_docs_df, random_sentence, add_edge_case_rows, words
from tests.support import assert_same_rows
from visitloom.llm.batches import ship_package
from visitloom.llm.class_lm import ModelConfig, score, train
from visitloom.llm.queries import language_model_scores
from visitloom.llm.tables import read_table
from visitloom.llm.word_classes import (
    SHARDS,
    compute_class_gains,
    learn_classes,
    log_likelihood,
    iter_neighbour_entries,
    build_neighbour_table,
)

END_TOKEN = ""
PARTS_OF_SPEECH = [
    [f"{part}{i}" for i in range(8)] for part in ("article", "noun", "verb")
]
MODEL_CONFIG = ModelConfig(n_classes=6, ending_groups=5, sweeps=3, broadcast_words=26)


def tokens(text):
    return [word.encode().lower().decode() for word in words(text)] + [END_TOKEN]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def get_token_class(model, token):
    return (
        0
        if token == END_TOKEN
        else model.classes[model.lexicon.value.look_up(pa.array([token]))[0][0]]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sentences = [
        " ".join(rng.choice(part) for part in PARTS_OF_SPEECH * rng.randint(1, 5))
        for _ in range(300)
    ]
    return add_edge_case_rows(list(enumerate([*sentences, "x" * 100])))


@pytest.fixture(scope="module")
def model(spark, rows):
    return train(make_docs_df(spark, rows), MODEL_CONFIG)


def test_no_class_mixes_parts_of_speech(model):
    classes = [
        {get_token_class(model, word) for word in part} for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_frequent_words_are_clustered_individually(spark):
    vocabulary = [f"w{i}" for i in range(21_000)]
    model = train(
        make_docs_df(spark, list(enumerate([" ".join(vocabulary)] * 10))),
        ModelConfig(sweeps=0),
    )
    unit_ids, _ = model.lexicon.value.look_up(pa.array(vocabulary))
    assert len(set(unit_ids)) == len(vocabulary)


def test_joined_and_broadcast_vocabularies_give_same_classes_and_scores(
    spark, rows, settings
):
    docs = make_docs_df(spark, [*rows, (600, f"noun1 {'y' * 100} " * 10)])
    config = replace(MODEL_CONFIG, sweeps=1)
    broadcast_model = train(
        docs, replace(config, broadcast_words=1000, max_word_bytes=100)
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    join_model = train(docs, replace(config, broadcast_words=5))
    assert len(join_model.lexicon.value.words) == 5
    assert sorted(row.rank for row in join_model.word_ranks.collect()) == list(
        range(25)
    )
    assert np.array_equal(join_model.classes, broadcast_model.classes)
    assert_same_rows(
        score(docs, join_model).collect(), score(docs, broadcast_model).collect()
    )


def test_clustering_scales_to_one_million_words(spark):
    def extract_bigrams(batches):
        return (
            (999_999 - ids * 997, 999_999 - (ids + 1) % 1000 * 997)
            for ids in (b[0].to_numpy() for b in batches)
        )

    ship_package(spark)
    classes, transitions = learn_classes(
        spark.range(1000, numPartitions=2), extract_bigrams, 1_000_000, 48, 1
    )
    ((left_ids, right_ids),) = extract_bigrams(
        [pa.record_batch({"id": np.arange(1000)})]
    )
    expected = np.zeros((48, 48))
    np.add.at(expected, (classes[left_ids], classes[right_ids]), 1)
    assert np.array_equal(transitions, expected)


def test_each_shard_contains_successors_and_predecessors_of_its_words(spark):
    def extract_bigrams(batches):
        return (
            (ids % 300, ids * ids % 291)
            for ids in (batch["id"].to_numpy() for batch in batches)
        )

    ship_package(spark)
    table = build_neighbour_table(
        spark.range(100_000, numPartitions=3), extract_bigrams, 300
    ).toArrow()
    blocks = list(iter_neighbour_entries(table.to_batches(), 300))
    bigrams = [(i % 300, i * i % 291) for i in range(100_000)]
    expected = Counter(
        entry
        for left, right in bigrams
        for entry in [(left, 0, right), (right, 1, left)]
    )
    assert {
        tuple(entry): count for block in blocks for *entry, count in zip(*block)
    } == expected
    assert sorted(
        shard for block in blocks for shard in set(block[0] % SHARDS)
    ) == list(range(SHARDS))


def test_scores_match_reference_formulas(spark, rows, model):
    eval_rows = [
        *rows,
        (500, "noun1 UNSEEN Noun1 word"),
        (501, random_sentence(1, 60_000, 300)),
    ]
    classes = {
        token: get_token_class(model, token)
        for token in {token for _, text in eval_rows for token in tokens(text)}
    }
    token_counts = Counter(token for _, text in rows for token in tokens(text))
    transition_counts = Counter(
        pair
        for _, text in rows
        for pair in pairwise(map(classes.get, [END_TOKEN, *tokens(text)]))
    )
    tokens_per_class = Counter(map(classes.get, token_counts.elements()))
    words_per_class = Counter(map(classes.get, token_counts))

    def log_probability(prev_token, token):
        prev_class = classes[prev_token]
        token_class = classes[token]
        transition_prob = (transition_counts[prev_class, token_class] + 1) / (
            tokens_per_class[prev_class] + MODEL_CONFIG.n_classes
        )
        return math.log10(
            transition_prob
            * (token_counts[token] + 1)
            / (tokens_per_class[token_class] + words_per_class[token_class] + 1)
        )

    expected = []
    for (doc_id, text), baseline in zip(
        eval_rows,
        reference_unigram_scores(
            [text for _, text in rows], [text for _, text in eval_rows]
        ),
    ):
        log_prob = sum(
            log_probability(*pair) for pair in pairwise([END_TOKEN, *tokens(text)])
        )
        expected.append(
            (doc_id, "extra", *baseline, log_prob, 10 ** (-log_prob / baseline[0]))
        )
    docs = make_docs_df(spark, eval_rows, clashing=["score", "row_id"])
    assert_same_rows(
        score(docs, model, keep=["doc_id", "score", "row_id"]).collect(), expected
    )


def test_class_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(1)
    token_ids = rng.integers(0, 6, 400)
    classes = np.array([0, 1, 2, 3, 1, 2])

    def count_transitions(predicate):
        counts = np.zeros((4, 4))
        for left, right in zip(token_ids, np.roll(token_ids, -1)):
            counts[classes[left], classes[right]] += predicate(left, right)
        return counts

    successor_counts = count_transitions(lambda left, right: left == 5 != right).sum(
        axis=0
    )
    predecessor_counts = count_transitions(lambda left, right: left != 5 == right).sum(
        axis=1
    )
    n_self_loops = count_transitions(lambda *pair: pair == (5, 5)).sum()
    other_counts = count_transitions(lambda *pair: 5 not in pair)
    likelihoods = []
    for classes[5] in range(4):
        likelihoods.append(log_likelihood(count_transitions(lambda *_: 1)))
    assert np.diff(
        compute_class_gains(
            other_counts, successor_counts, predecessor_counts, n_self_loops
        )
    ) == pytest.approx(np.diff(likelihoods))


def test_class_gains_use_a_single_vectorized_log_call():
    with patch("numpy.log", wraps=np.log) as log_spy:
        gains = compute_class_gains(
            np.full((4, 4), 9.0),
            np.array([0.0, 2, 0, 1]),
            np.array([3.0, 0, 0, 0]),
            1.0,
        )
    assert gains.shape == (4,) and log_spy.call_count == 1


def test_handles_empty_training_and_scoring_input(spark):
    model = train(make_docs_df(spark, []), ModelConfig(sweeps=1))
    (row,) = score(make_docs_df(spark, [(1, "two words")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert score(make_docs_df(spark, []), model).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, shop_dir
):
    docs = read_table(spark, shop_dir, "documents").collect()
    held_out_mask = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    baselines = reference_unigram_scores(
        [doc.text for doc, is_held_out in zip(docs, held_out_mask) if not is_held_out],
        [doc.text for doc in docs],
    )
    scores = language_model_scores(spark, shop_dir).collect()
    expected = [
        (doc.doc_id, is_held_out, *baseline)
        for doc, is_held_out, baseline in zip(docs, held_out_mask, baselines)
    ]
    assert_same_rows([row[:6] for row in scores], expected)
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
