"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Each text is tokenized into ASCII-lowercased words plus an end-of-sequence (EOS) token. Both factors use add-one
smoothing, with one extra word per class for out-of-vocabulary words.

Words that occur at least ``min_count`` times are clustered individually. Rarer words have too little context, so they
are clustered in suffix groups, which also assigns a class to unseen words. Every token therefore contributes to
training. Word counts are exact for the whole vocabulary. The most frequent words are broadcast with their counts and
ranks, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from visitloom.llm.batches import (
    bounded_batches,
    to_byte_buffer,
    map_rows,
    lengths_to_offsets,
    ship_package,
)
from visitloom.llm.shuffles import prompt_shuffle_cleanup
from visitloom.llm.tables import named, text_or_empty
from visitloom.llm.word_classes import Pairs, learn_classes
from visitloom.llm.words import TokenizedTexts
from visitloom.operators.joins import salted_lookup_join
from visitloom.sources.scratch import materialize, staged

BATCH_BYTES = 8 << 20
SUFFIX_BYTES = 3

_JOINED_RANKS_TYPE = "array<struct<word: string, rank: long>>"


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training settings.

    Attributes:
        n_classes: Number of classes, including one reserved for EOS.
        min_count: Minimum frequency for a word to be clustered individually. Rarer words would overfit to their
            few contexts.
        ending_groups: Number of suffix groups used to cluster all other words.
        sweeps: Number of passes in which each word and group can be reassigned to another class.
        broadcast_words: Maximum number of words whose counts are broadcast. Does not affect the result.
        max_word_bytes: Maximum byte length of a broadcast word, which also bounds the broadcast size in bytes.
    """

    n_classes: int = 48
    min_count: int = 10
    ending_groups: int = 2_039
    sweeps: int = 3
    broadcast_words: int = 500_000
    max_word_bytes: int = 64


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, their counts, and their ranks among the ``n_clustered`` words (-1 if too rare)."""

    words: pa.Array
    counts: np.ndarray
    ranks: np.ndarray
    n_clustered: int
    shape: ModelConfig

    @property
    def n_units(self) -> int:
        """Number of clustering units. Unit 0 is EOS, followed by the suffix groups and then the words by rank."""
        return 1 + self.shape.ending_groups + self.n_clustered

    def look_up(
        self, words: pa.Array, joined: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and count. The count is 0 for words outside the lexicon.

        Clustered words outside the lexicon are looked up in ``joined``, the column added by ``_with_joined_ranks``.
        """
        indices = _lookup_word_indices(words, self.words)
        ranks = np.append(self.ranks, -1)[indices]
        if joined is not None and len(joined_entries := joined.flatten()):
            joined_ranks = np.append(joined_entries.field("rank").to_numpy(), -1)
            ranks = np.maximum(
                ranks,
                joined_ranks[_lookup_word_indices(words, joined_entries.field("word"))],
            )
        unit_ids = np.where(
            ranks >= 0,
            1 + self.shape.ending_groups + ranks,
            _suffix_unit_ids(words, self.shape),
        )
        return unit_ids, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        word_counts: Each training ``word`` and its count ``n``.
        word_ranks: Individually clustered words and their ``rank``.
        lexicon: Broadcast subset of ``word_counts`` and ``word_ranks``.
        classes: Class assignment of each clustering unit in the lexicon.
        transitions: Class-to-class transition counts from the training data.
        class_words: Number of distinct training tokens per class.
    """

    word_counts: DataFrame
    word_ranks: DataFrame
    lexicon: Broadcast[Lexicon]
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray


def train(docs: DataFrame, config: ModelConfig = ModelConfig()) -> ClassModel:
    """Train a model on the ``text`` of every row, including duplicates. Null text counts as a single EOS token."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(text_or_empty().alias("text"))
    with prompt_shuffle_cleanup(spark):
        counts = (
            texts.mapInArrow(_count_words, "word string, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts = materialize(counts, "word-counts")
        ranks = _rank_by_frequency(counts.where(F.col("n") >= config.min_count))
        rare_df = counts.where(F.col("n") < config.min_count)
        lexicon = _build_lexicon(ranks, rare_df, config)
        lexicon_bc = spark.sparkContext.broadcast(lexicon)

        def iter_unit_bigrams(batches: Iterator[pa.RecordBatch]) -> Pairs:
            for batch in bounded_batches(batches, "text", BATCH_BYTES):
                words = _tokens(batch["text"])
                yield _bigrams_with_boundaries(
                    lexicon_bc.value.look_up(words.spellings, batch["joined"])[0][
                        words.codes
                    ],
                    words,
                )

        with _with_joined_ranks(texts, ranks, lexicon_bc) as rows:
            classes, transitions = learn_classes(
                rows,
                iter_unit_bigrams,
                lexicon.n_units,
                config.n_classes,
                config.sweeps,
            )

    def get_suffix_classes(words: pa.Array) -> list[pa.Array]:
        return [pa.array(classes[_suffix_unit_ids(words, config)], pa.int64())]

    class_sizes = np.bincount(
        classes[1 + config.ending_groups :], minlength=config.n_classes
    ).astype(float)
    class_sizes[0] = transitions.any()
    for class_id, n_words in (
        map_rows(rare_df, [F.col("word")], get_suffix_classes, "c long", [])
        .groupBy("c")
        .count()
        .collect()
    ):
        class_sizes[class_id] += n_words
    return ClassModel(counts, ranks, lexicon_bc, classes, transitions, class_sizes)


def score(
    docs: DataFrame, model: ClassModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and scores for every row, including duplicates. Null text is a single EOS token.

    ``score`` is the log10 probability of the text, ``perplexity`` is its per-token inverse probability, and
    ``base_score`` is its log10 probability under an add-one unigram baseline. ``n_tokens`` includes EOS, ``n_known``
    counts the tokens seen in training, and ``train_tokens`` is the total number of training tokens. These columns
    replace ``keep`` columns of the same name.
    """
    rows = docs.select(
        struct(*map(named, keep)).alias("kept"), text_or_empty().alias("text")
    )
    with prompt_shuffle_cleanup(docs.sparkSession), _with_joined_ranks(
        rows, model.word_ranks, model.lexicon
    ) as rows:
        partial_df = _compute_partial_scores(rows, model).withColumn(
            "row_id", monotonically_increasing_id()
        )
        partial_df = materialize(partial_df, "partial-scores")
    rare_df = partial_df.select("row_id", explode("rare_words").alias("word"))
    rare_df = salted_lookup_join(
        rare_df, model.word_counts, ["word"], "inner", spread_by="row_id"
    ).groupBy("row_id")
    rare_df = rare_df.agg(
        count("*").alias("rare_known"),
        F.sum(log10(F.col("n") + 1)).alias("rare_log_counts"),
    )

    train_tokens = int(model.transitions.sum())
    log_counts = F.col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_prob = log_counts + F.col("log_class_factors")
    scores = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + coalesce("rare_known", lit(0)),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": log_counts
        - F.col("n_tokens") * math.log10(train_tokens + model.class_words.sum() + 1),
        "score": log_prob,
        "perplexity": F.pow(10.0, -log_prob / F.col("n_tokens")),
    }
    keep_cols = [
        F.col("kept")[name].alias(name) for name in keep if name.lower() not in scores
    ]
    return partial_df.join(rare_df, "row_id", "left").select(
        *keep_cols, *(col.alias(name) for name, col in scores.items())
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _bigrams_with_boundaries(
    values: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current value for each token, using 0 for the start and end of each text."""
    return np.insert(values, words.offsets[:-1], 0), np.insert(
        values, words.offsets[1:], 0
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        words = _tokens(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.spellings))
        yield pa.record_batch({"word": words.spellings, "n": counts}).filter(
            pa.array(counts > 0)
        )


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _suffix_unit_ids(words: pa.Array, config: ModelConfig) -> np.ndarray:
    """Return the unit ID of each word's suffix group, the fallback for words not clustered individually."""
    data, offsets = to_byte_buffer(words)
    suffixes = np.zeros(len(words), np.int64)
    for suffix_len in range(1, SUFFIX_BYTES + 1):
        is_long_enough = np.diff(offsets) >= suffix_len
        suffixes[is_long_enough] = (
            suffixes[is_long_enough] * 256
            + data[offsets[1:][is_long_enough] - suffix_len]
        )
    return 1 + suffixes % config.ending_groups


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by descending frequency, shifting per-partition row IDs into a contiguous range."""
    id_cols = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    indexed_df = materialize(
        counts.orderBy(desc("n"), "word").withColumns(id_cols), "word-ranks"
    )
    partitions = sorted(
        indexed_df.groupBy("part").agg(F.min("number"), count("*")).collect()
    )
    shifts = [0] * (partitions[-1].part + 1 if partitions else 1)
    for (partition_id, min_id, _), start in zip(
        partitions, lengths_to_offsets([size for _, _, size in partitions])
    ):
        shifts[partition_id] = min_id - int(start)
    return indexed_df.select(
        "word", "n", (F.col("number") - lit(shifts)[F.col("part")]).alias("rank")
    )


def _build_lexicon(
    ranks: DataFrame, rare_df: DataFrame, config: ModelConfig
) -> Lexicon:
    eligible_df = ranks.union(rare_df.withColumn("rank", lit(-1))).where(
        octet_length("word") <= config.max_word_bytes
    )
    top = eligible_df.orderBy(desc("n"), "word").limit(config.broadcast_words).toArrow()
    return Lexicon(
        top["word"].combine_chunks(),
        top["n"].to_numpy(),
        top["rank"].to_numpy(),
        ranks.count(),
        config,
    )


@contextmanager
def _with_joined_ranks(
    rows: DataFrame, ranks: DataFrame, lexicon: Broadcast[Lexicon]
) -> Iterator[DataFrame]:
    """Add ``joined``, each text's non-broadcast clustered words and ranks. Valid only inside the ``with`` block."""
    local_lexicon = lexicon.value
    if np.count_nonzero(local_lexicon.ranks >= 0) == local_lexicon.n_clustered:
        yield rows.withColumn("joined", array().cast(_JOINED_RANKS_TYPE))
        return

    def find_missing_words(texts: pa.Array) -> list[pa.Array]:
        words = _tokens(texts)
        missing = words.where(
            (_lookup_word_indices(words.spellings, lexicon.value.words) < 0)[
                words.codes
            ]
        )
        return [
            pa.ListArray.from_arrays(
                missing.offsets, missing.spellings.take(missing.codes)
            )
        ]

    is_too_long = octet_length("word") > local_lexicon.shape.max_word_bytes
    remaining_ranks = ranks.where(
        is_too_long | (F.col("rank") > int(local_lexicon.ranks.max(initial=-1)))
    ).drop("n")
    with staged(
        rows.withColumn("row_id", monotonically_increasing_id()), "numbered-texts"
    ) as indexed_df:
        missing = map_rows(
            indexed_df,
            [F.col("text")],
            find_missing_words,
            "words array<string>",
            ["row_id"],
            BATCH_BYTES,
        )
        with staged(
            missing.select("row_id", explode(array_distinct("words")).alias("word")),
            "words",
        ) as keys_df:
            matched_df = salted_lookup_join(
                keys_df, remaining_ranks, ["word"], "inner", spread_by="row_id"
            ).groupBy("row_id")
            matched_df = matched_df.agg(
                collect_list(struct("word", "rank")).alias("joined")
            )
            yield indexed_df.join(matched_df, "row_id", "left").drop("row_id")


def _compute_partial_scores(rows: DataFrame, model: ClassModel) -> DataFrame:
    """Compute all score terms except the counts of ``rare_words``, which are not broadcast.

    ``log_counts`` is the sum of log10(count + 1), the numerator shared by both models. ``log_class_factors`` is the
    sum of the remaining class model terms.
    """
    lexicon = model.lexicon
    classes = model.classes
    transitions = model.transitions
    class_counts = transitions.sum(axis=1)
    transition_probs = (transitions + 1) / (class_counts[:, None] + len(transitions))
    log_factors = np.log10(transition_probs / (class_counts + model.class_words + 1))
    eos_count = class_counts[0]

    def score_batch(texts: pa.Array, joined: pa.Array) -> list[pa.Array]:
        words = _tokens(texts)
        unit_ids, counts = lexicon.value.look_up(words.spellings, joined)
        token_counts = np.insert(counts[words.codes], words.offsets[1:], eos_count)
        text_starts = words.offsets[:-1] + np.arange(len(texts))
        rare = words.where((counts == 0)[words.codes])
        factors = log_factors[
            _bigrams_with_boundaries(classes[unit_ids][words.codes], words)
        ]
        token_terms = token_counts > 0, np.log10(token_counts + 1), factors
        sums = [np.add.reduceat(terms, text_starts) for terms in token_terms]
        rare_words = pa.ListArray.from_arrays(
            rare.offsets, rare.spellings.take(rare.codes)
        )
        return [*map(pa.array, [words.lengths + 1, *sums]), rare_words]

    schema = "n_tokens long, n_known long, log_counts double, log_class_factors double, rare_words array<string>"
    return map_rows(
        rows,
        [F.col("text"), F.col("joined")],
        score_batch,
        schema,
        ["kept"],
        BATCH_BYTES,
    )
