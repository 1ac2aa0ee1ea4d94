"""Exchange clustering: find the word classes that maximize the likelihood of a class-bigram model on bigram counts.

The objective follows Brown et al. (1992) and the search follows Kneser and Ney (1993): remove a word from its class
and reassign it to the class with the highest likelihood. As in Uszkoreit and Brants (2008), tasks process their own
words in parallel, a third of the vocabulary per step, and the exact class counts are then recomputed.

Words are integer IDs below ``n_words``. ID 0 is the text boundary and the only member of class 0. Neighbour counts
are stored in SHARDS packed rows, whose size is bounded by the vocabulary regardless of corpus size. For words in
other shards, a task holds only the class assignments, one byte each for up to 256 classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from visitloom.llm.batches import equal_value_slices
from visitloom.sources.scratch import staged

SHARDS = 128
STEPS_PER_SWEEP = 3

_TASKS_PER_MERGE = 1000
_ROUNDING_TOLERANCE = 1e-6
_MAX_PENDING_ENTRIES = 4_000_000
_KEY_BITS = 56
_BLOCK_SCHEMA = "shard int, size long, keys binary, counts binary"
_FOLLOWING, _PRECEDING = 0, 1

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def learn_classes(
    df: DataFrame,
    extract_bigrams: Callable[[Iterator[pa.RecordBatch]], Pairs],
    n_words: int,
    n_classes: int,
    n_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and the matrix of class transition counts.

    ``extract_bigrams`` maps batches of ``df`` to arrays of word IDs and next-word IDs. Steps that don't improve the
    likelihood are discarded. The result doesn't depend on how ``df`` is partitioned.
    """
    if n_classes < 2:
        raise ValueError("clustering takes at least 2 classes")
    if 2 * (n_words // SHARDS + 1) * n_words > 2**_KEY_BITS:
        raise OverflowError(
            f"the pairs of {n_words} words can't be numbered in 64 bits"
        )
    classes = np.zeros(n_words, np.min_scalar_type(n_classes - 1))
    classes[1:] = np.resize(np.arange(1, n_classes).astype(classes.dtype), n_words - 1)
    with staged(
        build_neighbour_table(df, extract_bigrams, n_words), "word-neighbours"
    ) as neighbours:
        transitions = _count_transitions(neighbours, classes, n_classes)
        for sweep, step in product(range(1, n_sweeps + 1), range(STEPS_PER_SWEEP)):
            # Regroup the shards on each sweep, so words with conflicting moves aren't updated together again.
            active_shards = neighbours.where(
                floor(col("shard") / sweep) % STEPS_PER_SWEEP == step
            )
            new_classes = _run_exchange_step(active_shards, classes, transitions)
            if not np.array_equal(new_classes, classes):
                new_transitions = _count_transitions(neighbours, new_classes, n_classes)
                if (
                    log_likelihood(new_transitions)
                    > log_likelihood(transitions) + _ROUNDING_TOLERANCE
                ):
                    classes, transitions = new_classes, new_transitions
    return classes, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def build_neighbour_table(
    df: DataFrame, extract_bigrams: Callable, n_words: int
) -> DataFrame:
    """Build one block per shard, counting how often each of its words is followed and preceded by each neighbour."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_ids, next_ids in extract_bigrams(batches):
            keys, counts = np.unique(
                _encode_keys(word_ids, _FOLLOWING, next_ids, n_words),
                return_counts=True,
            )
            yield _pack(keys, counts)

    def add_reverse_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _merge_shard_blocks(batches):
            word_ids, _, next_ids = _decode_keys(keys, n_words)
            yield _pack(keys, counts)
            yield _pack(
                *_sum_counts_by_key(
                    [(_encode_keys(next_ids, _PRECEDING, word_ids, n_words), counts)]
                )
            )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(keys, counts) for keys, counts in _merge_shard_blocks(batches))

    def shuffle_by_shard(blocks: DataFrame, *extra_keys: Column) -> DataFrame:
        return blocks.repartition("shard", *extra_keys).sortWithinPartitions("shard")

    # Each first-stage merge reads a bounded number of input tasks, so parallelism scales with the corpus.
    blocks = df.mapInArrow(count_bigrams, _BLOCK_SCHEMA).withColumn(
        "lane", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return shuffle_by_shard(
        shuffle_by_shard(blocks, col("lane")).mapInArrow(
            add_reverse_pairs, _BLOCK_SCHEMA
        )
    ).mapInArrow(merge_blocks, _BLOCK_SCHEMA)


def iter_neighbour_entries(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word IDs, directions (0 for following), neighbour IDs and counts per ``build_neighbour_table`` block."""
    return ((*_decode_keys(keys, n_words), counts) for keys, counts in _unpack(batches))


def _encode_keys(
    word_ids: np.ndarray, direction: int, neighbour_ids: np.ndarray, n_words: int
) -> np.ndarray:
    """Encode keys that sort by shard, word, direction and neighbour, with the shard above the low _KEY_BITS bits."""
    word_ids = word_ids.astype(np.int64)
    return (
        (word_ids % SHARDS << _KEY_BITS)
        + (word_ids // SHARDS * 2 + direction) * n_words
        + neighbour_ids
    )


def _decode_keys(
    keys: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode ``keys`` into word IDs, directions and neighbour IDs."""
    slots, neighbour_ids = np.divmod(keys & (2**_KEY_BITS - 1), n_words)
    return (slots >> 1) * SHARDS + (keys >> _KEY_BITS), slots & 1, neighbour_ids


def _pack(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack sorted keys and their counts into one block per shard, each using the smallest dtype that fits."""
    shard_slices = list(equal_value_slices(keys >> _KEY_BITS))

    def serialize_blocks(values: np.ndarray) -> pa.Array:
        blocks = (
            values[span].astype(np.min_scalar_type(values[span].max())).tobytes()
            for span in shard_slices
        )
        return pa.array(blocks, pa.binary())

    shards = pa.array(
        [keys[span.start] >> _KEY_BITS for span in shard_slices], pa.int32()
    )
    sizes = pa.array([span.stop - span.start for span in shard_slices], pa.int64())
    packed_keys = serialize_blocks(keys & (2**_KEY_BITS - 1))
    return pa.record_batch(
        {
            "shard": shards,
            "size": sizes,
            "keys": packed_keys,
            "counts": serialize_blocks(counts),
        }
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Pairs:
    def deserialize_block(block: pa.Scalar, size: int) -> np.ndarray:
        buffer = block.as_buffer()
        return np.frombuffer(buffer, f"u{buffer.size // size}").astype(np.int64)

    for batch in batches:
        shards = batch["shard"].to_pylist()
        sizes = batch["size"].to_pylist()
        for shard, size, keys, counts in zip(
            shards, sizes, batch["keys"], batch["counts"]
        ):
            yield deserialize_block(keys, size) + (
                shard << _KEY_BITS
            ), deserialize_block(counts, size)


def _sum_counts_by_key(
    blocks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*blocks))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _merge_shard_blocks(batches: Iterator[pa.RecordBatch]) -> Pairs:
    """Sum counts by key within each shard, a few million entries at a time. Input must be sorted by shard."""
    for _, blocks in groupby(
        _unpack(batches), key=lambda block: block[0][0] >> _KEY_BITS
    ):
        buffered_blocks, n_pending = [], 0
        for block in blocks:
            buffered_blocks.append(block)
            n_pending += len(block[0])
            if n_pending >= _MAX_PENDING_ENTRIES:
                buffered_blocks = [_sum_counts_by_key(buffered_blocks)]
                n_pending = 0
        yield _sum_counts_by_key(buffered_blocks)


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_ids, directions, neighbour_ids, counts in iter_neighbour_entries(
            batches, len(classes)
        ):
            flat_indices = (
                classes[word_ids].astype(np.int64) * n_classes + classes[neighbour_ids]
            )
            totals = np.bincount(
                flat_indices, counts * (directions == _FOLLOWING), n_classes**2
            )
            yield pa.record_batch({"totals": [totals.tobytes()]})

    shard_totals = (
        np.frombuffer(row.totals)
        for row in neighbours.mapInArrow(count_per_shard, "totals binary").collect()
    )
    return sum(shard_totals, np.zeros(n_classes**2)).reshape(n_classes, n_classes)


def _run_exchange_step(
    active_shards: DataFrame, classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in iter_neighbour_entries(batches, len(classes)):
            shard = int(entries[0][0] % SHARDS)
            assignments = _exchange_shard(entries, classes.copy(), transitions.copy())
            yield pa.record_batch(
                {"shard": [shard], "classes": [assignments[shard::SHARDS].tobytes()]}
            )

    new_classes = classes.copy()
    for shard, assignments in active_shards.mapInArrow(
        reassign_words, "shard long, classes binary"
    ).collect():
        new_classes[shard::SHARDS] = np.frombuffer(assignments, classes.dtype)
    return new_classes


def _exchange_shard(
    entries: tuple[np.ndarray, ...], classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Greedily move each word in a shard to its best class, updating ``classes`` and ``transitions`` in place."""
    n_classes = len(transitions)
    word_ids, directions, neighbour_ids, counts = entries
    # Count self-loops (a word following itself) separately, since both ends move to the new class.
    self_loop_counts = counts * (neighbour_ids == word_ids)
    other_counts = (counts - self_loop_counts).astype(float)
    directions = directions * n_classes
    word_slices = list(equal_value_slices(word_ids))
    starts = [span.start for span in word_slices]
    for span, word_id, n_self_loops in zip(
        word_slices,
        word_ids[starts].tolist(),
        (np.add.reduceat(self_loop_counts, starts) / 2).tolist(),
    ):
        if word_id == 0:
            continue
        context_counts = np.bincount(
            directions[span] + classes.take(neighbour_ids[span]),
            other_counts[span],
            2 * n_classes,
        )
        next_counts = context_counts[:n_classes]
        prev_counts = context_counts[n_classes:]
        _add_word(
            transitions,
            int(classes[word_id]),
            -next_counts,
            -prev_counts,
            -n_self_loops,
        )
        classes[word_id] = best_class = 1 + int(
            compute_class_gains(transitions, next_counts, prev_counts, n_self_loops)[
                1:
            ].argmax()
        )
        _add_word(transitions, best_class, next_counts, prev_counts, n_self_loops)
    return classes


def _add_word(
    transitions: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    n_self_loops: float,
) -> None:
    transitions[class_id] += next_counts
    transitions[:, class_id] += prev_counts
    transitions[class_id, class_id] += n_self_loops


def compute_class_gains(
    transitions: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    n_self_loops: float,
) -> np.ndarray:
    """Return the gain in ``log_likelihood`` from adding an unassigned word to each class.

    ``transitions`` must exclude the word's bigrams. ``next_counts`` and ``prev_counts`` count its following and
    preceding neighbours by class, and ``n_self_loops`` is the number of times it follows itself.
    """
    (next_classes,), (prev_classes,), diagonal = (
        next_counts.nonzero(),
        prev_counts.nonzero(),
        transitions.diagonal(),
    )
    row_slice = slice(len(next_classes))
    column_slice = slice(len(next_classes), -4)
    # Stack all affected counts, one column per class, because NumPy call overhead dominates on arrays this small.
    counts = np.empty((2, len(next_classes) + len(prev_classes) + 4, len(transitions)))
    current, updated = counts[0], counts[1]
    current[row_slice], updated[row_slice] = (
        transitions.T[next_classes],
        next_counts[next_classes, None],
    )
    current[column_slice], updated[column_slice] = (
        transitions[prev_classes],
        prev_counts[prev_classes, None],
    )
    current[-4:-1], updated[-4], updated[-3], updated[-2] = (
        diagonal,
        next_counts + prev_counts + n_self_loops,
        next_counts,
        prev_counts,
    )
    current[-1], updated[-1] = (
        transitions.sum(axis=1) + prev_counts,
        next_counts.sum() + n_self_loops,
    )
    updated += current
    terms = _n_log_n(counts)
    deltas = terms[1] - terms[0]
    # Correct the diagonal, where the row and column overlap and all three counts are added to the same cell.
    diagonal_correction = deltas[-4] - deltas[-3] - deltas[-2]
    return (
        deltas[row_slice].sum(axis=0)
        + deltas[column_slice].sum(axis=0)
        + diagonal_correction
        - 2 * deltas[-1]
    )
