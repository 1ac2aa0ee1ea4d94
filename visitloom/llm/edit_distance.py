"""Column expressions for edit distance bounded by a small limit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    concat_ws,
    crc32,
    get,
    getbit,
    lit,
    octet_length,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from visitloom.llm.expressions import let

MAX_LIMIT = 30


def banded_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, or ``limit + 1`` if it exceeds ``limit``.

    Strips the common prefix and suffix, then computes only the 2 * limit + 1 central diagonals, one bit each, using
    the bit-vector algorithm of Myers (1999) in the banded form of Hyyrö (2003).
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"the band must fit in one long, so the limit must be from 0 to {MAX_LIMIT}"
        )

    def split_chars(text: Column) -> Column:
        # Appending a sentinel to both strings preserves the distance and avoids special-casing empty strings.
        return split(concat(text, lit("$")), "")

    def compute_distance(a: Column, b: Column) -> Column:
        return let(
            split_chars(a),
            lambda rows: let(
                split_chars(b),
                lambda columns: _compute_band_distance(rows, columns, limit),
            ),
        )

    distance = _with_common_prefix_removed(
        left,
        right,
        lambda a, b: _with_common_prefix_removed(
            reverse(a), reverse(b), compute_distance
        ),
    )
    return when(F.abs(F.length(left) - F.length(right)) > limit, limit + 1).otherwise(
        distance
    )


def bigram_sketch(text: Column) -> Column:
    """Compute a 64-bit parity sketch of the text's hashed character bigrams. One edit flips at most four bits."""

    def hash_bigrams(chars: Column) -> Column:
        bigrams = transform(
            chars, lambda char, i: concat_ws("", char, get(chars, i + 1))
        )
        return transform(
            bigrams,
            lambda bigram: _single_bit_mask(
                (crc32(bigram.cast("binary")) % 67).cast("int")
            ),
        )

    return aggregate(
        let(split(text, ""), hash_bigrams),
        _long_lit(0),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )


def may_be_within_distance(
    left_sketch: Column, right_sketch: Column, limit: int
) -> Column:
    """Prefilter on two sketches, returning false only if their strings are more than ``limit`` edits apart."""
    return bit_count(left_sketch.bitwiseXOR(right_sketch)) <= 4 * limit


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the common prefix of two strings, using binary search."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        chunk = left.substr(prefix_len + 1, step)
        is_match = (F.length(chunk) == step) & (
            chunk == right.substr(prefix_len + 1, step)
        )
        return when(is_match, prefix_len + step).otherwise(prefix_len)

    steps = F.filter(
        lit([2**power for power in reversed(range(31))]),
        lambda step: step <= octet_length(left),
    )
    return aggregate(steps, lit(0), extend_prefix)


def _long_lit(value: int) -> Column:
    return lit(value).cast("long")


def _single_bit_mask(position: Column) -> Column:
    return call_function("shiftleft", _long_lit(1), position)


def _with_common_prefix_removed(
    left: Column, right: Column, body: Callable[[Column, Column], Column]
) -> Column:
    def apply_to_suffixes(a: Column, b: Column) -> Column:
        return let(
            common_prefix_length(a, b),
            lambda length: body(substr(a, length + 1), substr(b, length + 1)),
        )

    return let(left, lambda a: let(right, lambda b: apply_to_suffixes(a, b)))


def _compute_band_distance(rows: Column, columns: Column, limit: int) -> Column:
    """Compute the band of the distance matrix column by column. In column j, bit k represents row j - limit + k.

    ``up`` and ``down`` are bit vectors of the +1 and -1 vertical deltas. ``score`` tracks the diagonal that ends in
    the last cell. It never decreases, so the remaining columns are skipped once it exceeds the limit.
    """
    width = 2 * limit + 1
    band_mask = _long_lit(2**width - 1)
    top_padding_mask = _long_lit(2**limit - 1)
    length_diff = size(rows) - size(columns)

    def bitwise_nor(left: Column, right: Column) -> Column:
        return bitwise_not(left.bitwiseOR(right))

    def make_state(up: Column, down: Column, score: Column) -> Column:
        return struct(
            up.bitwiseAND(band_mask).alias("up"),
            down.alias("down"),
            score.alias("score"),
        )

    def process_column(state: Column, j: Column) -> Column:
        def find_diagonal_zeros(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state.down)
                .bitwiseAND(band_mask)
            )

        def shift_band(zeros: Column) -> Column:
            horiz_pos = state.down.bitwiseOR(bitwise_nor(zeros, state.up))
            horiz_neg = zeros.bitwiseAND(state.up)
            shifted = shiftright(zeros, 1)
            score = state.score + 1 - getbit(zeros, limit + length_diff)
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted, horiz_pos)),
                shifted.bitwiseAND(horiz_pos),
                score,
            )

        matches = [
            when(get(rows, j - limit + k) == columns[j], _long_lit(2**k)).otherwise(0)
            for k in range(width)
        ]
        next_state = let(
            let(sum(matches[1:], matches[0]), find_diagonal_zeros), shift_band
        )
        return when(state.score > limit, state).otherwise(next_state)

    initial_state = make_state(
        bitwise_not(top_padding_mask), top_padding_mask, F.abs(length_diff)
    )
    return aggregate(
        sequence(lit(0), size(columns) - 1), initial_state, process_column
    ).score
