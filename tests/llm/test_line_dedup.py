"""Test line deduplication and edit distance against brute-force reference implementations."""

import random
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    uses_python_worker,
    words,
)
from tests.support import make_df, collect_as_dict
from visitloom.llm import line_dedup
from visitloom.llm.edit_distance import (
    banded_distance,
    bigram_sketch,
    may_be_within_distance,
)
from visitloom.llm.line_dedup import LineMatchConfig, dedupe_lines, similar_lines
from visitloom.llm.shuffles import in_cells

LETTERS = "ab é🙂"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *LETTERS])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def generate_line_variants(seed):
    """Generate lines near the length-band boundaries, each with variants a few edits away."""
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (7, 9, 12, 16, 20, 24, 31, 33, 40, 64, 72, 128)
    ]
    return [
        apply_random_edits(rng, line, rng.randint(0, 4))
        for line in [*base_lines, "a" * 48]
        for _ in range(12)
    ]


def reference_match_distance(left, right, config):
    """Return the edit distance between two lines if they match under ``config``, otherwise None."""
    if left == right:
        return 0
    max_length = max(len(left), len(right))
    max_edits = (
        config.max_edits
        if max_length >= config.min_chars
        else int(max_length >= config.one_edit_chars)
    )
    if abs(len(left) - len(right)) <= max_edits:
        distance = levenshtein(left, right)
        return distance if distance <= max_edits else None
    return None


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_banded_distance_is_exact_within_limit_and_sketch_has_no_false_negatives(
    spark, limit
):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.randrange(80)))
        for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, limit + 3)))
        for text in texts
    ] + [("", ""), ("", "ab")]
    left, right = col("one"), col("other")
    sketch_filter = may_be_within_distance(
        bigram_sketch(left), bigram_sketch(right), limit
    )
    distances_df = make_df(spark, "one string, other string", pairs).select(
        "*", banded_distance(left, right, limit), sketch_filter
    )
    for left, right, distance, is_candidate in distances_df.collect():
        assert distance == min(levenshtein(left, right), limit + 1) and (
            is_candidate or distance > limit
        ), (left, right)


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(1, 2),
        LineMatchConfig(2, 8, cell_side=3),
        LineMatchConfig(4, 8),
        LineMatchConfig(cell_side=1),
    ],
)
def test_similarity_join_matches_brute_force(spark, matching):
    lines = generate_line_variants(matching.max_edits)
    pairs = combinations(dict.fromkeys(filter(words, lines)), 2)
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := reference_match_distance(*pair, matching))
    ]
    matches_df = similar_lines(make_docs_df(spark, list(enumerate(lines))), matching)
    assert len(expected) > 30 and count_rows(
        matches_df, *matches_df.columns
    ) == count_rows(expected)


def test_short_lines_allow_one_edit_and_match_longer_variants(spark):
    # Synthetic boilerplate lines.
    expected = [
        ("Copyright 2023 Acme", "Copyright 2024 Acme", 1),
        ("Subscribe to updates", "Subscribe to update", 1),
        ("Read the full story", "Read the full story >", 2),
        ("[Share this article]", "Share this article", 2),
        ("Back to top", "Back to top!", 1),
    ]
    lines = [line for match in expected for line in match[:2]] + [
        "short",
        "shirt",
        "Page 12 of 34",
        "Page 13 of 35",
    ]
    matches_df = similar_lines(make_docs_df(spark, list(enumerate(lines))))
    assert count_rows(matches_df, *matches_df.columns) == count_rows(expected)


def test_templated_lines_avoid_all_pairs_comparison_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(1)
    config = LineMatchConfig(cell_side=16)
    comparison_counts = []
    names = ["".join(rng.choices(ascii_lowercase, k=15)) for _ in range(3_000)]
    lines = [
        f"This long and friendly comment was written and posted by {name} yesterday."
        for name in names
    ]
    expected = [
        (line, line.replace(name, f"#{name[:9]}{name[10:]}"), 2)
        for line, name in zip(lines[:50], names)
    ]
    expected.append((lines[60], lines[60].replace("posted", "hosted"), 1))

    def in_cells_spy(entries_df, *args):
        comparison_counts.append(entries_df.agg(F.sum("n_hosts")).first()[0])
        return in_cells(entries_df, *args)

    monkeypatch.setattr(line_dedup, "in_cells", in_cells_spy)
    matches_df = similar_lines(
        make_docs_df(
            spark, list(enumerate(lines + [variant for _, variant, _ in expected]))
        ),
        config,
    )
    assert (
        count_rows(matches_df, *matches_df.columns) == count_rows(expected)
        and comparison_counts[0] < len(lines) ** 2 / 10
    )


def test_removes_lines_matching_any_earlier_line(spark):
    rng, config = random.Random(7), LineMatchConfig()
    lines = [*generate_line_variants(7), "", " \r", "short", "shirt"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=6)))
        for doc_id in rng.sample(range(-20, 20), 40)
    ]
    rows += [
        rows[0],
        (None, f"{rows[1][1]}\nonly here"),
        (50, None),
        (51, ""),
        (52, "\n\n"),
    ]

    seen_lines, expected_by_id = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        doc_lines, retained_lines = (text or "").split("\n"), []
        for line in doc_lines:
            if not words(line) or all(
                reference_match_distance(line, seen_line, config) is None
                for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(line)
        expected_by_id[doc_id] = (
            "\n".join(retained_lines),
            sum(bool(words(line)) for line in doc_lines),
            len(doc_lines) - len(retained_lines),
        )

    deduped_df = dedupe_lines(
        make_docs_df(spark, rows, clashing=["doc", "n_lines", "staying_lines", "line"])
    )
    expected = [
        (doc_id, *expected_by_id[doc_id], "extra", "extra") for doc_id, _ in rows
    ]
    columns = [
        "doc_id",
        "clean_text",
        "n_lines",
        "n_removed_lines",
        "doc",
        "staying_lines",
    ]
    assert count_rows(deduped_df, *columns) == count_rows(
        expected
    ) and not uses_python_worker(deduped_df)


def test_handles_long_lines_large_documents_and_duplicate_ids(spark):
    long_line = random_sentence(1, 60_000)
    shared_line = random_sentence(2, 10)
    large_text = "\n".join(random_sentence(seed, 6) for seed in range(10, 20_010))
    rows = [
        (1, long_line),
        (2, f"x{long_line[:-1]}!"),
        (3, large_text),
        (4, f"{shared_line}\none"),
        (4, f"{shared_line}\ntwo"),
    ]
    removed_counts = count_rows(
        dedupe_lines(make_docs_df(spark, rows)), "doc_id", "n_removed_lines"
    )
    assert removed_counts == count_rows([(1, 0), (2, 1), (3, 0), (4, 0), (4, 1)])


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        collect_as_dict(dedupe_lines(make_docs_df(spark, [])), "doc_id", "clean_text")
        == {}
    )
    with pytest.raises(ValueError, match="at least 8"):
        LineMatchConfig(max_edits=5, min_chars=5)
