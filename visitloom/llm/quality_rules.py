"""Filter low-quality lines from web text and reject documents that lose too much content.

All rules are per-document column expressions, so they need no shuffle and run no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from visitloom.llm.expressions import (
    has_word,
    let,
    with_struct_fields,
    split_into_words,
)
from visitloom.llm.tables import text_or_empty

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Latin, Arabic and Indic sentence terminators must end a word, ignoring closing quotes; East Asian ones need not.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]"""
_NOISE = r"[#*$%&<>=~^]{2,}|[!?]{2,}"
_MENU_SEPARATOR = r"\||\s[>»›·•/]\s"
# Cheap pre-filter: most lines contain none of these characters and can skip the two patterns above.
_ANY_MARK = r"[#*$%&<>=~^!?|»›·•/]"

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share",
)
# Phrases found in consent banners, page footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Attributes:
        min_words: minimum number of words in a document.
        max_repeat_percent: maximum percentage of words covered by 5-grams that repeat within the document.
        max_lost_percent: maximum percentage of a document's words removed by line filtering.
        max_marks_percent: maximum number of menu separators, or of symbol runs, per 100 words in a line.
        max_boilerplate_words: longer lines are treated as prose, even if they contain a boilerplate phrase.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30
    max_marks_percent: int = 20
    max_boilerplate_words: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags, overwriting existing columns with the same names.

    Each line is classified by the first rule it fails:

    - ``boilerplate``: it is short and contains a banner or footer phrase;
    - ``navigation``: it is a link label, or a list of words delimited by menu separators;
    - ``punctuation``: it has no sentence terminator, or too many symbol runs such as ``!!`` and ``###``.

    ``clean_text`` omits the failed lines, ``n_<rule>_lines`` counts them and ``n_lost_words`` counts their words.
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text, and
    ``base_failed`` is true if that text is too short or repetitive. ``kept`` is true if ``base_failed`` is false and
    enough words remain after filtering. Blank lines are preserved. Null text is treated as empty and rejected.
    Duplicate rows are evaluated independently.
    """
    text = text_or_empty()
    lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("text"), split_into_words(line).alias("words")),
    )
    metrics_df = with_struct_fields(
        docs,
        let(lines, lambda parsed_lines: _quality_metrics(text, parsed_lines, rules)),
    )

    n_words = col("n_words")
    n_lost = col("n_lost_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * n_lost <= rules.max_lost_percent * n_words
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _quality_metrics(text: Column, lines: Column, rules: QualityRules) -> Column:
    def build_metrics(classified: Column, words: Column) -> Column:
        passed = F.filter(classified, lambda line: line.fault.isNull())
        failed = F.filter(classified, lambda line: line.fault.isNotNull())
        non_blank_lines = F.filter(lines.text, has_word)
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
            ),
            "n_repeat_words": _count_repeated_words(words),
            **{
                f"n_{rule}_lines": size(classified)
                - size(array_remove(classified.fault, rule))
                for rule in LINE_RULES
            },
            "n_lost_words": size(flatten(failed.words)),
        }
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*fields, concat_ws("\n", passed.text).alias("clean_text"))

    line_results = transform(
        lines,
        lambda line: line.withField(
            "fault", _first_failed_rule(line.text, size(line.words), rules)
        ),
    )
    return let(
        line_results,
        lambda classified: let(
            flatten(lines.words), lambda words: build_metrics(classified, words)
        ),
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""

    def has_too_many_matches(pattern: str) -> Column:
        max_matches = greatest(
            lit(1), rules.max_marks_percent * n_words.cast("long") / 100
        )
        return regexp_count(line, lit(pattern)) > max_matches

    has_boilerplate = line.rlike(rf"(?i)(?:^|\W)(?:{'|'.join(BOILERPLATE_PHRASES)})\b")
    is_nav_label = line.rlike(
        rf"(?i)^[\s\p{{P}}]*+(?:{'|'.join(NAVIGATION_LABELS)})[\s\p{{P}}]*+$"
    )
    symbol_rule = when(has_too_many_matches(_MENU_SEPARATOR), "navigation").when(
        has_too_many_matches(_NOISE), "punctuation"
    )
    failed_rule = coalesce(
        when((n_words <= rules.max_boilerplate_words) & has_boilerplate, "boilerplate"),
        when(is_nav_label, "navigation"),
        when(line.rlike(_ANY_MARK), symbol_rule),
        when(~line.endswith(".") & ~line.rlike(_SENTENCE_END), "punctuation"),
    )
    return when(n_words > 0, failed_rule)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length REPEAT_WINDOW that occur more than once.

    Sorting makes equal n-grams adjacent, so this takes O(n log n) per text. N-grams are compared by their exact words.
    """

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    repeated = _keep_duplicates(
        transform(_find_repeat_candidates(words), build_ngram),
        lambda ngram: ngram.words,
    )
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(sort_array(repeated.start), count_covered_words)
    )


def _find_repeat_candidates(words: Column) -> Column:
    """Return the start offsets of n-grams whose first four words have the same checksum as another n-gram's."""

    def combine_checksums(checksums: Column, width: int) -> Column:
        next_checksums = F.slice(checksums, width + 1, size(checksums))
        return zip_with(
            checksums,
            next_checksums,
            lambda left, right: shiftleft(left, width).bitwiseXOR(right),
        )

    def find_duplicate_offsets(checksums: Column) -> Column:
        packed = transform(
            checksums, lambda checksum, start: shiftleft(checksum, 31).bitwiseOR(start)
        )
        duplicates = _keep_duplicates(packed, lambda entry: shiftright(entry, 31))
        starts = transform(
            duplicates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
        )
        return when(
            size(array_distinct(checksums)) < size(checksums), starts
        ).otherwise(array())

    word_checksums = transform(words, lambda word: crc32(word.cast("binary")))
    fourgram_checksums = let(
        let(word_checksums, lambda x: combine_checksums(x, 1)),
        lambda x: combine_checksums(x, 2),
    )
    return let(
        F.slice(fourgram_checksums, 1, size(words) - REPEAT_WINDOW + 1),
        find_duplicate_offsets,
    )


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``key`` occurs more than once. Sorting ``values`` must also order them by ``key``."""

    def filter_adjacent_matches(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return let(sort_array(values), filter_adjacent_matches)
