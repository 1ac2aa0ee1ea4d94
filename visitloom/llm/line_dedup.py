"""Deduplicate lines across a corpus, removing exact and near-duplicates of earlier lines by edit distance.

Near-duplicates are found by segment partitioning (Pass-Join; Li, Deng, Wang and Feng, 2011). Each line is indexed by
``max_edits + 1`` disjoint segments, so ``max_edits`` edits leave at least one unchanged and only slightly shifted. Each
line probes the index with the few substrings that could be such a segment in a line of equal or slightly shorter
length. Lengths are grouped into bands with a common segment width, so most lines probe a single band. Short lines are
allowed one edit and use a separate two-segment index.

Only hashes are shuffled for the full set of lines. Exact duplicates are combined map-side before the first shuffle,
and text is fetched only for lines that share a segment. Hot buckets, such as thousands of lines from one template, are
reindexed with their common prefix and suffix stripped, and any that remain hot are split across tasks. No Python code
runs on executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from visitloom.llm.edit_distance import (
    banded_distance,
    bigram_sketch,
    common_prefix_length,
    may_be_within_distance,
)
from visitloom.llm.expressions import has_word, let, with_struct_fields
from visitloom.llm.shuffles import (
    CELL_SIZE,
    in_cells,
    prompt_shuffle_cleanup,
    filter_candidate_buckets,
    join_doc_results,
)
from visitloom.llm.tables import doc_join_key, unique_column_name, text_or_empty
from visitloom.operators.joins import (
    lookup_join,
    lookup_join_by_salt_mask,
    collect_salt_mask,
)
from visitloom.sources.scratch import materialize, staged

# A bucket is considered hot if its pairwise comparisons would need more than this many cells.
CROWD_CELLS = 16
MAX_PEELINGS = 3


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates. The edit limit depends on the length of the longer line.

    Attributes:
        max_edits: maximum number of character insertions, deletions and substitutions.
        min_chars: shorter lines are allowed at most one edit, since a few edits would match unrelated lines.
        cell_side: approximate number of lines per task for a hot bucket. Doesn't affect the result.
        one_edit_chars: lines that are also shorter than this must match exactly, since one edit gives a different word.
    """

    max_edits: int = 2
    min_chars: int = 20
    cell_side: int = CELL_SIZE
    one_edit_chars: int = 12

    def __post_init__(self) -> None:
        if self.min_chars < self.narrowest_band:
            raise ValueError(
                f"{self.max_edits} edits need lines of at least {self.narrowest_band} characters"
            )

    @property
    def narrowest_band(self) -> int:
        return 2 ** self.max_edits.bit_length()


@dataclass(frozen=True)
class _SegmentIndex:
    """Index parameters for matching lines of ``shortest`` to ``longest`` characters within edit distance ``edits``."""

    edits: int
    shortest: int
    longest: int = 2**31 - 1


def dedupe_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines, adding or replacing the ``clean_text``, ``n_lines`` and ``n_removed_lines`` columns.

    A line is removed if it matches an earlier line, ordered by ``doc_id`` and then line number, even if that line is
    also removed. Blank lines are always kept and aren't counted. Null text is treated as empty, and null ids sort last.
    Rows with the same id and text are treated as one document and get the same result; different texts with the same
    id are ordered by hash. Exact duplicates are identified by their length and a 96-bit hash.
    """
    line_numbers_col = unique_column_name(docs, "staying_lines")
    with _materialize_line_matches(docs, matching) as (lines, pairs):
        retained_lines = lines.join(
            pairs.select("later.line_id"), "line_id", "left_anti"
        )
        per_doc = retained_lines.groupBy("place.doc").agg(
            collect_list("place.line_no").alias(line_numbers_col)
        )
        per_doc = materialize(per_doc, "staying-lines")
    rebuilt = let(
        split(text_or_empty(), "\n"),
        lambda doc_lines: _rebuild_text(doc_lines, coalesce(line_numbers_col, array())),
    )
    return with_struct_fields(join_doc_results(docs, per_doc), rebuilt).drop(
        line_numbers_col
    )


def similar_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return all pairs of matching, non-identical lines as ``earlier_line``, ``later_line`` and their distance ``edits``."""
    with _materialize_line_matches(docs, matching) as (_, pairs):
        line_cols = [
            col(f"{side}.line").alias(f"{side}_line") for side in ("earlier", "later")
        ]
        distance = banded_distance(
            col("earlier_line"), col("later_line"), matching.max_edits
        )
        return materialize(
            pairs.select(line_cols).distinct().withColumn("edits", distance),
            "similar-lines",
        )


@contextmanager
def _materialize_line_matches(
    docs: DataFrame, matching: LineMatchConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the distinct lines and their matching pairs, backed by scratch tables that exist until the context exits."""
    texts = docs.select(doc_join_key().alias("doc"), text_or_empty().alias("text"))
    with (
        prompt_shuffle_cleanup(docs.sparkSession),
        staged(_get_distinct_lines(texts, matching), "distinct-lines") as lines,
        staged(
            _find_candidate_entries(lines.select("line_id", "buckets")),
            "shared-segments",
        ) as entries,
        staged(
            _fetch_line_texts(texts, lines.join(entries, "line_id", "left_semi")),
            "candidate-lines",
        ) as candidates,
    ):
        yield lines, _find_matching_pairs(
            _reindex_hot_buckets(entries, candidates, matching).join(
                candidates, "line_id"
            ),
            matching,
        )


def _get_distinct_lines(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return one row per distinct line, with its first occurrence (``place``) and its index ``buckets``."""
    line = col("line")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    ).where(has_word(line))
    hashed = _with_buckets(
        lines.withColumn("scope", lit(0)), _plan_segment_indexes(matching)
    ).select(
        xxhash64(line).alias("digest"),
        F.hash(line).alias("checksum"),
        "length",
        struct("doc", "line_no").alias("place"),
        "buckets",
    )
    return (
        hashed.groupBy("digest", "checksum", "length")
        .agg(F.min("place").alias("place"), first("buckets").alias("buckets"))
        .select(monotonically_increasing_id().alias("line_id"), "place", "buckets")
    )


def _plan_segment_indexes(matching: LineMatchConfig) -> list[_SegmentIndex]:
    """Return the indexes to build. Each one's minimum length is lowered by its edit limit to cover shorter matches."""
    indexes = [
        _SegmentIndex(matching.max_edits, matching.min_chars - matching.max_edits)
    ]
    if matching.max_edits and matching.one_edit_chars < matching.min_chars:
        indexes.append(
            _SegmentIndex(
                1, max(matching.one_edit_chars - 1, 1), matching.min_chars - 1
            )
        )
    return indexes


def _allowed_edits(length: Column, matching: LineMatchConfig) -> Column:
    short_line_edits = when(
        length >= matching.one_edit_chars, min(matching.max_edits, 1)
    ).otherwise(0)
    return when(length >= matching.min_chars, matching.max_edits).otherwise(
        short_line_edits
    )


def _with_buckets(lines: DataFrame, indexes: list[_SegmentIndex]) -> DataFrame:
    """Add the ``length`` of each ``line`` and its ``buckets``, the blocking keys for matching within a ``scope``."""
    length = col("length")
    band = col("band")
    lowest_band = col("lowest_band")
    lines = lines.withColumns(
        {"length": F.length("line"), "buckets": array().cast("array<long>")}
    )
    for index in indexes:
        lower_band_keys = when(
            lowest_band < band, _bucket_keys(lowest_band, index, is_own=False)
        ).otherwise(array())
        all_keys = concat(
            "buckets", _bucket_keys(band, index, is_own=True), lower_band_keys
        )
        is_indexed = length.between(index.shortest, index.longest)
        lines = (
            lines.withColumn("band", _length_band(length, index))
            .withColumn(
                "lowest_band",
                _length_band(
                    greatest(length - index.edits, lit(index.shortest)), index
                ),
            )
            .withColumn("buckets", when(is_indexed, all_keys).otherwise(col("buckets")))
        )
    return lines


def _length_band(length: Column, index: _SegmentIndex) -> Column:
    """Return the lower bound of the band containing ``length``. There are up to eight bands per doubling of length."""
    step = greatest(
        F.pow(2, floor(log2(length)) - 3).cast("int"),
        lit(2 ** index.edits.bit_length()),
    )
    return length - length % step


def _bucket_keys(band: Column, index: _SegmentIndex, is_own: bool) -> Column:
    """Return a line's index keys for a band. The lowest bit is 1 for segments in its own band and 0 for probes.

    At least one unchanged segment has no more edits than segments before it, and likewise after it. Segments are
    therefore anchored at both ends of the line, and each probe shifts by at most the number of segments between it and
    its anchor.
    """
    last_segment = index.edits
    width = floor(band / (last_segment + 1)).cast("int")

    def build_key(segment: int, shift: int) -> Column:
        start = (
            segment * width
            if 2 * segment <= last_segment
            else col("length") - (last_segment + 1 - segment) * width
        )
        digest = xxhash64(
            "scope", band, lit(segment), col("line").substr(start + shift + 1, width)
        )
        return shiftleft(digest, 1).bitwiseOR(int(is_own and not shift))

    max_shifts = {
        segment: min(segment, last_segment - segment)
        for segment in range(last_segment + 1)
    }
    shifted_keys = [
        build_key(segment, shift)
        for segment, limit in max_shifts.items()
        for shift in range(-limit, limit + 1)
        if shift
    ]
    return array(*(build_key(segment, 0) for segment in max_shifts), *shifted_keys)


def _find_candidate_entries(lines: DataFrame) -> DataFrame:
    entries = lines.withColumn("key", explode("buckets"))
    entries = entries.withColumns(
        {"bucket": shiftright("key", 1), "is_host": col("key").bitwiseAND(1) == 1}
    )
    return filter_candidate_buckets(entries.drop("buckets", "key"), "line_id")


def _reindex_hot_buckets(
    entries: DataFrame, candidates: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Reduce skew by reindexing the lines in each hot bucket with their common prefix and suffix stripped.

    Stripping preserves edit distance, so no matches are lost. A few outliers can limit how much is stripped from a
    bucket, but they land in different buckets after reindexing, so the process is repeated.
    """
    is_hot = (
        col("n_hosts").cast("double") * col("n_guests")
        > CROWD_CELLS * matching.cell_side**2
    )
    line = col("line")
    prefix_len = col("head")
    suffix_len = col("tail")
    max_trim = col("shortest") - matching.narrowest_band
    finished_dfs, hot_entries = [entries.where(~is_hot)], entries.where(is_hot)
    for _ in range(MAX_PEELINGS):
        if hot_entries.isEmpty():
            break
        hot_lines = (
            hot_entries
            if "line" in hot_entries.columns
            else hot_entries.join(candidates.select("line_id", line), "line_id")
        )
        # The common prefix of the lexicographic min and max is shared by all lines. Reversing gives the common suffix.
        min_max_aggs = [
            agg_fn(text) for text in (line, reverse(line)) for agg_fn in (F.min, F.max)
        ]
        trim_lengths = (
            hot_lines.groupBy("bucket")
            .agg(
                *min_max_aggs,
                F.min(F.length(line)),
                collect_salt_mask("line_id", lit(True)),
            )
            .toDF(
                "bucket",
                "first",
                "last",
                "first_reversed",
                "last_reversed",
                "shortest",
                "_salts",
            )
            .withColumn(
                "head", least(common_prefix_length(col("first"), col("last")), max_trim)
            )
            .withColumn(
                "tail",
                least(
                    common_prefix_length(col("first_reversed"), col("last_reversed")),
                    max_trim - prefix_len,
                ),
            )
            .select(
                "bucket",
                "_salts",
                prefix_len,
                suffix_len,
                (5 * (prefix_len + suffix_len) > col("shortest")).alias(
                    "is_worthwhile"
                ),
            )
        )
        hot_lines = materialize(
            lookup_join_by_salt_mask(hot_lines, trim_lengths, ["bucket"], "line_id"),
            "crowds",
        )
        trimmed_line = line.substr(
            prefix_len + 1, F.length(line) - prefix_len - suffix_len
        ).alias("line")
        scope = xxhash64(left(line, prefix_len), right(line, suffix_len)).alias("scope")
        trimmed_df = (
            hot_lines.where("is_worthwhile")
            .select("line_id", trimmed_line, scope)
            .distinct()
        )
        trimmed_df = _with_buckets(
            trimmed_df, [_SegmentIndex(matching.max_edits, matching.narrowest_band)]
        )
        reindexed = materialize(
            _find_candidate_entries(trimmed_df.select("line_id", line, "buckets")),
            "shared-segments",
        )
        finished_dfs += [hot_lines.where("NOT is_worthwhile"), reindexed.where(~is_hot)]
        hot_entries = reindexed.where(is_hot)
    return reduce(
        lambda acc, df: acc.union(df),
        (df.select(entries.columns) for df in [*finished_dfs, hot_entries]),
    )


def _fetch_line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the text, length and bigram sketch of the given lines, splitting each document only once."""
    lines_by_doc = lines.groupBy("place.doc").agg(
        collect_list(struct("line_id", "place")).alias("wanted")
    )

    def attach_text(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line_ref: line_ref.withField(
                "line", doc_lines[line_ref.place.line_no]
            ),
        )

    fetched = (
        lookup_join(texts, lines_by_doc, ["doc"], "inner")
        .select(inline(let(split("text", "\n"), attach_text)))
        .distinct()
    )
    return fetched.withColumns(
        {"length": F.length("line"), "sketch": bigram_sketch(col("line"))}
    )


def _find_matching_pairs(entries: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the matching line pairs in each bucket, as ``earlier`` and ``later`` structs of position, id and text.

    All predicates are part of the join condition, cheapest first, so non-matching pairs are never materialized.
    """
    details = struct("place", "line_id", "line").alias("details")
    entries = entries.select("*", details).drop("place", "line")
    index_entries, probe_entries = in_cells(entries, "line_id", matching.cell_side)
    indexed = col("host.details")
    probe = col("guest.details")
    max_edits = matching.max_edits

    length_diff = col("guest.length") - col("host.length")
    is_canonical_order = (length_diff > 0) | (
        col("host.line_id") < col("guest.line_id")
    )
    is_candidate = length_diff.between(0, max_edits) & may_be_within_distance(
        col("host.sketch"), col("guest.sketch"), max_edits
    )
    allowed_edits = _allowed_edits(col("guest.length"), matching)
    is_match = when(
        is_candidate & is_canonical_order,
        banded_distance(indexed.line, probe.line, max_edits) <= allowed_edits,
    )
    pairs = (
        probe_entries.alias("guest")
        .join(index_entries.alias("host"), ["bucket", "cell"])
        .where(is_match)
    )
    return pairs.select(
        least(indexed, probe).alias("earlier"), greatest(indexed, probe).alias("later")
    )


def _rebuild_text(lines: Column, retained_line_nos: Column) -> Column:
    def build_result(blank_line_nos: Column) -> Column:
        output_lines = transform(
            sort_array(concat(retained_line_nos, blank_line_nos)),
            lambda line_no: lines[line_no],
        )
        n_lines = (size(lines) - size(blank_line_nos)).cast("long")
        return struct(
            n_lines.alias("n_lines"),
            (n_lines - size(retained_line_nos)).alias("n_removed_lines"),
            concat_ws("\n", output_lines).alias("clean_text"),
        )

    return let(
        array_compact(
            transform(lines, lambda line, line_no: when(~has_word(line), line_no))
        ),
        build_result,
    )
