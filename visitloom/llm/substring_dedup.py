"""Remove substrings that already occurred earlier in the corpus.

A window of words can be a duplicate only if all shorter windows inside it are. Short windows are therefore counted
first, only passages made up of duplicate windows remain candidates, and the window length doubles until no candidates
are left. ``count_duplicates_by_length`` reports every level. ``remove_duplicate_substrings`` stops at the configured
window length, since any longer duplicate is a run of duplicate windows of that length.

Documents are grouped into chunks of a few megabytes. Each chunk emits its distinct windows once, packed by hash
bucket, and receives those that also occur in other chunks. This limits skew: a passage found in a third of all
documents adds only one entry per chunk to its buckets. The bucket count scales with the corpus so that each bucket
holds about a million entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from visitloom.llm.batches import (
    BATCH_BYTES,
    from_byte_buffer,
    equal_value_slices,
    map_rows,
    lengths_to_offsets,
    get_value_sizes,
    unpack_arrays,
)
from visitloom.llm.expressions import WORD_CHARACTER, let, with_struct_fields
from visitloom.llm.shuffles import prompt_shuffle_cleanup, join_doc_results
from visitloom.llm.tables import MAX_DOC_ID, doc_join_key, text_or_empty
from visitloom.llm.words import (
    TokenizedTexts,
    count_words,
    isin_sorted,
    expand_ranges,
    window_hashes,
)
from visitloom.sources.scratch import materialize, staged

_PASSAGE_SCHEMA = (
    "chunk long, id long, content long, start long, n_words long, text string"
)
_SPAN_SCHEMA = "doc_id long, window long, start long, stop long"

# A full-length window: its 128-bit hash and start position. Big-endian, so that a bytewise sort follows field order.
_OCCURRENCE_DTYPE = np.dtype(
    [("hash", ">u8"), ("check", ">u8"), ("id", ">u8"), ("start", ">u4")]
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Only ``window`` affects the result.

    Attributes:
        window: minimum number of consecutive words that count as a duplicate.
        first_window: initial window length, before doubling.
        chunk_bytes: bytes of text that one task processes at a time.
        bucket_windows: number of windows that one task compares at a time.
    """

    window: int = 20
    first_window: int = 5
    chunk_bytes: int = BATCH_BYTES
    bucket_windows: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.window, self.first_window) < 1:
            raise ValueError("a window holds at least one word")


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every window of words that also occurs at a smaller ``doc_id`` or earlier in the same text.

    Adds or replaces ``clean_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (word index ranges, which may
    overlap). The words left in ``clean_text`` keep their trailing whitespace. Duplicates are detected on the original
    input. Null texts are treated as empty, and null ids sort last. Rows that share an id are compared by word index
    only, so identical rows don't count as duplicates of each other and get the same result.
    """
    doc_key = struct("id", "content").alias("doc")
    span = struct("start", (col("start") + col("n_words")).alias("stop"))
    with prompt_shuffle_cleanup(docs.sparkSession), _CandidatePassages() as candidates:
        candidates.store(_chunk_documents(docs, config))
        word_counts = materialize(
            candidates.passages.select(doc_key, "n_words"), "document-sizes"
        )
        if first_level := next(_iter_doubling_windows(candidates, config), None):
            _keep_later_occurrences(candidates, *first_level)
        duplicates_by_doc = candidates.passages.where("n_words > 0").groupBy(doc_key)
        spans = duplicates_by_doc.agg(
            sort_array(collect_set(span)).alias("removed_spans")
        )
        doc_results = materialize(
            word_counts.distinct().join(spans, "doc", "left"), "repeated-spans"
        )
    joined = join_doc_results(docs, doc_results).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_struct_fields(
        joined, _remove_spans(text_or_empty(), col("n_words"), col("removed_spans"))
    )


def count_duplicates_by_length(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the spans that ``remove_duplicate_substrings`` would remove at each window length.

    The length starts at ``config.window`` and doubles until no duplicates remain. This separates boilerplate phrases
    from copied pages, and shows how much text a given window would remove. Each row is a range of word indices, from
    ``start`` up to ``stop``, for one ``doc_id`` and ``window``. Spans may overlap and are deduplicated across rows
    that share an id. Texts without duplicates produce no rows, and other columns are ignored.
    """
    doc_id = nullif("id", lit(MAX_DOC_ID)).alias("doc_id")
    stop = (col("start") + col("n_words")).alias("stop")
    span_dfs = [docs.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)]
    with prompt_shuffle_cleanup(docs.sparkSession), _CandidatePassages() as candidates:
        candidates.store(_chunk_documents(docs, config))
        for length, n_buckets in _iter_doubling_windows(candidates, config):
            with candidates.branch() as duplicates:
                _keep_later_occurrences(duplicates, length, n_buckets)
                spans = duplicates.passages.select(
                    doc_id, lit(length).cast("long").alias("window"), "start", stop
                )
                span_dfs.append(materialize(spans.distinct(), "repeated-spans"))
    return reduce(lambda acc, df: acc.union(df), span_dfs)


def _iter_doubling_windows(
    candidates: _CandidatePassages, config: SubstringDedupConfig
) -> Iterator[tuple[int, int]]:
    """Filter ``candidates`` in place at doubling window lengths until no passages remain.

    Yields the window length and required bucket count for each length from ``config.window`` on.
    """
    min_buckets = candidates.passages.sparkSession.sparkContext.defaultParallelism
    length = min(config.first_window, config.window)
    while n_words := candidates.passages.agg(F.sum("n_words")).first()[0]:
        n_buckets = max(min_buckets, n_words // config.bucket_windows + 1)
        if length >= config.window:
            yield length, n_buckets
        next_length = (
            min(2 * length, config.window) if length < config.window else 2 * length
        )
        _keep_candidates(candidates, length, next_length, n_buckets)
        length = next_length


class _CandidatePassages(ExitStack):
    """Passages that may still contain duplicates. Only the latest scratch table is kept, and is deleted on exit."""

    passages: DataFrame

    def store(self, passages: DataFrame) -> None:
        with self.pop_all():
            self.passages = self.enter_context(staged(passages, "passages"))

    def branch(self) -> _CandidatePassages:
        """Return a copy that can be filtered without affecting this instance."""
        other = _CandidatePassages()
        other.passages = self.passages
        return other


def _chunk_documents(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return one passage per document, assigned to a chunk. A chunk's id is the row id of its first row."""

    def build_chunk(texts: pa.Array, row_ids: pa.Array) -> list[pa.Array]:
        return [pa.repeat(row_ids[0], len(texts)), pa.array(count_words(texts)), texts]

    keyed_docs = docs.select(
        doc_join_key().alias("doc"), text_or_empty().alias("text")
    ).select("doc.*", "text")
    inputs = [col("text"), monotonically_increasing_id()]
    schema = "chunk long, n_words long, text string"
    chunked = map_rows(
        keyed_docs, inputs, build_chunk, schema, ["id", "content"], config.chunk_bytes
    )
    return chunked.withColumn("start", lit(0).cast("long"))


def _keep_candidates(
    candidates: _CandidatePassages, length: int, next_length: int, n_buckets: int
) -> None:
    """Keep spans of at least ``next_length`` words in which every window of ``length`` has a duplicate hash.

    A window is keyed by its bucket plus 32 hash bits. A collision only retains a false positive for one more level.
    """

    def get_window_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(length)
        return starts, window_hashes(words.hashes(), length)[starts] % np.uint64(
            n_buckets << 32
        )

    def emit_distinct_keys(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(get_window_keys(TokenizedTexts.of(chunk["text"]))[1])
        keys = keys[_is_run_start(keys)]
        return keys >> np.uint64(32), keys.astype(np.uint32)

    def find_shared_keys(
        bucket: int, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_shared = isin_sorted(entries, _find_duplicate_keys(entries))
        return is_shared, entries[is_shared].astype(np.uint64) | np.uint64(bucket << 32)

    def filter_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        words = TokenizedTexts.of(chunk["text"])
        starts, keys = get_window_keys(words)
        duplicate_keys = np.sort(
            np.concatenate(
                [
                    _find_duplicate_keys(keys),
                    unpack_arrays(responses["entries"], np.uint64),
                ]
            )
        )
        return _merge_windows_into_passages(
            chunk, words, starts[isin_sorted(keys, duplicate_keys)], length, next_length
        )

    _filter_by_bucket_exchange(
        candidates,
        np.dtype(np.uint32),
        emit_distinct_keys,
        find_shared_keys,
        filter_chunk,
    )


def _keep_later_occurrences(
    candidates: _CandidatePassages, length: int, n_buckets: int
) -> None:
    """Keep spans in which every window of ``length`` has an earlier occurrence."""

    def get_occurrences(
        chunk: pa.Table, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(length)
        row_indices = words.text_numbers()[starts]
        occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
        for seed, field in enumerate(["hash", "check"]):
            occurrences[field] = window_hashes(words.hashes(seed), length)[starts]
        occurrences["id"] = chunk["id"].to_numpy().view(np.uint64)[
            row_indices
        ] ^ np.uint64(2**63)
        occurrences["start"] = (
            chunk["start"].to_numpy()[row_indices] + starts - words.offsets[row_indices]
        )
        return starts, occurrences

    def emit_first_occurrences(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        occurrences = get_occurrences(chunk, TokenizedTexts.of(chunk["text"]))[1]
        first_occurrences = occurrences[
            _earliest(occurrences) == np.arange(len(occurrences))
        ]
        return first_occurrences["hash"] % np.uint64(n_buckets), first_occurrences

    def find_earlier_occurrences(
        bucket: int, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        earliest = entries[_earliest(entries)]
        is_duplicate = earliest != entries
        return is_duplicate, earliest[is_duplicate]

    def filter_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        words = TokenizedTexts.of(chunk["text"])
        starts, local = get_occurrences(chunk, words)
        combined = np.concatenate(
            [local, unpack_arrays(responses["entries"], _OCCURRENCE_DTYPE)],
            dtype=_OCCURRENCE_DTYPE,
        )
        return _merge_windows_into_passages(
            chunk,
            words,
            starts[combined[_earliest(combined)[: len(local)]] != local],
            length,
            length,
        )

    _filter_by_bucket_exchange(
        candidates,
        _OCCURRENCE_DTYPE,
        emit_first_occurrences,
        find_earlier_occurrences,
        filter_chunk,
    )


def _filter_by_bucket_exchange(
    candidates: _CandidatePassages,
    dtype: np.dtype,
    map_chunk: Callable,
    reduce_bucket: Callable,
    filter_chunk: Callable,
) -> None:
    """Filter the candidate passages with one round trip between chunks and hash buckets.

    ``map_chunk`` maps a chunk's passages to bucket ids and entries of ``dtype``. ``reduce_bucket`` takes all entries
    of a bucket, and returns a mask of the entries that get a response, along with those responses. ``filter_chunk``
    takes a chunk's passages and its responses, and returns the passages to keep.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in equal_value_slices(batch["chunk"].to_numpy()):
                buckets, entries = map_chunk(pa.table(batch[chunk_slice]))
                order = np.argsort(buckets, kind="stable")
                bucket_starts = np.flatnonzero(_is_run_start(buckets[order]))
                payloads = _packed(entries[order], np.append(bucket_starts, len(order)))
                chunk_ids = pa.repeat(batch["chunk"][chunk_slice.start], len(payloads))
                bucket_ids = buckets[order[bucket_starts]].astype(np.int64)
                yield pa.record_batch(
                    {"bucket": bucket_ids, "chunk": chunk_ids, "entries": payloads}
                )

    def build_responses(requests: pa.Table) -> pa.Table:
        has_response, entries = reduce_bucket(
            requests["bucket"][0].as_py(), unpack_arrays(requests["entries"], dtype)
        )
        offsets = lengths_to_offsets(has_response)[
            lengths_to_offsets(get_value_sizes(requests["entries"]) // dtype.itemsize)
        ]
        return pa.table(
            {"chunk": requests["chunk"], "entries": _packed(entries, offsets)}
        ).filter(np.diff(offsets) > 0)

    requests = candidates.passages.mapInArrow(
        build_requests, "bucket long, chunk long, entries binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        build_responses, "chunk long, entries binary"
    )
    # Stage the responses to free the requests' shuffle files before the passages are shuffled.
    with staged(responses, "replies") as staged_responses:
        candidates.store(
            candidates.passages.groupBy("chunk")
            .cogroup(staged_responses.groupBy("chunk"))
            .applyInArrow(filter_chunk, _PASSAGE_SCHEMA)
        )


def _packed(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_byte_buffer(entries.view(np.uint8), offsets * entries.itemsize).cast(
        pa.binary()
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[~_is_run_start(sorted_keys)]


def _earliest(occurrences: np.ndarray) -> np.ndarray:
    """For each occurrence, return the index of the earliest occurrence of the same window."""
    order = np.argsort(occurrences.view(f"S{occurrences.itemsize}"))
    is_first = _is_run_start(occurrences["hash"][order]) | _is_run_start(
        occurrences["check"][order]
    )
    earliest = np.empty(len(occurrences), np.int64)
    earliest[order] = order[is_first][np.cumsum(is_first) - 1]
    return earliest


def _merge_windows_into_passages(
    chunk: pa.Table,
    words: TokenizedTexts,
    starts: np.ndarray,
    length: int,
    min_words: int,
) -> pa.Table:
    """Merge windows at consecutive ``starts`` into passages, dropping those shorter than ``min_words``."""
    row_indices = words.text_numbers()[starts]
    run_starts = np.flatnonzero(
        _is_run_start(starts - np.arange(len(starts))) | _is_run_start(row_indices)
    )
    n_words = np.diff(run_starts, append=len(starts)) + length - 1
    run_starts = run_starts[n_words >= min_words]
    n_words = n_words[n_words >= min_words]
    row_indices, starts = row_indices[run_starts], starts[run_starts]
    passage_words = TokenizedTexts(
        words.spellings,
        words.codes[expand_ranges(starts, n_words)],
        lengths_to_offsets(n_words),
    )
    key_columns = {
        name: chunk[name].take(row_indices) for name in ("chunk", "id", "content")
    }
    start = chunk["start"].to_numpy()[row_indices] + starts - words.offsets[row_indices]
    return pa.table(
        {
            **key_columns,
            "start": start,
            "n_words": n_words,
            "text": passage_words.joined(),
        }
    )


def _remove_spans(text: Column, n_words: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text`` and return a struct of ``n_removed`` and ``clean_text``.

    Both the starts and the stops of ``spans`` must be in ascending order.
    """
    gap_starts = concat(array(lit(0)), spans.stop)
    gap_stops = concat(spans.start, array(n_words))

    def select_words_outside_spans(words: Column) -> Column:
        def slice_gap(start: Column, stop: Column) -> Column:
            return F.slice(
                words,
                (start + 1).cast("int"),
                greatest(stop - start, lit(0)).cast("int"),
            )

        return flatten(zip_with(gap_starts, gap_stops, slice_gap))

    def build_result(n_removed: Column, clean_text: Column) -> Column:
        return struct(
            n_removed.cast("long").alias("n_removed"), clean_text.alias("clean_text")
        )

    remaining_words = let(
        regexp_extract_all(text, lit(rf"{WORD_CHARACTER}+\s*"), 0),
        select_words_outside_spans,
    )
    cleaned = let(
        remaining_words,
        lambda words: build_result(n_words - size(words), concat_ws("", words)),
    )
    return when(size(spans) == 0, build_result(lit(0), text)).otherwise(cleaned)
