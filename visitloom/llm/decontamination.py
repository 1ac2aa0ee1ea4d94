"""Detect documents that contain a benchmark item, even with reordered sentences or a few changed words.

Documents are matched to items on seeds, which are hashed n-grams of ``min_match`` words. A small benchmark is
broadcast as an index that each task probes with its documents' seeds. A larger benchmark stays distributed, and the
two sides are joined on their seeds. For candidate pairs whose shared seeds could cover enough of the item, greedy
string tiling computes the actual coverage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
)

from visitloom.llm.batches import (
    BATCH_BYTES,
    bounded_batches,
    equal_value_slices,
    map_rows,
    ship_package,
)
from visitloom.llm.shuffles import prompt_shuffle_cleanup, join_doc_results
from visitloom.llm.tables import doc_join_key, text_or_empty
from visitloom.llm.tiling import find_greedy_tiles
from visitloom.llm.words import (
    TokenizedTexts,
    isin_sorted,
    expand_ranges,
    window_hashes,
)
from visitloom.operators.joins import lookup_join, salted_lookup_join
from visitloom.sources.scratch import materialize, staged

_MATCHES_SCHEMA = "doc_id long, doc struct<id: long, content: long>, item_id long, coverage double, n_tiles long"
_FILTER_BITS = 22
_BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching documents to benchmark items.

    Attributes:
        min_match: Minimum number of consecutive words that count as overlap. Shorter items never match.
        min_coverage: Minimum fraction of the item's words that tiles must cover.
        block_bytes: Broadcast threshold for benchmark text; larger benchmarks are joined. Does not affect the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items``, and the ``item_id`` and ``coverage`` of the
    item with the highest coverage.

    Existing columns with these names are replaced. Ties are broken by smallest item ID. Duplicate rows get the same
    result, and null or empty texts are never flagged. See ``benchmark_matches`` for the matching rules.
    """
    matches = (
        _find_matches(docs, benchmark, config)
        .groupBy("doc", "item_id")
        .agg(F.max("coverage").alias("coverage"))
    )
    doc_results = matches.groupBy("doc").agg(
        count("*").alias("n_items"),
        F.min(struct(-col("coverage"), "item_id")).item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = join_doc_results(docs, materialize(doc_results, "contaminated-documents"))
    return flagged.withColumns(
        {"n_items": coalesce("n_items", lit(0)), "contaminated": isnotnull("n_items")}
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``n_tiles`` for each matching document and benchmark row pair.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Words are lowercased and stripped of
    non-alphanumeric characters before comparison. Null IDs are preserved, and null texts never match.
    """
    return _find_matches(docs, benchmark, config).drop("doc")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    ship_package(docs.sparkSession)
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(col("doc_id").cast("long"), doc_join_key().alias("doc"), text)
    items = benchmark.select(col("item_id").cast("long"), text).where(col("text") != "")
    if (items.agg(F.sum(octet_length("text"))).first()[0] or 0) > config.block_bytes:
        return _match_by_join(texts, items, config)
    table = items.toArrow()
    return _match_by_broadcast(
        texts,
        _SeedIndex(table["item_id"].to_pylist(), table["text"].to_pylist(), config),
    )


def _match_by_join(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Match against a benchmark of any size in two corpus passes: seed extraction, then tiling."""
    with (
        prompt_shuffle_cleanup(texts.sparkSession),
        staged(
            items.withColumn("item", monotonically_increasing_id()), "benchmark-items"
        ) as items,
        staged(
            _extract_item_seeds(items, config.min_match), "item-seeds"
        ) as item_seeds,
        staged(
            _extract_doc_seeds(texts, _build_seed_bitmap(item_seeds), config.min_match),
            "document-seeds",
        ) as doc_seeds,
        staged(
            _find_candidate_pairs(doc_seeds, item_seeds, config), "promising-pairs"
        ) as pairs,
    ):
        pairs = salted_lookup_join(
            pairs,
            items.withColumnRenamed("text", "item_text"),
            ["item"],
            "inner",
            spread_by="doc",
        )
        return materialize(
            _verify_candidate_pairs(
                lookup_join(texts, pairs, ["doc"], "inner"), config
            ),
            "benchmark-matches",
        )


def _iter_seed_batches(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray, np.ndarray]]:
    """Yield each size-limited batch with its normalized words, seed start positions and seed hashes."""
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        words = _normalize_words(batch["text"])
        starts = words.window_starts(min_match)
        yield batch, words, starts, window_hashes(words.hashes(), min_match)[
            starts
        ].view(np.int64)


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return one row per ``item`` and ``seed``, with the seed positions in ``starts`` and the item's ``n_words``."""

    def explode_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, starts, seeds in _iter_seed_batches(batches, min_match):
            row_indices = words.text_numbers()[starts]
            item_cols = {
                "item": batch["item"].take(row_indices),
                "n_words": words.lengths[row_indices],
            }
            yield pa.record_batch(
                item_cols
                | {"seed": seeds, "start": starts - words.offsets[row_indices]}
            )

    exploded = items.mapInArrow(
        explode_seeds, "item long, n_words long, seed long, start long"
    )
    return exploded.groupBy("item", "n_words", "seed").agg(
        collect_list("start").alias("starts")
    )


def _build_seed_bitmap(item_seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap with one bit set per seed, to filter out most unmatched seeds before the shuffle."""
    word_index = shiftright("seed", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    masks = (
        item_seeds.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bitmap


def _extract_doc_seeds(
    texts: DataFrame, bitmap: np.ndarray, min_match: int
) -> DataFrame:
    """Return the distinct (``doc``, ``seed``) pairs whose seed passes the ``bitmap`` filter."""

    def explode_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, starts, seeds in _iter_seed_batches(batches, min_match):
            is_set = (
                bitmap[(seeds >> 6) & (_BITMAP_WORDS - 1)] >> (seeds & 63)
            ) & 1 == 1
            row_indices = words.text_numbers()[starts[is_set]]
            yield pa.record_batch(
                {"doc": batch["doc"].take(row_indices), "seed": seeds[is_set]}
            )

    return texts.mapInArrow(
        explode_seeds, "doc struct<id: long, content: long>, seed long"
    ).distinct()


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs with enough seed coverage, which is an upper bound on tile coverage."""
    hits = salted_lookup_join(
        doc_seeds, item_seeds, ["seed"], "inner", spread_by="doc"
    ).groupBy("doc", "item", "n_words")
    pairs = hits.agg(sort_array(flatten(collect_list("starts"))).alias("starts"))
    increments = transform(
        "starts",
        lambda start, i: least(start - get("starts", i - 1), lit(config.min_match)),
    )
    n_covered = aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)
    return pairs.where(n_covered / col("n_words") >= config.min_coverage).select(
        "doc", "item"
    )


def _verify_candidate_pairs(pairs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute tile coverage for each (``text``, ``item_text``) pair and keep those that reach ``min_coverage``."""
    min_match = config.min_match

    def compute_coverage(texts: pa.Array, item_texts: pa.Array) -> list[pa.Array]:
        coverages, n_tiles = [], []
        tokenized = map(_normalize_words, (texts, item_texts))
        for text, item in zip(
            *(np.split(words.hashes(), words.offsets[1:-1]) for words in tokenized)
        ):
            starts = np.flatnonzero(
                isin_sorted(
                    window_hashes(text, min_match),
                    np.sort(window_hashes(item, min_match)),
                )
            )
            tiles = find_greedy_tiles(
                item.tolist(),
                _extract_window_tokens(text, starts, min_match),
                min_match,
            )
            coverages.append(sum(tile.length for tile in tiles) / len(item))
            n_tiles.append(len(tiles))
        return [pa.array(coverages), pa.array(n_tiles)]

    inputs = [col("text"), col("item_text")]
    keep = ["doc_id", "doc", "item_id"]
    scored_pairs = map_rows(
        pairs, inputs, compute_coverage, "coverage double, n_tiles long", keep
    )
    return scored_pairs.where(col("coverage") >= config.min_coverage)


def _match_by_broadcast(texts: DataFrame, index: _SeedIndex) -> DataFrame:
    index_bc = texts.sparkSession.sparkContext.broadcast(index)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            if matches := list(index_bc.value.matches(_normalize_words(batch["text"]))):
                row_indices, item_ids, coverages, n_tiles = map(list, zip(*matches))
                doc_cols = {
                    name: batch[name].take(row_indices) for name in ("doc_id", "doc")
                }
                match_cols = {
                    "item_id": pa.array(item_ids, pa.int64()),
                    "coverage": coverages,
                    "n_tiles": n_tiles,
                }
                yield pa.record_batch(doc_cols | match_cols)

    try:
        return materialize(
            texts.mapInArrow(match_partition, _MATCHES_SCHEMA), "benchmark-matches"
        )
    finally:
        index_bc.destroy()


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    lowercased = pc.utf8_lower(words.spellings)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    return words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))


class _SeedIndex:
    """In-memory index of benchmark item seeds, sorted by hash."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], config: OverlapConfig
    ) -> None:
        words = _normalize_words(pa.array(texts, pa.string()))
        self._item_ids = item_ids
        self._overlap = config
        self._tokens = words.hashes()
        self._offsets = words.offsets
        starts = words.window_starts(config.min_match)
        seeds = window_hashes(self._tokens, config.min_match)[starts]
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._starts = starts[order]
        self._is_seed_prefix = np.zeros(2**_FILTER_BITS, bool)
        self._is_seed_prefix[seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, float, int]]:
        """Yield the text index, item ID, coverage and tile count of each match."""
        min_match = self._overlap.min_match
        tokens = words.hashes()
        starts = words.window_starts(min_match)
        seeds = window_hashes(tokens, min_match)
        starts = starts[
            self._is_seed_prefix[seeds[starts] >> np.uint64(64 - _FILTER_BITS)]
        ]
        starts = starts[isin_sorted(seeds[starts], self._seeds)]
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for hits in equal_value_slices(text_indices):
            for item, shared_seeds in self._promising_items(
                np.unique(seeds[starts[hits]])
            ):
                item_tokens = self._tokens[
                    self._offsets[item] : self._offsets[item + 1]
                ].tolist()
                match_starts = starts[hits][
                    isin_sorted(seeds[starts[hits]], shared_seeds)
                ]
                tiles = find_greedy_tiles(
                    item_tokens,
                    _extract_window_tokens(tokens, match_starts, min_match),
                    min_match,
                )
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= self._overlap.min_coverage:
                    yield int(text_indices[hits.start]), self._item_ids[
                        item
                    ], coverage, len(tiles)

    def _promising_items(self, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate item for a text's distinct ``seeds``, together with the seeds they share.

        A candidate's seed coverage, an upper bound on its tile coverage, must reach ``min_coverage``.
        """
        left = np.searchsorted(self._seeds, seeds)
        right = np.searchsorted(self._seeds, seeds, side="right")
        entries = expand_ranges(left, right - left)
        entries = entries[np.argsort(self._starts[entries])]
        starts = self._starts[entries]
        min_match = self._overlap.min_match
        items, boundaries = np.unique(
            np.searchsorted(self._offsets, starts, side="right") - 1, return_index=True
        )
        n_covered = np.add.reduceat(
            np.minimum(np.diff(starts, prepend=-min_match), min_match), boundaries
        )
        is_candidate = (
            n_covered / (self._offsets[items + 1] - self._offsets[items])
            >= self._overlap.min_coverage
        )
        boundaries = np.append(boundaries, len(entries))
        for i in np.flatnonzero(is_candidate):
            yield items[i], np.sort(
                self._seeds[entries[boundaries[i] : boundaries[i + 1]]]
            )


def _extract_window_tokens(
    tokens: np.ndarray, starts: np.ndarray, length: int
) -> list[int]:
    """Return the tokens in the windows at ``starts``, replacing each gap with a sentinel that matches no item.

    These windows contain every possible tile.
    """
    positions = np.unique(expand_ranges(starts, np.full(len(starts), length)))
    return np.insert(
        tokens[positions].astype(object), np.flatnonzero(np.diff(positions) > 1) + 1, -1
    ).tolist()
