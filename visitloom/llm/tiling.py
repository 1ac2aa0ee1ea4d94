"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

_PRIME = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(item: list[int], text: list[int], min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to length ``min_match``.

    Ties are broken by earliest position in ``item``, then in ``text``. Tiles never overlap but may match in any
    order, so reordered sentences are still detected.
    """
    item_marks = bytearray(len(item))
    text_marks = bytearray(len(text))

    def has_match(length: int) -> bool:
        hashes = {digest for _, digest in _rolling_hashes(item, item_marks, length)}
        return (
            any(
                digest in hashes
                for _, digest in _rolling_hashes(text, text_marks, length)
            )
            if hashes
            else False
        )

    tiles, max_length = [], min(len(item), len(text))
    while max_length >= min_match and has_match(min_match):
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )

        text_starts_by_hash = defaultdict(deque)
        for start, digest in _rolling_hashes(text, text_marks, length):
            text_starts_by_hash[digest].append(start)
        for start, digest in list(_rolling_hashes(item, item_marks, length)):
            if _overlaps_tile(item_marks, start, length):
                continue
            candidates = text_starts_by_hash[digest]
            while candidates and _overlaps_tile(text_marks, candidates[0], length):
                candidates.popleft()
            for text_start in candidates:
                is_unmarked = not _overlaps_tile(text_marks, text_start, length)
                if (
                    is_unmarked
                    and item[start : start + length]
                    == text[text_start : text_start + length]
                ):
                    item_marks[start : start + length] = text_marks[
                        text_start : text_start + length
                    ] = (b"\1" * length)
                    tiles.append(Tile(start, text_start, length))
                    break
        max_length = length - 1
    return tiles


def _overlaps_tile(marks: bytearray, start: int, length: int) -> bool:
    """Return whether a window overlaps a tile. Checking its ends is enough, as no tile is shorter than ``length``."""
    return bool(marks[start] or marks[start + length - 1])


def _rolling_hashes(
    tokens: list[int], marks: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each unmarked window of ``length`` tokens."""
    outgoing_weight = pow(_BASE, length, _PRIME)
    digest = 0
    run_length = 0
    for i, (token, is_marked) in enumerate(zip(tokens, marks)):
        if is_marked:
            digest = run_length = 0
            continue
        run_length += 1
        digest = (
            digest * _BASE
            + token
            - (tokens[i - length] * outgoing_weight if run_length > length else 0)
        ) % _PRIME
        if run_length >= length:
            yield i - length + 1, digest
