"""Byte-pair encoding (BPE) of a single text using dynamic programming over its prefixes.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair is compatible, meaning
that encoding the pair alone yields the same two tokens. Each prefix therefore has exactly one valid last token: the
one compatible with the last token of the preceding bytes. The last-token table grows byte by byte and existing entries
never change, so incremental encoding is exact. Words of typical length share one lazily filled table, keyed by prefix.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate

import regex

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The pattern is defined on Unicode 16, so it treats them as symbols.
POST_UNICODE_16_RANGES = """
    0558-0558 058B-058C 088F-088F 0C5C-0C5C 0CDC-0CDC 208F-208F 209D-209F A7CE-A7CF A7D2-A7D2 A7D4-A7D4 A7DD-A7DD
    A7E2-A7E2 A7F1-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A-11B0A 11DB0-11DDB
    11DE0-11DE9 11DF1-11DF1 1246F-1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168-1B168 1D6A6-1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

SHARED_PREFIX_BYTES = 64
CACHE_MAX_ENTRIES = 250_000
CACHE_MAX_BYTES = 16 << 20


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-id mapping. Each line holds a base64-encoded token and its id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that returns the matches of SPLIT_PATTERN under Unicode 16.

    Most texts contain only Basic Multilingual Plane (BMP) characters. These use the faster ``re`` engine, with the
    character classes expanded into explicit ranges.
    """
    excluded = "".join(
        "-".join(chr(int(end, 16)) for end in span.split("-"))
        for span in POST_UNICODE_16_RANGES.split()
    )
    bmp_chars = "".join(map(chr, range(0x10000)))

    def compile_pattern(pattern: str) -> regex.Pattern:
        return regex.compile(
            re.sub(r"\\p\{.\}", lambda match: f"[{match[0]}--[{excluded}]]", pattern),
            regex.VERSION1,
        )

    def expand_char_class(match: re.Match) -> str:
        runs = compile_pattern(f"{match[0]}+").findall(bmp_chars)
        return (
            "["
            + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            + "]"
        )

    split_unicode = compile_pattern(SPLIT_PATTERN).findall
    split_bmp = re.compile(
        re.sub(r"\[.*?\]|\\p\{.\}|\\[sS]", expand_char_class, SPLIT_PATTERN)
    ).findall
    has_non_bmp = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: (
        split_unicode(text)
        if not text.isascii() and has_non_bmp(text)
        else split_bmp(text)
    )


class _BoundedCache(dict):
    """Memoization cache that is cleared when the entry count or total key length reaches its limit."""

    def __init__(self, function: Callable) -> None:
        self._function, self._held = function, 0

    def __missing__(self, key: Hashable):
        if len(self) >= CACHE_MAX_ENTRIES or self._held >= CACHE_MAX_BYTES:
            self.clear()
            self._held = 0
        self._held += len(key)
        value = self[key] = self._function(key)
        return value


class PrefixEncoder:
    """Byte-level BPE encoder. ``ranks`` maps each token to its id, which also defines the merge order."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._packed = {
            token: array("i", [rank]).tobytes() for token, rank in ranks.items()
        }
        self._split = build_pretokenizer()
        self._histories = _BoundedCache(self._merge_history)
        self._fits = _BoundedCache(self._stay_apart)
        self._last_tokens = _BoundedCache(self._find_last_token)
        self._pieces = _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        """Encode a text into token ids, packed as 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def knows(self, ids: Sequence[int | None]) -> bool:
        return all(token_id in self._tokens for token_id in ids)

    def extend(self, data: bytes, last_tokens: list[bytes]) -> list[bytes]:
        """Extend a prefix's ``last_tokens`` table in place to cover ``data``. Pass ``[b""]`` for the empty prefix."""
        ranks, is_compatible = self._ranks, self._fits
        for end in range(len(last_tokens), len(data) + 1):
            for start in reversed(range(end)):
                token = data[start:end]
                if token in ranks and is_compatible[last_tokens[start], token]:
                    break
            last_tokens.append(token)
        return last_tokens

    def trace(self, last_tokens: Sequence[bytes], end: int) -> list[int]:
        """Return the token ids of the first ``end`` bytes by backtracking through ``last_tokens``."""
        ids = []
        while end:
            ids.append(self._ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]

    def splice(
        self, ids: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the token ids after replacing bytes ``start`` to ``end``, re-encoding only the surrounding words."""
        tokens = [self._tokens[token_id] for token_id in ids]
        offsets = [0, *accumulate(map(len, tokens))]
        start = min(max(start, 0), offsets[-1])
        end = min(max(end, start), offsets[-1])

        def is_word_start(index: int) -> bool:
            return (
                tokens[index].startswith(b" ") and 0x20 < tokens[index - 1][-1] < 0x7F
            )

        first = next(
            filter(is_word_start, range(bisect_left(offsets, start) - 1, 0, -1)), 0
        )
        last = next(
            filter(is_word_start, range(bisect_right(offsets, end), len(ids))), len(ids)
        )
        old = b"".join(tokens[first:last])
        new = (
            old[: start - offsets[first]]
            + replacement.encode()
            + old[end - offsets[first] :]
        )
        return [
            *ids[:first],
            *array("i", self.encode(new.decode(errors="replace"))),
            *ids[last:],
        ]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        packed = self._packed
        last_tokens = self._last_tokens
        if data in packed:
            return packed[data]
        if len(data) > SHARED_PREFIX_BYTES:
            return array("i", self.trace(self.extend(data, [b""]), len(data))).tobytes()
        ids = b""
        while data:
            token = last_tokens[data]
            ids = packed[token] + ids
            data = data[: -len(token)]
        return ids

    def _find_last_token(self, prefix: bytes) -> bytes:
        ranks = self._ranks
        for start in range(len(prefix)):
            if (token := prefix[start:]) in ranks and self._fits[
                self._last_tokens[prefix[:start]], token
            ]:
                return token
        return b""

    def _merge_history(self, token: bytes) -> list[tuple[bytes, bytes, float]] | None:
        """Return (first part, last part, next merge rank) for each step of merging a token's bytes.

        Return None if the token is not reachable by merging.
        """
        parts = [bytes([byte]) for byte in token]
        history = []
        while True:
            pair_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            rank = min(pair_ranks, default=math.inf)
            history.append((parts[0], parts[-1], rank))
            if rank == math.inf:
                return history if len(parts) == 1 else None
            index = pair_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Replay two adjacent tokens' merges in rank order and return True if no merge crosses their boundary."""
        left, right = pair
        if self._histories[right] is None or not left:
            return self._histories[right] is not None
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, tail, left_rank), (head, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            # Rank ties are resolved in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, tail, left_rank = next(left_steps)
            else:
                head, _, right_rank = next(right_steps)
