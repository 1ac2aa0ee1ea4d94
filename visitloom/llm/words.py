"""Array-based tokenization of text batches that avoids creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from visitloom.llm.batches import to_byte_buffer, lengths_to_offsets

# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as a flat, dictionary-encoded token array.

    Attributes:
        spellings: the vocabulary of the batch.
        codes: each token's index into ``spellings``.
        offsets: each text's start offset in ``codes``, followed by the end offset of the last text.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with ``spellings`` replaced by ``vocabulary``, dropping tokens that become empty."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        if not is_empty.any():
            return TokenizedTexts(vocabulary, self.codes, self.offsets)
        return TokenizedTexts(vocabulary, self.codes, self.offsets).where(
            ~is_empty[self.codes]
        )

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.spellings, self.codes[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Join each text's tokens with single spaces."""
        token_lists = pa.LargeListArray.from_arrays(
            self.offsets, self.spellings.take(self.codes)
        )
        return pc.binary_join(token_lists, pa.scalar(" ", self.spellings.type))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.array(
            [xxh3_64_intdigest(word, seed) for word in vocabulary], np.uint64
        )[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start positions of all windows of ``window_size`` tokens that fit within a single text."""
        text_ends = np.repeat(self.offsets[1:], self.lengths)
        return np.flatnonzero(np.arange(len(self.codes)) + window_size <= text_ends)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text without splitting it. Equivalent to ``TokenizedTexts.of(texts).lengths``."""
    data, offsets = to_byte_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(can_start_word[:-1] & ~is_space), offsets)
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` token hashes by combining the hashes of its two halves."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        mixed = hashes[:-step] * _GOLDEN + hashes[step:]
        hashes = (mixed ^ (mixed >> np.uint64(31))) * _SCRAMBLE
        current_size += step
    return hashes


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def isin_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in the sorted array ``members``."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.searchsorted(members[:-1], values)] == values
