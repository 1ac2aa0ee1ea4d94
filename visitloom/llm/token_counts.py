"""Count tokens with a SentencePiece or Hugging Face tokenizer, without moving the tokens out of Python."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from visitloom.llm.batches import (
    split_by_size,
    to_byte_buffer,
    from_byte_buffer,
    map_rows,
    lengths_to_offsets,
    get_value_sizes,
)
from visitloom.llm.tables import text_or_empty

CONTEXT_TOKENS = 4096
TEXT_BATCH_BYTES = 8 << 20
ENCODE_BATCH_BYTES = 256 << 10

# SentencePiece encodes a space as this character, and treats the character as a space in its input.
_SPACE_MARK = "▁"
_SPACES = [_SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001)))]
_IS_SPACE_END_BYTE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = CONTEXT_TOKENS,
    keep_columns: Sequence[str] = ("doc_id",),
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` plus ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, including duplicates.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the driver. Counts match
    that library's output for the whole text, without added special tokens, padding or truncation. Null texts have
    zero bytes and tokens, and invalid UTF-8 bytes count as U+FFFD. No shuffle is required.

    Texts are split at boundaries that no token can span, and each distinct segment in a batch is encoded once. If no
    safe boundaries are known for the tokenizer, texts are encoded whole.
    """
    counter_cls = (
        _SentencePieceCounter
        if tokenizer_file.endswith(".model")
        else _JsonTokenizerCounter
    )
    counter = counter_cls(
        docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    )

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        segments, text_offsets = (
            split_at_word_boundaries(texts)
            if counter.splits_at_spaces
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = counter.standalone(segments, text_offsets).dictionary_encode()
        token_counts = np.zeros(len(dict_encoded.dictionary), np.int64)
        for batch in split_by_size(
            get_value_sizes(dict_encoded.dictionary), ENCODE_BATCH_BYTES
        ):
            token_counts[batch] = counter.lengths(
                dict_encoded.dictionary[batch].to_numpy(zero_copy_only=False).tolist()
            )
        n_tokens = np.diff(
            lengths_to_offsets(token_counts[dict_encoded.indices.to_numpy()])[
                text_offsets
            ]
        )
        return [pa.array(get_value_sizes(texts), pa.int64()), pa.array(n_tokens)]

    text = make_valid_utf8(text_or_empty())
    counts = map_rows(
        docs,
        [text],
        count_batch,
        "n_bytes long, n_tokens long",
        keep_columns,
        batch_bytes,
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word and isn't the last character of its text.

    Returns the segments and their offsets: the index of each text's first segment, then the total segment count.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_SPACE_END_BYTE[data[:-1]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class _SentencePieceCounter:
    def __init__(self, model: Broadcast[bytes]) -> None:
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether the model prepends a space to every text and has no piece spanning a word and the next space."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        spans_word_boundary = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search
        return self._processor.normalize("a") == f"{_SPACE_MARK}a" and not any(
            map(spans_word_boundary, pieces)
        )

    def standalone(self, segments: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Strip the leading space from segments that follow a split, since SentencePiece prepends its own."""
        is_continuation = np.ones(len(segments) + 1, bool)
        is_continuation[text_offsets] = False
        return pc.if_else(
            is_continuation[:-1], pc.utf8_slice_codeunits(segments, 1), segments
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


class _JsonTokenizerCounter:
    def __init__(self, definition: Broadcast[bytes]) -> None:
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether this is plain byte-level BPE, whose pre-tokenizer regex already splits at each word boundary."""
        definition = json.loads(self._definition.value)
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        consumes_spaces = any(
            " " in token["content"] or token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
        return (
            is_byte_level and not definition.get("normalizer") and not consumes_spaces
        )

    def standalone(self, segments: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        return segments

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )
