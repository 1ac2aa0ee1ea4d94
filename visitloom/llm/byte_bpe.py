"""Byte-level BPE for DataFrames: encode text, update stored token IDs after edits, and decode token IDs.

``ranks_file`` is a vocabulary in tiktoken rank format, read on the driver and broadcast. Each function returns one
row per input row, including duplicates, with the ``keep`` columns and its output column, which replaces any ``keep``
column of the same name. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from visitloom.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_rows,
    lengths_to_offsets,
    get_value_sizes,
)
from visitloom.llm.prefix_encoder import PrefixEncoder, parse_ranks
from visitloom.llm.tables import text_or_empty

BATCH_SIZE = 1 << 20

_IDS = "token_ids array<int>"
_DECODED = "decoded binary"
_END_OF_TEXT = 2**31


class _Vocabulary:
    """A vocabulary backed by a broadcast rank file. Each task lazily builds only the lookup tables it needs."""

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        self._content = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(parse_ranks(self._content.value))

    @cached_property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing null sentinel for unknown IDs."""
        tokens = {
            rank: token for token, rank in parse_ranks(self._content.value).items()
        }
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [
            self.encoder.encode(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(buffer) // ids.itemsize for buffer in packed]), ids
        )

    def splice(
        self, ids: list[int | None], start: int, end: int, replacement: bytes
    ) -> list[int] | None:
        if not self.encoder.knows(ids):
            return None
        return self.encoder.splice(
            ids, start, end, replacement.decode(errors="replace")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unk_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        row_offsets = lengths_to_offsets(get_value_sizes(id_lists))
        tokens = self.spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        data, offsets = to_byte_buffer(tokens)
        is_invalid = (
            np.diff(
                lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                    row_offsets
                ]
            )
            > 0
        )
        texts = from_byte_buffer(data, offsets[row_offsets]).cast(pa.binary())
        return texts.take(pa.array(np.arange(len(texts)), mask=is_invalid))


def encode(
    docs: DataFrame, ranks_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, without special tokens.

    Null text produces an empty list. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    vocabulary = _Vocabulary(docs.sparkSession, ranks_file)
    inputs = [text_or_empty().cast("binary")]
    return map_rows(
        docs, inputs, lambda texts: [vocabulary.encode(texts)], _IDS, keep, BATCH_SIZE
    )


def decode(
    encoded: DataFrame, ranks_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, null for a null or unknown ID."""
    vocabulary = _Vocabulary(encoded.sparkSession, ranks_file)
    return map_rows(
        encoded,
        [col("token_ids")],
        lambda ids: [vocabulary.decode(ids)],
        _DECODED,
        keep,
        BATCH_SIZE,
    )


def encode_and_decode(
    docs: DataFrame, ranks_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add the columns of both ``encode`` and ``decode``, using one Python worker per task instead of two."""
    vocabulary = _Vocabulary(docs.sparkSession, ranks_file)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return map_rows(
        docs,
        [text_or_empty().cast("binary")],
        round_trip,
        f"{_IDS}, {_DECODED}",
        keep,
        BATCH_SIZE,
    )


def apply_edits(
    edits: DataFrame, ranks_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Update ``token_ids`` by replacing the byte range [``edit_start``, ``edit_end``) with ``insert``.

    Equivalent to encoding the edited text, but only the affected words are re-encoded. A null offset means the end of
    the text, so two null offsets append. Null ``token_ids`` and ``insert`` values are treated as empty. Offsets are
    clamped to the text, and partial characters left by an edit become U+FFFD. A list containing a null or unknown ID
    cannot be decoded and becomes null.
    """
    vocabulary = _Vocabulary(edits.sparkSession, ranks_file)

    def edit_batch(*columns: pa.Array) -> list[pa.Array]:
        rows = zip(*(column.to_pylist() for column in columns))
        edited = [
            vocabulary.splice(ids or [], start, end, replacement or b"")
            for ids, start, end, replacement in rows
        ]
        return [pa.array(edited, pa.list_(pa.int32()))]

    start, end = (
        coalesce(name, lit(_END_OF_TEXT)) for name in ("edit_start", "edit_end")
    )
    inputs = [col("token_ids"), start, end, col("insert").cast("binary")]
    return map_rows(edits, inputs, edit_batch, _IDS, keep, BATCH_SIZE)
