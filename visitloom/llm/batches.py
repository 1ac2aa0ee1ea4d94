"""Utilities for running Python functions on size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitloom.llm.tables import named
from visitloom.sources.files import create_file
from visitloom.sources.scratch import create_application_folder

BATCH_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that current and future executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{create_application_folder(spark, 'code')}/{package_dir.name}-code.zip"
        create_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = [
            0,
            *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
            len(values),
        ]
        yield from map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte buffer and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_arrays(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a binary column of raw NumPy buffers into one concatenated array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str | int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``limit`` bytes of ``column`` each, since Spark limits them by row count."""
    for batch in batches:
        for row_slice in split_by_size(get_value_sizes(batch.column(column)), limit):
            yield batch[row_slice]


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches, returning the ``keep`` columns and the ``schema`` columns for each row.

    ``func`` takes one Arrow array per input and returns one array per field of ``schema``. The first input is
    limited to ``batch_bytes`` unless it is a single row. Output columns replace ``keep`` columns of the same name.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    keep_cols = [named(name) for name in keep if name.lower() not in added_schema.names]
    output_schema = StructType([*df.select(keep_cols).schema, *added_schema])
    input_start = len(keep_cols)
    names = output_schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, input_start, batch_bytes):
            yield pa.record_batch(
                [*batch.columns[:input_start], *func(*batch.columns[input_start:])],
                names,
            )

    aliased_cols = [
        column.alias(f"column{i}") for i, column in enumerate([*keep_cols, *inputs])
    ]
    return df.select(aliased_cols).mapInArrow(map_partition, output_schema)
