"""Write and read web archives in the WARC format (ISO 28500), with per-record gzip compression.

Tasks stream files through Arrow's filesystem API, so directories must be accessible that way from every executor.
Large files are split into byte ranges, and each task locates the records in its own range.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom.llm.batches import BATCH_BYTES, bounded_batches, ship_package
from visitloom.sources.files import list_names, qualify_path
from visitloom.sources.scratch import materialize

SUFFIX = ".warc.gz"
HEADER_BYTES = 64 << 10
RANGE_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_ROWS_PER_BATCH = 1_000
# Maximum size of a stored (uncompressed) deflate block (RFC 1951).
_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A byte range of a file: one record, or corrupt bytes up to the next record, in which case ``content`` is None."""

    offset: int
    length: int
    digest: bytes
    content: bytes | None

    def header(self, name: str) -> str | None:
        headers = (self.content or b"").partition(_BLANK_LINE)[0]
        match = re.search(rb"(?im)^%b:[ \t]*([^\r\n]*)" % name.encode(), headers)
        return match and match[1].decode(errors="replace")

    def block(self) -> bytes | None:
        return self.content and self.content.partition(_BLANK_LINE)[2].removesuffix(
            _BLANK_LINE
        )


def write_warc(pages: DataFrame, output_dir: str, captured_at: datetime) -> DataFrame:
    """Write the ``url`` and ``html`` of every row, including duplicates, to one WARC file per non-empty partition.

    Returns each ``file`` with its ``n_records``. Null HTML becomes an empty record, a null URL becomes ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. ``captured_at`` is in UTC. ``output_dir`` must be
    empty or not exist. Files are written atomically, so task retries are safe.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    ship_package(spark)
    output_dir = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name, n_records = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}", 0

        def iter_gzip_members() -> Iterator[bytes]:
            nonlocal n_records
            for batch in bounded_batches(batches, "html", BATCH_BYTES):
                for url, html in zip(
                    batch["url"].to_pylist(), batch["html"].to_pylist()
                ):
                    n_records += 1
                    record = _build_resource_record(
                        url, html or b"", captured_at, f"{file_name}#{n_records}"
                    )
                    yield gzip.compress(record, compresslevel=1, mtime=0)

        write_atomically(f"{output_dir}/{file_name}", iter_gzip_members())
        if n_records:
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    content = pages.select(col("url").cast("string"), col("html").cast("binary"))
    return materialize(
        content.mapInArrow(write_partition, "file string, n_records long"),
        "archive-files",
    )


def read_warc(
    spark: SparkSession, archive_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read every record under ``archive_dir`` as ``file``, ``offset``, ``type``, ``url`` and ``block``.

    For corrupt ranges, all columns but ``file`` and ``offset`` are null. ``range_bytes`` is the approximate input
    size per task, and doesn't affect the result.
    """

    def to_row(record: Record) -> tuple:
        return (
            record.offset,
            record.header("WARC-Type"),
            record.header("WARC-Target-URI"),
            record.block(),
        )

    schema = "offset long, type string, url string, block binary"
    return map_records(
        list_archives(spark, archive_dir), to_row, schema, None, range_bytes
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path``, ``file`` (relative to ``archive_dir``) and ``size`` of each archive."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(qualify_path(spark, archive_dir)) + 2))
    return reader.load(archive_dir).select(
        "path", relative_path.alias("file"), col("length").alias("size")
    )


def map_records(
    archives: DataFrame,
    to_row: Callable[[Record], tuple],
    schema: str,
    prefix_bytes: int | None,
    range_bytes: int,
) -> DataFrame:
    """Map each record to a row with ``to_row``.

    ``to_row`` receives at least the first ``prefix_bytes`` of the record's content, or all of it if that is None.
    Each row is prefixed with the columns that identify its archive: all except ``path`` and ``size``.
    """
    spark = archives.sparkSession
    ship_package(spark)
    key_schema = archives.drop("path", "size").schema
    output_schema = StructType([*key_schema, *StructType.fromDDL(schema)])
    row_type = pa.struct(list(to_arrow_schema(output_schema)))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            archive_key = tuple(split[name] for name in key_schema.names)
            with open_file(split["path"]) as file:
                for record in scan_records(
                    file, split["start"], split["start"] + range_bytes, prefix_bytes
                ):
                    rows.append(archive_key + to_row(record))
                    buffered_bytes += len(record.content or b"")
                    if buffered_bytes >= BATCH_BYTES or len(rows) >= _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    n_bytes = archives.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / range_bytes)
    )
    starts = sequence(lit(0), col("size") - 1, lit(range_bytes))
    splits = archives.where("size > 0").withColumn("start", explode(starts))
    # Give every task the same number of splits. Order by hash, since path order would cluster a large file's splits
    # and cause skew when the other files are small.
    return splits.repartitionByRange(n_tasks, xxhash64("path", "start")).mapInArrow(
        scan_splits, output_schema
    )


def scan_records(
    file: pa.NativeFile, start: int, stop: int, prefix_bytes: int | None = None
) -> Iterator[Record]:
    """Yield the records and corrupt ranges in a byte range of a file, each with the SHA-256 of its raw bytes.

    Both ends advance to the next safe split point, so scanning adjacent ranges is equivalent to scanning their union.
    """
    stop = min(stop, file.size())
    offset = _find_next_split_point(file, start, stop)
    limit = _find_next_split_point(file, stop, file.size()) if offset < stop else offset
    while offset < limit:
        record = _read_record(file, offset, prefix_bytes) or _read_corrupt_range(
            file, offset, limit
        )
        yield record
        offset += record.length


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def write_atomically(path: str, chunks: Iterator[bytes]) -> None:
    """Write to a hidden temporary file, then rename it to ``path``. No file is created if ``chunks`` is empty."""
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(first_chunk)
        for chunk in chunks:
            file.write(chunk)
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _build_resource_record(
    url: str | None, block: bytes, captured_at: datetime, record_location: str
) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{captured_at} {record_location} {target_uri} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_record(
    file: pa.NativeFile, offset: int, prefix_bytes: int | None
) -> Record | None:
    """Read the record at ``offset``. Return None unless it is a gzip member with a valid checksum and WARC header."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    digest = hashlib.sha256()
    content = bytearray()
    end = offset
    while not decompressor.eof:
        compressed = file.read_at(_READ_BYTES, end)
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed:
            return None
        if prefix_bytes is None or len(content) < max(prefix_bytes, _READ_BYTES):
            content += decompressed
        consumed_bytes = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:consumed_bytes])
        end += consumed_bytes
    return (
        Record(offset, end - offset, digest.digest(), bytes(content))
        if content.startswith(b"WARC/")
        else None
    )


def _read_corrupt_range(file: pa.NativeFile, offset: int, limit: int) -> Record:
    """Return the corrupt range from ``offset`` to the next valid record or ``limit``, whichever comes first."""
    end = next(
        (
            start
            for start in _find_candidate_offsets(file, offset + 1, limit)
            if _read_record(file, start, 0)
        ),
        limit,
    )
    digest = hashlib.sha256()
    for start in range(offset, end, _READ_BYTES):
        digest.update(file.read_at(min(_READ_BYTES, end - start), start))
    return Record(offset, end - offset, digest.digest(), None)


def _find_next_split_point(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the first safe split point at or after ``start``, or ``stop`` if there is none before it.

    A valid record isn't enough, since a page may itself be an archive that deflate stores uncompressed. However, a
    run of records longer than the maximum stored block size can't be nested inside another record.
    """
    if start == 0:
        return 0
    end = start
    for offset in _find_candidate_offsets(file, start, stop):
        if offset >= end:
            end = offset
            while record := _read_record(file, end, 0):
                end += record.length
                if end - offset > _STORED_BLOCK_BYTES:
                    return offset
    return stop


def _find_candidate_offsets(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[int]:
    for offset in range(start, stop, _READ_BYTES):
        buffer = file.read_at(
            min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        yield from (
            offset + match.start()
            for match in re.finditer(re.escape(_GZIP_MAGIC), buffer)
        )
