"""Read deliveries of CSV files whose headers differ from file to file.

Spark's reader assigns fields by position, so one reordered file would silently swap columns. This module reads
fields with a positional schema, then maps them to columns using each file's own header. Files missing a required
column are rejected entirely. A delivery is either a path to files or a table of their lines.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from visitloom.operators.joins import lookup_join
from visitloom.schemas import USER_HEADERS, VISIT_HEADERS, build_string_schema
from visitloom.sources.exports import CSV_OPTIONS, export_csv
from visitloom.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_REJECTED_FILES_SHOWN = 20

_FILE_PATH = "_metadata.file_path"

# Matches one field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
)


@dataclass(frozen=True)
class FeedSpec:
    """Specification of a CSV feed: its column-to-header mapping and its optional columns."""

    name: str
    headers: Mapping[str, str]
    optional: tuple[str, ...]

    @property
    def needed_headers(self) -> list[str]:
        return sorted(
            header
            for column, header in self.headers.items()
            if column not in self.optional
        )


VISIT_FEED = FeedSpec("visits", VISIT_HEADERS, optional=("browser", "city", "country"))
USER_FEED = FeedSpec("users", USER_HEADERS, optional=("segment",))


class MissingColumnsError(ValueError):
    """Raised when an input file is missing a required column."""


@dataclass(frozen=True)
class CsvReadResult:
    """The result of reading a set of CSV files.

    Attributes:
        rows: ``file_name`` and the feed's columns as strings, for every data line of the accepted files.
        rejected: ``file_name`` and ``missing_columns`` of each rejected file.
        any_rejected: whether any file was rejected.
    """

    feed: FeedSpec
    rows: DataFrame
    rejected: DataFrame
    any_rejected: bool

    def all_rows(self) -> DataFrame:
        """Return all rows, or raise ``MissingColumnsError`` if any file was rejected."""
        if self.any_rejected:
            raise MissingColumnsError(
                f"unusable {self.feed.name} input: {_format_rejected_files(self.rejected)}"
            )
        return self.rows

    def accepted_rows(self, output_dir: str) -> DataFrame:
        """Return accepted rows and export a CSV rejection report, even if empty, to ``<output_dir>/rejected_files``."""
        report_path = export_csv(
            self.rejected, f"{output_dir}/rejected_files/{self.feed.name}"
        )
        if self.any_rejected:
            log.warning(
                "rejected %s files, listed in %s: %s",
                self.feed.name,
                report_path,
                _format_rejected_files(self.rejected),
            )
        return self.rows


@dataclass(frozen=True)
class _HeaderSummary:
    """A summary of the file headers in a delivery.

    Attributes:
        files: the result of ``validate_headers``, one row per file.
        shared: the common header, if all files have the same one and it is accepted.
        any_rejected: whether any file is missing a required column.
        any_header: whether any file has a header.
        width: the number of fields in the widest accepted header.
    """

    files: DataFrame
    shared: list[str] | None
    any_rejected: bool
    any_header: bool
    width: int

    @property
    def schema(self) -> StructType:
        """A schema of string fields named by position."""
        return build_string_schema(
            [f"field_{position}" for position in range(self.width)]
        )

    def all_names(self) -> list[str]:
        """Return the sorted column names that occur in any accepted file."""
        names = self.files.where("accepted").select(explode("names")).distinct()
        return sorted(self.shared or (name for (name,) in names.collect()))


def read_csv_lines(lines: DataFrame, feed: FeedSpec) -> CsvReadResult:
    """Read files that were loaded as a table of ``file_name``, ``line_no`` and ``line_text``."""
    headers = _summarize_headers(extract_headers(lines), feed)
    parsed = from_csv(
        "line_text", headers.schema.simpleString(), CSV_OPTIONS | {"header": "false"}
    )
    data_lines = lines.where((col("line_no") != 1) & ~is_blank(col("line_text")))
    records = data_lines.select("file_name", parsed.alias("record")).select(
        "file_name", "record.*"
    )
    return _map_columns_by_header(records, headers, feed, feed.headers)


def read_csv_files(spark: SparkSession, path: str, feed: FeedSpec) -> CsvReadResult:
    """Read the CSV file, directory or glob at ``path``. Columns not in the feed pass through under their own names.

    Files with a line break inside a quoted field are detected and read by one task each. All others stay splittable.
    """
    headers = _summarize_headers(_inspect_files(spark, path), feed)
    if not headers.any_header:
        raise MissingColumnsError(
            f"unusable {feed.name} input: no file in {path} has a header"
        )

    def read_records(multiline: bool) -> DataFrame:
        reader = spark.read.schema(headers.schema).options(
            **CSV_OPTIONS, multiLine=multiline
        )
        return reader.csv(path).select(col(_FILE_PATH).alias("file_name"), "*")

    records = read_records(multiline=False)
    if multiline_files := [
        row.file_name
        for row in headers.files.where("is_multiline").select("file_name").collect()
    ]:
        is_multiline = col("file_name").isin(multiline_files)
        records = records.where(~is_multiline).union(
            read_records(multiline=True).where(is_multiline)
        )
    reserved_names = {
        "",
        "file_name",
        *(name.lower() for name in [*feed.headers, *feed.headers.values()]),
    }
    extra_columns = {
        name.lower(): name
        for name in headers.all_names()
        if name.lower() not in reserved_names
    }
    return _map_columns_by_header(
        records,
        headers,
        feed,
        {**feed.headers, **{name: name for name in extra_columns.values()}},
    )


def is_blank(line: Column) -> Column:
    return coalesce(trim(line) == "", lit(True))


def split_raw_fields(line: Column) -> Column:
    """Split a line into any number of fields, preserving quotes. A blank line yields an empty array."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(is_blank(line), array().cast("array<string>")).otherwise(fields)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for each file in a table of lines. The header is null if line 1 is absent."""
    header = when(col("line_no") == 1, col("line_text")).alias("header")
    return (
        lines.select("file_name", header)
        .distinct()
        .groupBy("file_name")
        .agg(F.max("header").alias("header"))
    )


def validate_headers(headers: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add each header's column ``names``, its ``missing_columns``, and whether the file is ``accepted``."""
    names = transform(
        split_raw_fields(col("header")),
        lambda field: regexp_replace(field, r'^"(.*)"\z', "$1"),
    )
    missing = array_except(lit(feed.needed_headers), col("names"))
    return headers.withColumn("names", names).withColumns(
        {"accepted": size(missing) == 0, "missing_columns": array_join(missing, ",")}
    )


def _inspect_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``header`` (null for an empty file) and whether it has a multiline quoted field.

    A quote that is never closed is treated as a stray quote, so the following lines remain separate records.
    """
    lines = spark.read.text(path)
    line = col("value")
    in_first_block = col("_metadata.file_block_start") == 0
    has_quote = line.contains('"')
    line_stats = lines.where(in_first_block | has_quote).select(
        col(_FILE_PATH).alias("file_name"),
        # Generated ids increase in line order within a file block, so the smallest one identifies the header.
        when(in_first_block, struct(monotonically_increasing_id(), line)).alias(
            "opening"
        ),
        (octet_length(line) - octet_length(replace(line, lit('"')))).alias("quotes"),
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("ends_open"),
    )
    is_multiline = bool_or("ends_open") & (F.sum("quotes") % 2 == 0)
    scanned_files = line_stats.groupBy("file_name").agg(
        F.min("opening").value.alias("header"), is_multiline.alias("is_multiline")
    )
    # Empty files appear only in the file listing, which formats local paths as file:/// instead of file:/.
    file_names = explode(
        array_remove(split(lit("\n".join(lines.inputFiles())), "\n"), "")
    )
    listed_files = spark.range(1, numPartitions=1).select(
        file_names.alias("listed_name")
    )
    return (
        scanned_files.unionByName(listed_files, allowMissingColumns=True)
        .groupBy(
            replace(coalesce("file_name", "listed_name"), lit(":///"), lit(":/")).alias(
                "path"
            )
        )
        .agg(*(F.max(name).alias(name) for name in scanned_files.columns))
        .select(
            coalesce("file_name", "path").alias("file_name"), "header", "is_multiline"
        )
    )


def _summarize_headers(headers: DataFrame, feed: FeedSpec) -> _HeaderSummary:
    files = materialize(validate_headers(headers, feed), "headers")
    min_header, max_header, n_rejected, n_headers, width = files.agg(
        F.min("names"),
        F.max("names"),
        count_if(~col("accepted")),
        count("header"),
        F.max(when(col("accepted"), size("names"))),
    ).first()
    shared_header = min_header if min_header == max_header and not n_rejected else None
    return _HeaderSummary(
        files,
        shared_header,
        any_rejected=n_rejected > 0,
        any_header=n_headers > 0,
        width=width or 1,
    )


def _map_columns_by_header(
    records: DataFrame,
    headers: _HeaderSummary,
    feed: FeedSpec,
    column_to_header: Mapping[str, str],
) -> CsvReadResult:
    """Select the columns in ``column_to_header`` from positional records. A join is needed only if headers differ."""
    df = records.select("file_name", array(*headers.schema.names).alias("fields"))
    if headers.shared is not None:
        positions = [
            headers.shared.index(header) if header in headers.shared else -1
            for header in column_to_header.values()
        ]
    else:
        layout = transform(
            lit(list(column_to_header.values())),
            lambda name: array_position("names", name).cast("int") - 1,
        )
        layouts = headers.files.where("accepted").select(
            "file_name", layout.alias("places")
        )
        df, positions = lookup_join(df, layouts, ["file_name"], "inner"), [
            col("places")[i] for i in range(len(column_to_header))
        ]
    columns = [
        nullif(get("fields", position), lit("")).alias(name)
        for name, position in zip(column_to_header, positions)
    ]
    rejected = headers.files.where(~col("accepted")).select(
        "file_name", "missing_columns"
    )
    return CsvReadResult(
        feed, df.select("file_name", *columns), rejected, headers.any_rejected
    )


def _format_rejected_files(rejected: DataFrame) -> str:
    first_rows = rejected.orderBy("file_name").take(MAX_REJECTED_FILES_SHOWN + 1)
    messages = [
        f"{row.file_name} lacks {row.missing_columns}"
        for row in first_rows[:MAX_REJECTED_FILES_SHOWN]
    ]
    return "; ".join(messages) + (
        "; and more" if len(first_rows) > len(messages) else ""
    )
