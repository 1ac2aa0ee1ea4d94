"""Range-partition the ordered rows of hot keys into slices of similar size to mitigate skew.

A window sorts all rows of a key in a single task, and one gateway client can account for a third of the log. Random
salting would break the ordering, and time buckets can't split rows with the same timestamp. Instead, a bounded sample
is used to detect hot keys and choose some of their rows as split points.

The sample only affects partitioning. Every row is processed, and the result is independent of the split points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

SLICE_ROWS_SETTING = "spark.visitloom.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# A key is split after every PROBES_PER_SLICE sampled rows. The sample is capped at MAX_PROBES rows, so slices grow
# on very large inputs and there are never more than 12,500 split points.
PROBES_PER_SLICE = 8
MAX_PROBES = 100_000

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Slices:
    """Split points for the hot keys of a table.

    Attributes:
        is_hot: true for the rows of every key that has a split point.
        position: a struct of a row's key and sort columns.
        points: the JSON-encoded positions of the rows that end a slice, deduplicated and in ascending order.
        point_type: the data type of ``position``.
    """

    is_hot: Column
    position: Column
    points: list[str]
    point_type: DataType

    def number(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` index that increases in sort order within a hot key and is 0 for all other keys.

        Uses a binary search with one projection per step, which, unlike a lambda, supports code generation.
        """
        df = df.withColumns(
            {"_position": when(self.is_hot, self.position), "_slice": lit(0)}
        )
        for bit in reversed(range(len(self.points).bit_length())):
            midpoint = get(
                self._array_of(self.points[2**bit - 1 :: 2 ** (bit + 1)]), "_slice"
            )
            is_after_midpoint = when(midpoint < col("_position"), 1).otherwise(0)
            df = df.withColumn("_slice", 2 * col("_slice") + is_after_midpoint)
        return df.drop("_position")

    def ends_slice(self) -> Column:
        """Return whether a row is the split point that ends its ``_slice``; null after the last split point."""
        return self.is_hot & (
            get(self._array_of(self.points), "_slice") == self.position
        )

    def _array_of(self, points: list[str]) -> Column:
        return from_json(
            lit(f"[{','.join(points)}]"), ArrayType(self.point_type), _JSON_OPTIONS
        )


def find_slices(df: DataFrame, keys: Sequence[str], order: Order) -> Slices | None:
    """Sample split points for keys with more than ``spark.visitloom.sliceRows`` rows; return None if none are found."""
    sort_cols = [
        col(expr) if isinstance(expr, str) else expr for expr in [*keys, *order]
    ]
    position = struct(
        *(expr.alias(f"by{index}") for index, expr in enumerate(sort_cols))
    )
    key_hash = xxhash64(lit(0), *keys)

    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    sample_hash = xxhash64(*keys, order[-1])
    max_hash = min(2**64 * PROBES_PER_SLICE // slice_rows, 2**64 - 1) - 2**63
    sample = (
        df.where(sample_hash <= max_hash)
        .select(
            sample_hash.alias("draw"), key_hash.alias("key"), position.alias("position")
        )
        .hint("rebalance")
        .orderBy("draw")
        .limit(MAX_PROBES)
    )
    point_type = sample.schema["position"].dataType
    # A row that doesn't round-trip through JSON, such as one with invalid UTF-8, wouldn't match its own split point.
    is_lossless = from_json("json", point_type, _JSON_OPTIONS) == col("position")
    split_points = (
        sample.withColumn(
            "nth", row_number().over(Window.partitionBy("key").orderBy("position"))
        )
        .withColumn("json", to_json("position", _JSON_OPTIONS))
        .where((col("nth") % PROBES_PER_SLICE == 0) & is_lossless)
        .orderBy("position")
        .select("key", "json")
        .collect()
    )
    if not split_points:
        return None
    is_hot = key_hash.isin(sorted({point.key for point in split_points}))
    return Slices(
        is_hot,
        position,
        list(dict.fromkeys(point.json for point in split_points)),
        point_type,
    )
