"""Many-to-one joins that handle key skew on the large side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    when,
)

from visitloom.functions.columns import single_bit_mask
from visitloom.operators.slices import find_slices

HOT_KEY_SALTS = 256
MASK_SALTS = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The join is null-safe; filter null keys out of ``lookup_df`` if they shouldn't match.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle added for
    that join and no later step relies on the join's partitioning. A plain join to ``groupBy(keys)`` reuses the
    aggregate's partitioning and so sends the whole hot key to one task. Null-safe equality is planned on
    derived keys, which gives the join its own shuffles and keeps it splittable. No broadcast is forced:
    Spark chooses one only if ``lookup_df`` is below the broadcast threshold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def build_hot_key_predicate(
    df: DataFrame, keys: list[str], spread_by: str = "log_id"
) -> Column:
    """Build a predicate on ``keys`` that matches keys with too many rows for one task. Scans ``df`` once."""
    slices = find_slices(df, keys, [spread_by])
    return lit(False) if slices is None else slices.is_hot


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "left",
    is_hot: Column | None = None,
    spread_by: str = "log_id",
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted by a hash of the ``spread_by`` column, which must vary within a key.

    AQE detects skew by compressed size, and a hot key's rows compress so well that millions of them can stay in one
    task. Only the hot keys in ``lookup_df`` are replicated. Pass ``is_hot`` to reuse a predicate across joins.
    """
    num_salts = when(
        build_hot_key_predicate(df, keys, spread_by) if is_hot is None else is_hot,
        HOT_KEY_SALTS,
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def collect_salt_mask(spread_by: str, where: Column) -> Column:
    """Aggregate the salts of rows matching ``where`` into the ``_salts`` bitmask for ``lookup_join_by_salt_mask``."""
    return bit_or(when(where, single_bit_mask(_mask_salt(spread_by)))).alias("_salts")


def lookup_join_by_salt_mask(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a salted ``lookup_join`` against an aggregate of the same rows that includes ``collect_salt_mask``.

    Every key is salted, so hot keys need not be detected first. Each row of ``lookup_df`` is replicated only for the
    salts set in its mask; most keys have just one.
    """
    mask = col("_salts")
    set_bit_positions = F.filter(
        sequence(lit(0), lit(MASK_SALTS - 1)), lambda salt: getbit(mask, salt) == 1
    )
    salts = when(
        (bit_count(mask) == 1) & (mask > 0), array(bit_count(mask - 1))
    ).otherwise(set_bit_positions)
    replicated_df = (
        lookup_df.where(mask.isNotNull())
        .withColumn("_salt", explode(salts))
        .drop("_salts")
    )
    return lookup_join(
        df.withColumn("_salt", _mask_salt(spread_by)),
        replicated_df,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _mask_salt(spread_by: str) -> Column:
    return pmod(F.hash(spread_by), lit(MASK_SALTS))


def zero_fill_missing_keys(
    report_df: DataFrame, key: str, expected_keys: Column, count_cols: list[str]
) -> DataFrame:
    """Return one report row per element of the array ``expected_keys``, filling missing ``count_cols`` with 0."""
    expected_df = report_df.sparkSession.range(1, numPartitions=1).select(
        explode(expected_keys).alias(key)
    )
    return expected_df.join(report_df, key, "left").fillna(0, count_cols)
