"""Test that sliced scans match a single window per key and distribute a hot key across partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from tests.support import assert_same_rows, make_df
from visitloom.operators import slices
from visitloom.operators.ordered import (
    last_known,
    with_running_aggregates,
    max_before,
    min_before,
    sum_before,
    with_previous,
)


def build_scans():
    value_col = col("value")
    agg_funcs = {
        "known": last_known,
        "total": sum_before,
        "greatest": max_before,
        "least": min_before,
    }
    return {"before": last_known(struct("id"))} | {
        name: agg_func(value_col) for name, agg_func in agg_funcs.items()
    }


def reference_scans(rows):
    """Yield ``(key, other_key, rank, id, value)`` rows with their expected running aggregates, null ranks first."""
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[:2]), row[2] is not None, row[2] or "", row[3])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[:2]):
        previous, values = None, []
        for row in group:
            last_non_null = values[-1] if values else None
            yield *row, previous, last_non_null, sum(values), max(
                values, default=None
            ), min(values, default=None)
            previous = (row[3],)
            values = values + [row[4]] * (row[4] is not None)


@pytest.mark.parametrize(
    ("slice_rows", "max_probes"), [(10**9, 1000), (8, 1000), (40, 1000), (8, 20)]
)
def test_results_are_independent_of_slicing(
    spark, settings, monkeypatch, slice_rows, max_probes
):
    settings({slices.SLICE_ROWS_SETTING: str(slice_rows)})
    monkeypatch.setattr(slices, "MAX_PROBES", max_probes)
    rng = random.Random(slice_rows)
    # Spark's hash functions skip nulls, so the first two distinct keys collide.
    keys = [("hot", None)] * 6 + [(None, "hot"), (None, None), ("", ""), ("hot", "hot")]
    ranks = [None, "", 'say "a",\n', "same", "same", "same", "é", "\U0001f600"]
    rows = [
        (
            *rng.choice(keys),
            rng.choice(ranks),
            id_,
            rng.choice([None] * 20 + [id_, -id_]),
        )
        for id_ in range(600)
    ]
    df = make_df(
        spark, "key string, other_key string, rank string, id long, value long", rows
    )
    assert_same_rows(
        with_running_aggregates(
            df, ["key", "other_key"], ["rank", "id"], **build_scans()
        ).collect(),
        reference_scans(rows),
    )
    lagged_df = with_previous(
        df, ["key", "other_key"], ["rank", "id"], ["id"], "before"
    )
    assert_same_rows(lagged_df.collect(), [row[:6] for row in reference_scans(rows)])


@pytest.mark.parametrize(
    "rank",
    [
        "string(unhex(if(id < 150, '41', 'FF')))",
        "TIMESTAMP_NTZ '9999-12-31 23:00' + make_dt_interval(0, 0, int(id))",
        "TIMESTAMP_NTZ '0001-01-01 00:00' + make_dt_interval(0, 0, int(id) - 150)",
    ],
)
def test_with_previous_handles_invalid_utf8_and_extreme_years(spark, tiny_slices, rank):
    df = spark.range(300).withColumn("rank", expr(rank))
    lagged_df = with_previous(df, [], ["rank", "id"], ["id"], "before").select(
        "id", "before.id"
    )
    assert_same_rows(lagged_df.collect(), zip(range(300), [None, *range(299)]))


@pytest.mark.parametrize(
    "rank",
    [
        "-make_dt_interval(17000, 0, 0, id / 1000000)",
        "id > 100",
        "date_add(DATE '2018-05-07', int(id))",
        "string(id)",
    ],
)
def test_finds_slice_boundaries_for_each_sort_key_type(spark, tiny_slices, rank):
    assert len(slices.find_slices(spark.range(300), [], [expr(rank), "id"]).points) > 10


def test_with_previous_handles_duplicate_rows_at_slice_boundaries(spark, tiny_slices):
    df = spark.range(400).selectExpr("id div 40 AS rank")
    lagged_df = with_previous(df, [], ["rank"], ["rank"], "before").select(
        "rank", "before.rank"
    )
    ranks = [i // 40 for i in range(400)]
    assert_same_rows(lagged_df.collect(), zip(ranks, [None, *ranks]))


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, settings):
    settings(
        {
            slices.SLICE_ROWS_SETTING: "500",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id < 40000, -1, id) AS key", "TIMESTAMP_NTZ '2018-05-07' AS at"
    )
    running_count_df = with_running_aggregates(
        skewed_df, ["key"], ["at", "id"], nth=sum_before(lit(1))
    )
    partition_stats = (
        running_count_df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("nth").alias("nth"))
        .collect()
    )
    assert max(stats.nth for stats in partition_stats) == 39_999
    assert max(stats.rows for stats in partition_stats) < 60_000 / 6
    lagged_df = with_previous(skewed_df, ["key"], ["at", "id"], ["id"], "before")
    partition_counts = [
        count
        for _, count in lagged_df.groupBy(spark_partition_id())
        .agg(F.count("before"))
        .collect()
    ]
    assert sum(partition_counts) == 39_999 and max(partition_counts) < 60_000 / 6
