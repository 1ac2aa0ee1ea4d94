"""Test each visit repair rule on a few hand-written log rows."""

from pathlib import Path

from pyspark.sql.functions import xxhash64

from tests.support import (
    assert_same_rows,
    at,
    make_hit,
    collect_as_dict,
    make_visits_df,
)
from visitloom.config import DEFAULT_PERIOD
from visitloom.operators.normalize import normalize_visits
from visitloom.operators.repair import fill_times, repair_visits
from visitloom.shop import Shop
from visitloom.sources.scratch import create_scratch_folder, scratch_scope

DAY = "2018-05-10"


def collect_filled_times(spark, hits, **options):
    return collect_as_dict(
        fill_times(make_visits_df(spark, hits), **options),
        "log_id",
        "visit_ts",
        "time_source",
    )


def repaired(spark, hits, *columns, **options):
    return collect_as_dict(
        repair_visits(make_visits_df(spark, hits), DEFAULT_PERIOD, **options),
        "log_id",
        *columns,
    )


def test_timestamp_imputation_prefers_client_product_over_user(spark):
    hits = [
        make_hit(1, "2018-05-12", product="P1"),
        make_hit(2, "2018-05-11", product="p1"),
        make_hit(3, "2018-05-09", product="p2"),
        make_hit(4, None, product="P1"),
        make_hit(5, "unknown", product="p3"),
        make_hit(6, None, client="W2", user="U2"),
    ]
    assert collect_filled_times(spark, hits) == {
        1: (at("2018-05-12"), "own"),
        2: (at("2018-05-11"), "own"),
        3: (at("2018-05-09"), "own"),
        4: (at("2018-05-11"), "client_product"),
        5: (at("2018-05-09"), "user"),
        6: (None, "none"),
    }


def test_timestamp_imputed_from_another_user_propagates_to_user_fallback(spark):
    hits = [
        make_hit(1, "2018-05-08", user="U2"),
        make_hit(2, None),
        make_hit(3, None, client="W2"),
        make_hit(4, DAY, client="W3"),
    ]
    assert collect_filled_times(spark, hits)[3] == (at("2018-05-08"), "user")


def test_imputation_matches_null_keys_only_when_enabled(spark):
    hits = [
        make_hit(1, DAY, client=None, user=None, activity="click"),
        make_hit(2, None, client=None, user="U2"),
        make_hit(3, None, client="W2", user=None),
        make_hit(4, "2018-05-11", client=None, user=None, activity=None),
    ]
    expected_sources = {1: "own", 2: "client_product", 3: "user", 4: "own"}
    assert repaired(spark, hits, "time_source") == expected_sources
    assert repaired(spark, hits, "activity")[4] == "pageload"
    assert repaired(spark, hits, "activity", match_null_keys=False) == {
        1: "click",
        4: None,
    }


def test_period_includes_start_and_excludes_end(spark):
    timestamps = [
        "2018-05-06 23:59:59.999999",
        "2018-05-07",
        "2018-05-27 23:59:59.999999",
        "2018-05-28",
    ]
    assert repaired(
        spark, [make_hit(*id_and_ts) for id_and_ts in enumerate(timestamps)], "os"
    ).keys() == {1, 2}


def test_visits_before_period_are_used_to_impute_timestamps_but_not_labels(spark):
    hits = [
        make_hit(1, "2018-05-06", activity="click"),
        make_hit(2, None),
        make_hit(3, "2018-05-07", activity=None, product=None),
    ]
    assert repaired(spark, hits, "activity", "product_id") == {3: (None, None)}


def test_only_first_of_consecutive_nulls_is_forward_filled(spark):
    activities = ["pageload", "pageload", "pageload", "CLICK", None, None]
    hits = [
        make_hit(minute, f"{DAY} 00:0{minute}", activity=activity)
        for minute, activity in enumerate(activities)
    ]
    result = repaired(spark, hits, "activity", "activity_source")
    assert (result[4], result[5]) == (("click", "previous"), ("pageload", "user_mode"))


def test_timestamp_ties_are_broken_by_log_id(spark):
    hits = [
        make_hit(9, DAY, product="c"),
        make_hit(5, DAY, product=None),
        make_hit(1, DAY, product="a"),
        make_hit(3, DAY, product="b"),
    ]
    assert repaired(spark, hits, "product_id")[5] == "b"


def test_mode_includes_forward_filled_values_and_breaks_ties_lexicographically(spark):
    hits = [
        make_hit(1, DAY, product="b", activity="pageload"),
        make_hit(2, DAY, product=None, activity="click"),
        make_hit(3, DAY, client="W2", product="a", activity="scroll"),
        make_hit(4, DAY, client="W3", product=None, activity=None),
        make_hit(5, DAY, client="W4", user=None, product="a"),
        make_hit(6, DAY, client="W5", user=None, product=None),
    ]
    result = repaired(spark, hits, "product_id", "activity")
    assert (result[4], result[6]) == (("b", "click"), (None, "pageload"))


def test_repair_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir, settings, tiny_slices
):
    logs = Shop(spark, awkward_dir).logs()
    expected = repair_visits(normalize_visits(logs), DEFAULT_PERIOD).collect()
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffled = logs.repartition(5).sortWithinPartitions(xxhash64("log_id"))
    assert_same_rows(
        repair_visits(normalize_visits(shuffled), DEFAULT_PERIOD).collect(), expected
    )


def test_repair_rematerializes_only_incomplete_visits_and_cleans_up_on_scope_exit(
    spark,
):
    scratch_root = Path(
        create_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    hits = [
        *(make_hit(log_id, DAY) for log_id in range(50)),
        make_hit(50, None),
        make_hit(51, DAY, product=None),
    ]
    existing_tables = set(scratch_root.glob("visitloom-*/rows"))
    with scratch_scope():
        assert repair_visits(make_visits_df(spark, hits), DEFAULT_PERIOD).count() == 52
        new_tables = set(scratch_root.glob("visitloom-*/rows")) - existing_tables
        assert sorted(
            spark.read.parquet(str(table)).count() for table in new_tables
        ) == [0, 1, 1, 52]
    assert set(scratch_root.glob("visitloom-*/rows")) == existing_tables
