"""Query plan and performance tests: scan pruning, no Python UDFs, and skew handling for hot join keys."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    collect_as_dict,
    capture_shuffle_reads,
    make_skewed_logs_df,
    task_figures,
)
from visitloom.analytics import queries as reports
from visitloom.analytics.queries import click_attribution
from visitloom.analytics.traffic import cube_by_day_os_country
from visitloom.analytics.users import engagement_scores
from visitloom.config import DEFAULT_PERIOD, DEFAULT_RUN_CONFIG
from visitloom.models.recommendations import recommend_products
from visitloom.operators.changes import rows_after
from visitloom.operators.features import build_features_from_timed
from visitloom.operators.joins import lookup_join, salted_lookup_join
from visitloom.operators.normalize import normalize_visits
from visitloom.operators.queries import (
    feature_user_vintage,
    fill_from_previous_visit,
    fill_last_known,
    user_features,
)
from visitloom.operators.repair import repair_visits
from visitloom.operators.revise import compute_repair_changes
from visitloom.operators.slices import SLICE_ROWS_SETTING
from visitloom.quality.validation import quarantine_logs
from visitloom.shop import Shop
from visitloom.sources.csv_delivery import USER_FEED, read_csv_files
from visitloom.sources.scratch import materialize
from visitloom.streaming.ingest import LogIngest
from visitloom.streaming.live_tables import LiveRepairedVisits


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_prunes_columns_and_parses_timestamps_once(spark, shop_dir, plan_of):
    plan = plan_of(click_attribution(spark, shop_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "log_id",
        "web_client_id",
        "visit_datetime",
        "product_id",
        "activity",
    ]
    assert plan.count("as timestamp_ntz)") == 1


def test_user_vintage_does_not_scan_logs(spark, shop_dir, plan_of):
    assert "visitor_logs" not in plan_of(feature_user_vintage(spark, shop_dir))


def test_label_imputation_and_features_scan_visits_once(
    spark, shop_dir, tiny_slices, plan_of
):
    shop = Shop(spark, shop_dir)
    plan = plan_of(
        build_features_from_timed(
            shop.accounts(),
            materialize(shop.timed_visits(), "timed"),
            DEFAULT_RUN_CONFIG,
        )
    )
    assert plan.count("FileScan") == 2 and "Python" not in plan
    # Expected shuffles: visits by client and slice, aggregates by grouping key and then by user, and accounts.
    assert plan.count("Exchange hashpartitioning") == 4


def test_csv_files_with_same_header_are_read_without_join(spark, tmp_path, plan_of):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            f"Signup Date,UserID\n2018-05-01,{name}\n"
        )
    users = read_csv_files(spark, str(tmp_path), USER_FEED).all_rows().drop("file_name")
    assert "Join" not in plan_of(users)
    assert sorted(users.collect()) == [
        ("a", "2018-05-01", None),
        ("b", "2018-05-01", None),
    ]


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "string(if(id % 3 = 0, id, null)) AS key"
    )
    joined = lookup_join(df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"])
    partitions = (
        joined.groupBy(spark_partition_id())
        .agg(count_if(col("id") <= col("last")))
        .collect()
    )
    sizes = [size for _, size in partitions]
    assert sum(sizes) == 90_000 and max(sizes) < 90_000 / 6


@pytest.mark.parametrize(
    ("how", "expected"),
    [("left", 300_000), ("left_semi", 200_001), ("left_anti", 99_999)],
)
def test_salted_lookup_join_distributes_hot_keys_without_aqe(
    spark, settings, how, expected
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    hits = spark.range(300_000).selectExpr("id AS log_id", key_expr)
    joined = salted_lookup_join(hits, spark.range(3).selectExpr(key_expr), ["key"], how)
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert (
        joined.columns == hits.columns
        and sum(sizes) == expected
        and max(sizes) < expected / 5
    )


@pytest.fixture
def assert_balanced(spark, settings):
    """Run a query without AQE or auto-broadcast; assert that no task in a large stage reads twice its shuffle share."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            SLICE_ROWS_SETTING: "500",
        }
    )

    def check(build_df):
        with capture_shuffle_reads(spark) as stages:
            build_df().write.format("noop").mode("overwrite").save()
        large_stages = [reads for reads in stages if sum(reads) > 5_000]
        assert large_stages and all(
            max(reads) < sum(reads) / 4 for reads in large_stages
        ), large_stages

    return check


@pytest.mark.parametrize("hot_user", ["'gateway'", "null"])
def test_repair_and_ingest_avoid_skew_with_hot_user(spark, assert_balanced, hot_user):
    logs = make_skewed_logs_df(spark, 120_000, hot_user)
    assert_balanced(lambda: repair_visits(normalize_visits(logs), DEFAULT_PERIOD))
    accounts = spark.range(9).selectExpr("concat('U', id) AS user_id", "'A' AS segment")
    assert_balanced(
        lambda: LogIngest(spark, "unused", accounts, known_traffic=logs).with_segments(
            logs
        )
    )


def test_engagement_scores_avoid_skew_with_tied_counts(spark, assert_balanced):
    users = spark.range(30_000).toDF("user_id")
    visits = users.selectExpr(
        "*", "TIMESTAMP_NTZ '2018-05-10' AS visit_ts", "1 AS product_id"
    )
    assert_balanced(lambda: engagement_scores(users, visits))


def test_recommendations_avoid_skew_with_hot_product(spark, assert_balanced):
    product_expr = (
        "string(if(id % 3 = 0, -1, id div 3 % 20 * 3 + id % 3)) AS product_id"
    )
    visits = spark.range(24_000).selectExpr(
        "id div 3 AS user_id", product_expr, "id AS visit_ts"
    )
    assert_balanced(lambda: recommend_products(visits, count=1))


def test_incremental_repair_avoids_skew_without_broadcast(spark, assert_balanced):
    visits = materialize(normalize_visits(make_skewed_logs_df(spark, 45_000)), "visits")
    is_new = col("log_id") % 101 == 0
    repaired = materialize(
        repair_visits(visits.where(~is_new), DEFAULT_PERIOD), "repaired"
    )
    assert_balanced(
        lambda: compute_repair_changes(
            repaired, visits, visits.where(is_new), DEFAULT_PERIOD
        )
    )


def test_small_batch_matches_rebuild_with_far_less_shuffle(spark):
    visits = materialize(
        normalize_visits(make_skewed_logs_df(spark, 200_000, "null")), "visits"
    )
    is_new = col("log_id").between(170_000, 170_050)
    repaired = materialize(
        repair_visits(visits.where(~is_new), DEFAULT_PERIOD), "repaired"
    )
    with capture_shuffle_reads(spark) as incremental_reads:
        changes = compute_repair_changes(
            repaired, visits, materialize(visits.where(is_new), "batch"), DEFAULT_PERIOD
        )
    with capture_shuffle_reads(spark) as rebuild_reads:
        rebuilt = materialize(repair_visits(visits, DEFAULT_PERIOD), "rebuilt")
    assert sum(map(sum, incremental_reads)) < sum(map(sum, rebuild_reads)) / 20
    merged = repaired.join(changes, "log_id", "left_anti").unionByName(
        rows_after(changes)
    )
    assert (
        merged.count() == rebuilt.count()
        and rebuilt.exceptAll(merged.select(rebuilt.columns)).isEmpty()
    )


def test_unrequested_features_are_not_computed(spark, awkward_dir, plan_of):
    shop = Shop(spark, awkward_dir)
    plan = plan_of(
        build_features_from_timed(
            shop.accounts(), shop.timed_visits(), DEFAULT_RUN_CONFIG, ["clicks_7d"]
        )
    )
    assert (
        "last_pageload_ts" not in plan
        and "signup" not in plan
        and not re.search(r"\bos#", plan)
    )


def test_reports_reuse_snapshot_and_prune_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    config = DEFAULT_RUN_CONFIG.shifted(3)
    jobs = [
        user_features,
        fill_from_previous_visit,
        fill_last_known,
        reports.user_product_15d,
        reports.traffic_cube,
    ]
    jobs += [reports.user_product_recency, reports.retargeting_audience]
    results_from_logs = [job(spark, awkward_dir, config).collect() for job in jobs]
    assert sorted(results_from_logs[3]) != sorted(
        reports.user_product_15d(spark, awkward_dir).collect()
    )

    last_week = Shop(spark, awkward_dir, config, str(tmp_path)).user_visits(
        config.short_window
    )
    partitions = {Path(name).parent.name for name in last_week.inputFiles()}
    assert partitions and partitions <= {
        f"visit_day=2018-05-{day}" for day in range(24, 31)
    }
    monkeypatch.setattr(Shop, "logs", lambda _: pytest.fail("the log was opened again"))
    for job, expected in zip(jobs, results_from_logs):
        assert_same_rows(
            job(spark, awkward_dir, config, str(tmp_path)).collect(), expected
        )


def test_bulk_correction_matches_rebuild_with_comparable_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    before = materialize(normalize_visits(make_skewed_logs_df(spark, 60_000)), "visits")
    log_id = col("log_id")
    corrections = {
        "os": when(log_id % 13 == 1, "android").otherwise(col("os")),
        "activity": when(log_id % 13 == 2, "click").otherwise(col("activity")),
        "visit_ts": when(log_id % 13 != 3, col("visit_ts")),
    }
    after = materialize(
        before.where(log_id % 13 != 4).withColumns(corrections), "visits"
    )
    repaired = materialize(
        repair_visits(before.where(log_id % 13 != 0), DEFAULT_PERIOD), "repaired"
    )
    with capture_shuffle_reads(spark) as incremental_reads:
        changes = compute_repair_changes(
            repaired, after, before.union(after).where(log_id % 13 < 5), DEFAULT_PERIOD
        )
    with capture_shuffle_reads(spark) as rebuild_reads:
        rebuilt = materialize(repair_visits(after, DEFAULT_PERIOD), "rebuilt")
    assert sum(map(sum, incremental_reads)) < 2 * sum(map(sum, rebuild_reads))
    merged = repaired.join(changes, "log_id", "left_anti").unionByName(
        rows_after(changes)
    )
    assert (
        merged.count() == rebuilt.count()
        and rebuilt.exceptAll(merged.select(rebuilt.columns)).isEmpty()
    )


def test_large_batch_matches_rebuild_with_comparable_shuffle(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = LiveRepairedVisits(spark, str(tmp_path))
    is_new = F.hash("log_id") % 2 == 0
    visits = job.prepare(
        make_skewed_logs_df(spark, 60_000).selectExpr(
            "*", "TIMESTAMP_NTZ '2018-06-01' AS received_at"
        )
    )
    job.process(visits.where(~is_new), 0)
    with capture_shuffle_reads(spark) as incremental_reads:
        job.process(visits.where(is_new), 1)
        stored = materialize(job.result(), "stored")
    with capture_shuffle_reads(spark) as rebuild_reads:
        rebuilt = materialize(
            repair_visits(visits.drop("received_at"), DEFAULT_PERIOD), "rebuilt"
        )
    assert sum(map(sum, incremental_reads)) < 2 * sum(map(sum, rebuild_reads))
    assert (
        stored.count() == rebuilt.count()
        and rebuilt.exceptAll(stored.select(rebuilt.columns)).isEmpty()
    )


@pytest.mark.parametrize("broadcast_below", ["-1", "10MB"])
def test_quarantine_task_memory_stays_bounded_as_input_grows(
    spark, settings, tmp_path, broadcast_below
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_below,
            "spark.sql.shuffle.partitions": "2",
        }
    )
    accounts = spark.range(9001).selectExpr(
        "concat('U', id) AS user_id", "DATE '2018-01-01' AS signup_day"
    )
    extra_cols = (
        "repeat('x', 2000) || log_id % 7 AS browser",
        "TIMESTAMP_NTZ '2018-06-01' AS received_at",
    )
    peaks = []
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for n_rows in (2_000, 200_000):
        logs = materialize(
            make_skewed_logs_df(spark, n_rows).selectExpr("*", *extra_cols).coalesce(1),
            "logs",
        )
        with task_figures(
            spark, lambda metrics: metrics.peakExecutionMemory()
        ) as memory_by_stage:
            accepted, quarantined = quarantine_logs(logs, accounts, str(tmp_path))
        assert accepted.count() + quarantined.count() == n_rows
        peaks.append(max(peak for task_peaks in memory_by_stage for peak in task_peaks))
    assert (
        peaks[1] < peaks[0] + 50e6
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_cube_bounds_rows_per_task_with_few_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    constant_cols = (
        "TIMESTAMP_NTZ '2018-05-10' AS visit_ts",
        "'linux' AS os",
        "'NZ' AS country",
        "'click' AS activity",
    )
    visits = spark.range(200_000).selectExpr(
        "string(id) AS user_id", "string(id) AS web_client_id", *constant_cols
    )
    cube = cube_by_day_os_country(visits)
    with capture_shuffle_reads(spark) as stages:
        totals = collect_as_dict(cube, "rolled_up", "visits", "users", "web_clients")
    assert totals == dict.fromkeys(range(8), (200_000,) * 3)
    assert max(n_rows for reads in stages for n_rows in reads) < 110_000
