"""Test that CLI jobs respect their date arguments and reuse state persisted by earlier runs."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    make_hit,
    collect_as_dict,
    make_logs_df,
    fetch_sql_rows,
)
from visitloom.catalog import BATCH_JOBS, STREAM_JOBS, summary
from visitloom.cli import build_argument_parser, main
from visitloom.operators.sql import (
    ACCOUNTS,
    REPORTED_FEATURES,
    VISITS,
    features_cte,
    repair_ctes,
)
from visitloom.plans.raw_log import RawLog
from visitloom.plans.sql import MERGE_RESENT_LOGS
from visitloom.shop import Shop
from visitloom.streaming.live_tables import LiveUserFeatures
from visitloom.streaming.sequences import UnclickedPageloads


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout lines."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in [*BATCH_JOBS.items(), *STREAM_JOBS.items()]:
        assert summary(job).endswith(".") and f"`{name}`" in readme, name


def test_period_independent_job_rejects_date_args():
    with pytest.raises(SystemExit):
        build_argument_parser().parse_args(
            "run client_sessions --tables in --output out --end 2018-06-01".split()
        )


def test_job_applies_custom_dates_and_options(spark, command, awkward_dir, tmp_path):
    job_args = (
        "--start",
        "2018-05-10",
        "--end",
        "2018-06-01",
        "--as-of",
        "2018-07-01",
        "--known-keys-only",
    )
    (output_dir,) = command(
        "run", "user_features", "--tables", awkward_dir, "--output", tmp_path, *job_args
    )
    repair_sql = repair_ctes("2018-05-10", "2018-06-01", match_null_keys=False)
    features_sql = features_cte(end="2018-06-01", as_of="2018-07-01")
    sql = f"WITH {ACCOUNTS}, {VISITS}, {repair_sql}, {features_sql} SELECT * FROM features"
    assert_matches_sql(spark.read.parquet(output_dir), sql, awkward_dir)


def test_maintenance_jobs_share_persisted_raw_log(
    spark, command, awkward_dir, tmp_path
):
    path_args = "--tables", awkward_dir, "--output", tmp_path
    assert command("run", "merge_resent_logs", *path_args, "--no-result") == []
    (output_dir,) = command("run", "erase_closed_accounts", *path_args)
    counts_before, counts_after = zip(
        *collect_as_dict(
            spark.read.parquet(output_dir), "received_day", "rows_before", "rows_after"
        ).values()
    )
    remaining_df = RawLog(spark, f"{tmp_path}/raw_log").read()
    assert (
        sum(counts_before)
        == len(fetch_sql_rows(awkward_dir, MERGE_RESENT_LOGS))
        > sum(counts_after)
        == remaining_df.count()
    )

    unused_dirs = command("unused-folders", tmp_path / "raw_log")
    assert unused_dirs and not any(
        unused_dir in file
        for unused_dir in unused_dirs
        for file in remaining_df.inputFiles()
    )


def test_stream_processes_backlog_and_rerun_is_noop(
    spark, command, awkward_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{awkward_dir}/visitor_logs.parquet", inbox)
    for _ in range(2):
        (output_dir,) = command(
            "stream",
            "user_features",
            "--inbox",
            inbox,
            "--tables",
            awkward_dir,
            "--output",
            tmp_path,
        )
    job = LiveUserFeatures(spark, output_dir, Shop(spark, awkward_dir).accounts())
    assert job.table.version == 1
    assert_matches_sql(
        job.result(), f"WITH {REPORTED_FEATURES} SELECT * FROM features", awkward_dir
    )


def test_closing_stream_flushes_pending_triggers(spark, command, tmp_path):
    make_logs_df(
        spark, [make_hit(1, "2018-05-10", received="2018-05-10")]
    ).write.parquet(f"{tmp_path}/inbox")
    path_args = "--inbox", tmp_path / "inbox", "--output", tmp_path
    for close_args, expected_count in [((), 0), (("--close",), 1)]:
        (output_dir,) = command(
            "stream", "unclicked_pageloads", *path_args, *close_args
        )
        assert UnclickedPageloads(spark, output_dir).result().count() == expected_count


def test_rollup_and_backfill_are_idempotent(command, awkward_dir, tmp_path):
    rollup_args = (
        "rollup",
        "--delivery",
        f"{awkward_dir}/visitor_logs.parquet",
        "--name",
        "first",
        "--output",
        tmp_path,
    )
    assert [command(*rollup_args), command(*rollup_args)] == [
        ["added"],
        ["already added"],
    ]
    backfill_args = (
        "backfill",
        "2018-05-30",
        "--tables",
        awkward_dir,
        "--output",
        tmp_path,
    )
    assert [command(*backfill_args), command(*backfill_args)] == [["2018-05-30"], []]
