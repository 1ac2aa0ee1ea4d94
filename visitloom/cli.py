"""Repair a web shop's visit log and turn it into marketing features, reports and models."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from visitloom.catalog import BATCH_JOBS, STREAM_JOBS, accepts_parameter, summary
from visitloom.config import DEFAULT_PERIOD, Period, RunConfig, parse_day
from visitloom.plans.backfill import backfill_features
from visitloom.plans.daily_rollup import DailyRollup
from visitloom.plans.feature_job import features_path, run_on_csv
from visitloom.schemas import VISITOR_LOGS
from visitloom.session import create_session_builder
from visitloom.shop import Shop
from visitloom.sources.csv_delivery import MissingColumnsError
from visitloom.sources.exports import get_next_run_path
from visitloom.sources.stored_table import unused_folders
from visitloom.streaming.base import read_log_stream
from visitloom.streaming.settling import FinalizingJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Arguments are validated before Spark starts."""
    parser = build_argument_parser()
    options = parser.parse_args(argv)
    if "start" in options:
        try:
            period = Period(options.start, options.end)
            options.config = RunConfig(
                period, options.as_of, match_null_keys=not options.known_keys_only
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("visitloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder(f"visitloom {options.command}").getOrCreate()
    )
    try:
        options.action(spark, options)
    except (MissingColumnsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_features(spark: SparkSession, options: Namespace) -> None:
    """Build the feature CSV from a user list and a raw visit log, both CSV, and print the output path."""
    run_on_csv(spark, options.users, options.visits, options.output, options.config)
    print(features_path(spark, options.output))


def run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job on a directory of Parquet tables and print the output path."""
    job, job_kwargs = BATCH_JOBS[options.job], {}
    if accepts_parameter(job, "config"):
        job_kwargs["config"] = options.config
    if accepts_parameter(job, "output_dir"):
        job_kwargs["output_dir"] = options.output
    result = job(spark, options.tables, **job_kwargs)
    if not options.no_result:
        path = get_next_run_path(spark, f"{options.output}/results/{options.job}")
        result.write.parquet(path)
        print(path)


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job on the Parquet log files that arrive in a directory."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = {}
    if accepts_parameter(job_class, "config"):
        job_kwargs["config"] = options.config
    if accepts_parameter(job_class, "accounts"):
        job_kwargs["accounts"] = Shop(spark, options.tables).accounts()
    if accepts_parameter(job_class, "known_traffic"):
        job_kwargs["known_traffic"] = spark.read.schema(VISITOR_LOGS).parquet(
            options.inbox
        )
    job = job_class(spark, f"{options.output}/streams/{options.job}", **job_kwargs)
    logs = read_log_stream(spark, options.inbox, options.max_files)
    if options.every:
        job.follow(logs, options.every)
    else:
        job.catch_up(logs)
    if options.close:
        job.close()
    print(job.folder)


def run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill features for past run dates using only the data received by then, and print the dates computed."""
    shop = Shop(spark, options.tables)
    backfill_dir = f"{options.output}/backfill"
    for end_date in backfill_features(
        shop.users(), shop.logs(), backfill_dir, options.end_dates, redo=options.redo
    ):
        print(end_date)


def add_to_rollup(spark: SparkSession, options: Namespace) -> None:
    """Add a log delivery to the per-user daily rollup, skipping it if it was already added."""
    logs = spark.read.schema(VISITOR_LOGS).parquet(options.delivery)
    added = DailyRollup(spark, f"{options.output}/daily_rollup").add_delivery(
        options.name, logs
    )
    print("added" if added else "already added")


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that a stored table no longer needs, for a retention job to remove."""
    for folder in unused_folders(spark, options.table):
        print(folder)


def build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="visitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary(action), description=summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    features = add_command("features", build_features)
    features.add_argument(
        "--users", required=True, help="CSV file, folder or glob of the user list"
    )
    features.add_argument(
        "--visits", required=True, help="CSV file, folder or glob of the visit log"
    )
    _add_output_argument(features)
    _add_config_arguments(features)

    _add_batch_jobs(add_command("run", run_job))
    _add_stream_jobs(add_command("stream", run_stream))

    backfill = add_command("backfill", run_backfill)
    backfill.add_argument(
        "end_dates",
        nargs="+",
        type=parse_day,
        metavar="END_DATE",
        help="day after a run's last",
    )
    backfill.add_argument(
        "--redo", action="store_true", help="replace dates that are already complete"
    )
    _add_tables_argument(backfill)
    _add_output_argument(backfill)

    rollup = add_command("rollup", add_to_rollup)
    rollup.add_argument(
        "--delivery", required=True, help="Parquet file or folder of raw log rows"
    )
    rollup.add_argument(
        "--name", required=True, help="name by which a repeated delivery is recognised"
    )
    _add_output_argument(rollup)

    add_command("unused-folders", list_unused).add_argument(
        "table", help="folder of the stored table"
    )
    return parser


def _add_batch_jobs(parent: ArgumentParser) -> None:
    parent.set_defaults(no_result=False)
    subparsers = parent.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in BATCH_JOBS.items():
        parser = subparsers.add_parser(
            name, help=summary(job), description=summary(job)
        )
        _add_tables_argument(parser)
        _add_output_argument(parser)
        if accepts_parameter(job, "output_dir"):
            parser.add_argument(
                "--no-result",
                action="store_true",
                help="keep only what the job itself stores",
            )
        if accepts_parameter(job, "config"):
            _add_config_arguments(parser)


def _add_stream_jobs(parent: ArgumentParser) -> None:
    parent.set_defaults(close=False)
    subparsers = parent.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in STREAM_JOBS.items():
        parser = subparsers.add_parser(
            name, help=summary(job_class), description=summary(job_class)
        )
        parser.add_argument(
            "--inbox",
            required=True,
            help="folder in which the log's Parquet files appear",
        )
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every",
            help="keep running, with a batch every '1 minute' or so (default: catch up)",
        )
        if issubclass(job_class, FinalizingJob):
            mode_group.add_argument(
                "--close",
                action="store_true",
                help="the log has ended: finish all waiting visits",
            )
        parser.add_argument(
            "--max-files", type=int, help="most files to read in one batch"
        )
        _add_output_argument(parser)
        if accepts_parameter(job_class, "accounts"):
            _add_tables_argument(parser)
        if accepts_parameter(job_class, "config"):
            _add_config_arguments(parser)


def _add_tables_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds each table as <table>.parquet",
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results and for what later runs build on",
    )


def _add_config_arguments(parser: ArgumentParser) -> None:
    start = DEFAULT_PERIOD.start
    end = DEFAULT_PERIOD.end
    parser.add_argument(
        "--start",
        type=parse_day,
        default=start,
        help="first day (default: %(default)s)",
    )
    parser.add_argument(
        "--end",
        type=parse_day,
        default=end,
        help="day after the last (default: %(default)s)",
    )
    parser.add_argument(
        "--as-of",
        type=parse_day,
        help="day that account age counts to (default: the end)",
    )
    parser.add_argument(
        "--known-keys-only",
        action="store_true",
        help="never borrow between unknown clients or users",
    )
