"""Run a corpus operator on tables or archives and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitloom.catalog import summary
from visitloom.llm import queries
from visitloom.llm.fixity import audit_replicas
from visitloom.llm.licenses import scan_licenses
from visitloom.session import create_session_builder
from visitloom.sources.exports import get_next_run_path


def file_licenses(spark: SparkSession, files: str) -> DataFrame:
    """Detect the declared or inherited license of each file in a set of repositories."""
    return scan_licenses(spark.read.parquet(files))


def replica_differences(spark: SparkSession, primary: str, mirror: str) -> DataFrame:
    """Find corrupt, missing and moved records across two replicas of a web archive."""
    return audit_replicas(spark, primary, mirror)


# Maps each job to its input options and their help text. Options must follow the job's parameter order.
JOBS = {
    **{
        job: {"tables": "folder that holds each table as <table>.parquet"}
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__ and not name.startswith("_")
    },
    file_licenses: {"files": "Parquet table with the columns repo, path and text"},
    replica_differences: {
        "primary": "folder of .warc.gz files",
        "mirror": "folder that should hold the same files",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="visitloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job, inputs in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=summary(job), description=summary(job)
        )
        subparser.set_defaults(run=job)
        for name, help_text in inputs.items():
            subparser.add_argument(f"--{name}", required=True, help=help_text)
        subparser.add_argument(
            "--output",
            required=True,
            help="folder in which every run gets a new subfolder",
        )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.getActiveSession()
        or create_session_builder(f"visitloom {args.job}").getOrCreate()
    )
    path = get_next_run_path(spark, f"{args.output}/{args.job}")
    args.run(spark, *(getattr(args, name) for name in JOBS[args.run])).write.parquet(
        path
    )
    print(path)


if __name__ == "__main__":
    main()
