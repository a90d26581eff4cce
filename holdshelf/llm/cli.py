"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshelf.cli import command_session

Job = Callable[[SparkSession, str], DataFrame]


def main(*jobs: Job, argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments, or the only job given, and write its output as Parquet."""
    jobs_by_name = {job.__name__: job for job in jobs}
    parser = argparse.ArgumentParser(
        description="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--source", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    job = jobs_by_name[args.job] if len(jobs) > 1 else jobs[0]
    with command_session(args.master) as spark:
        job(spark, args.source).write.parquet(args.output)
