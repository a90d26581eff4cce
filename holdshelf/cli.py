"""CLI with one subcommand per report, job and stream, and one option per parameter."""

import argparse
import inspect
import logging
import sys
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdshelf.catalog import IMPORTS, JOBS, REPLAYS, REPORTS, STEPS, STREAMS
from holdshelf.jobs.stored_baseline import BASELINE_REPORTS
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.publishing import publish_reports
from holdshelf.session import build_session
from holdshelf.sources.jdbc import Database, DatabaseError
from holdshelf.sources.schemas import ALL_SCHEMAS, SCHEMAS, SourceError
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import remove_run_folders, set_local_workspace
from holdshelf.streaming.feeds import process_available, read_feed


def _config_file_type(loader: Callable[[str], Any]) -> Callable[[str], Any]:
    """Return an argparse type that reports an unreadable or invalid file as a usage error."""

    def parse(path: str) -> Any:
        try:
            return loader(path)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _source(location: str) -> Source:
    return (
        _config_file_type(Database.from_toml)(location)
        if location.endswith(".toml")
        else location
    )


# Each option is added to a command if its function has a parameter of the same name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "type": _source,
        "required": True,
        "help": "folder of the source tables, catalog:SCHEMA, or a database's TOML file",
    },
    "target": {"required": True, "help": "folder that holds what the job stores"},
    "policy": {
        "type": _config_file_type(HoldsPolicy.from_toml),
        "metavar": "FILE",
        "help": "business rules, as TOML",
    },
    "database": {
        "type": _config_file_type(Database.from_toml),
        "required": True,
        "metavar": "FILE",
        "help": "connection settings, as TOML",
    },
    "tables": {
        "nargs": "+",
        "choices": ALL_SCHEMAS,
        "metavar": "TABLE",
        "help": "tables to copy",
    },
    "reports": {
        "nargs": "+",
        "required": True,
        "metavar": "REPORT",
        "help": "reports to run",
    },
    "report": {"required": True, "choices": BASELINE_REPORTS},
    "baseline": {"required": True, "help": "folder in which the baseline was stored"},
    "schema": {"required": True, "help": "catalog schema for the results"},
    "location": {"help": "folder for a new schema; default: in the warehouse"},
    "later_day": {
        "type": date.fromisoformat,
        "help": "default: four weeks after the clock",
    },
    "snapshots": {
        "help": "store of dated exports to compare instead of the source's holds"
    },
    "dates": {"nargs": "+", "type": date.fromisoformat, "help": "report dates to fill"},
    "again": {
        "action": "store_true",
        "help": "also redo dates that are stored already",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "date of the snapshot; default: the clock's",
    },
    "batch_size": {"type": int, "help": "holds per committed batch"},
    "budget": {"type": int, "help": "copies to buy; default: half of those needed"},
    "keys": {"nargs": "+", "metavar": "KEY", "help": "display keys such as b3000000a"},
    "patron_id": {"type": int, "help": "show only this patron's holds"},
    "rows": {"type": int, "help": "show only the holds with the smallest ids"},
}

# Maps each stream parameter of the streaming jobs to its source table.
_STREAM_SOURCE_TABLES = {
    "holds": "hold_request",
    "lines": "order_record_cmf",
    "receipts": "order_record_received",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdshelf", description="Analyse a library's holds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = {**JOBS, **STEPS, "publish_reports": publish_reports, **IMPORTS}
    for name, function in {**REPORTS, **jobs, **STREAMS, **REPLAYS}.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function, policy=DEFAULT_POLICY)
        if name in STREAMS:
            _add_stream_options(subparser, function)
        else:
            _add_batch_options(subparser, function)
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="report clock in UTC; default: now",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_batch_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(run=_run_batch)
    for parameter in inspect.signature(function).parameters:
        if parameter in _OPTIONS:
            parser.add_argument(
                f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
            )
    parser.add_argument(
        "--output", help="new folder for the result; default: show the first rows"
    )
    parser.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )


def _add_stream_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(run=_run_stream)
    parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per fed table"
    )
    parser.add_argument("--target", **_OPTIONS["target"])
    parser.add_argument("--policy", **_OPTIONS["policy"])
    if "tables" in inspect.signature(function).parameters:
        parser.add_argument("--source", **_OPTIONS["source"])
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; default: catch up and stop",
    )


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.function).parameters
    kwargs = {
        name: value
        for name, value in vars(arguments).items()
        if name in parameters and value is not None
    }
    result = arguments.function(spark, **kwargs)
    if not isinstance(result, DataFrame):
        return
    if arguments.output:
        result.write.options(header=True, escape='"').save(
            arguments.output, arguments.format
        )
    else:
        result.show(kwargs.get("rows", 20), truncate=40)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.function).parameters
    kwargs = {
        name: getattr(arguments, name)
        for name in ("target", "policy")
        if name in parameters
    }
    for name in _STREAM_SOURCE_TABLES.keys() & parameters:
        kwargs[name] = read_feed(
            spark,
            f"{arguments.inbox}/{_STREAM_SOURCE_TABLES[name]}",
            SCHEMAS[_STREAM_SOURCE_TABLES[name]],
        )
    if "tables" in parameters:
        kwargs["tables"] = SourceTables.of(spark, arguments.source)
    writer = arguments.function(**kwargs)
    if arguments.every:
        writer.trigger(
            processingTime=f"{arguments.every} seconds"
        ).start().awaitTermination()
    else:
        process_available(writer)


@contextmanager
def command_session(master: str | None) -> Iterator[SparkSession]:
    """Yield a SparkSession for one command and remove its intermediate tables on exit.

    A local session without ``spark.checkpoint.dir`` stores them in a temporary directory.
    """
    spark = build_session(master)
    with tempfile.TemporaryDirectory(prefix="holdshelf-") as temp_dir:
        set_local_workspace(f"file:{temp_dir}")
        try:
            yield spark
        finally:
            remove_run_folders(spark)
            set_local_workspace(None)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.policy = arguments.policy.at(arguments.as_of or datetime.now(UTC))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdshelf").setLevel(logging.INFO)
    with command_session(arguments.master) as spark:
        try:
            arguments.run(spark, arguments)
        except (SourceError, DatabaseError, FileExistsError) as error:
            sys.exit(f"holdshelf: {error}")
