"""The command line: publish the client files, show one of them, or run any job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courtside.keys import SPORTS
from courtside.plans.catalog import JOBS
from courtside.refresh import ConfigError, RefreshConfig, RefreshError, run_refreshes
from courtside.session import build_session
from courtside.sinks.tables import Table
from courtside.sources import results
from courtside.sources.declared import SchemaError
from courtside.streaming.job import CheckpointError
from courtside.workspace import scratch_space

_OPTION_PARSERS = {int: int, datetime: datetime.fromisoformat}
_EXPECTED_ERRORS = (
    CheckpointError,
    ConfigError,
    FileNotFoundError,
    RefreshError,
    SchemaError,
    results.CorruptResultError,
)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    config = RefreshConfig.from_file(args.config)
    for file in run_refreshes(
        spark, config, [args.only] if args.only else results.DATA_TYPES
    ):
        print(f"{file.path}\t{file.row_count}")


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    output_dir = RefreshConfig.from_file(args.config).output_dir
    published_df = results.read_published(spark, output_dir, args.sport, args.data_type)
    for row in (
        published_df.orderBy("row_pos").drop("sport", "row_pos").toLocalIterator()
    ):
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and source directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.command]
    result_df = job(
        spark,
        args.source,
        **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)},
    )
    if args.save:
        result_df = Table(spark, args.save, args.command).replace(result_df)
    result_df.show(args.rows)


def _add_job_subcommand(subparsers: argparse._SubParsersAction, name: str) -> None:
    description = inspect.getdoc(JOBS[name])
    job_parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument("source", help="the folder of landed inputs")
    for param in _get_job_parameters(JOBS[name]):
        value_type = _OPTION_PARSERS.get(type(param.default), str)
        flag = f"--{param.name.replace('_', '-')}"
        job_parser.add_argument(flag, type=value_type, default=param.default)
    job_parser.add_argument(
        "--save", metavar="FOLDER", help=f"store the result as FOLDER/{name}"
    )
    job_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    job_parser.set_defaults(action=_run_job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="Publish the records and scoreboard files."
    )
    refresh_parser.add_argument("config", help="a JSON file with source and output_dir")
    refresh_parser.add_argument("--only", choices=results.DATA_TYPES)
    refresh_parser.set_defaults(action=_refresh)

    show_parser = subparsers.add_parser(
        "show", help="Print a published file, one element per line."
    )
    show_parser.add_argument("config", help="a JSON file with source and output_dir")
    show_parser.add_argument("sport", choices=SPORTS)
    show_parser.add_argument("data_type", choices=results.DATA_TYPES)
    show_parser.set_defaults(action=_show)

    for name in JOBS:
        _add_job_subcommand(subparsers, name)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtside").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_space(spark):
            args.action(spark, args)
    except _EXPECTED_ERRORS as error:
        print(f"courtside: {error}", file=sys.stderr)
        return 1
    return 0
