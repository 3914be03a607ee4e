"""Command-line interface, with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterlake import filesystem
from meterlake.cli.commands import COMMANDS
from meterlake.errors import (
    DeclarationError,
    LandingError,
    PublishError,
    ReconciliationError,
)
from meterlake.session import create_session

log = logging.getLogger("meterlake")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which sets `job` to the selected subcommand's function."""
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Taxi trip pipelines on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, option_groups in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        if job.__annotations__["return"] == "DataFrame":
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
        for add_options in option_groups:
            add_options(subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. On a known pipeline error, log one line and return exit status 1."""
    try:
        if getattr(args, "output", None) and filesystem.exists(spark, args.output):
            raise PublishError(f"{args.output} exists already")
        result = args.job(spark, args)
    except (DeclarationError, LandingError, PublishError, ReconciliationError) as error:
        source = getattr(error, "source", None)
        log.error("%s%s", f"{source}: " if source else "", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line and run the selected job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with create_session("meterlake") as spark:
        return run(spark, args)
