"""Reusable CLI argument groups and helpers that build library objects from parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import datetime

from meterlake import filesystem
from meterlake.periods import DEFAULT_HOURLY_MONTH, DEFAULT_PERIOD, Period, month_of
from meterlake.quality.expectations import Expectation, standard_expectations
from meterlake.registry import discover_queries
from meterlake.schema import PICKUP
from meterlake.sinks.datasets import DatasetFactory
from meterlake.sinks.folders import Folder
from meterlake.sinks.layers import Layers, make_folder_factory, make_table_factory
from meterlake.sources.declarations import (
    get_configured_expectations,
    get_configured_files,
    load_source_config,
)
from meterlake.sources.landing import FILE_NAME_PATTERN, LandingFile, monthly_files
from meterlake.streaming.messages import IDS_PER_BUCKET
from meterlake.streaming.runs import StreamRun

DEFAULT_ROOT = "data"
DEFAULT_LANDING_PATH = filesystem.join(DEFAULT_ROOT, "landing")


def add_period(parser: ArgumentParser) -> None:
    first, *_, last = DEFAULT_PERIOD.months
    add = parser.add_argument_group("months").add_argument
    add("--first-month", type=month_of, default=first, metavar="YYYY-MM")
    add("--last-month", type=month_of, default=last, metavar="YYYY-MM")


def period_from_args(args: Namespace) -> Period:
    return Period.of(args.first_month, args.last_month)


def add_landing(parser: ArgumentParser) -> None:
    add_period(parser)
    add = parser.add_argument_group("landing files").add_argument
    add("--landing-path", default=DEFAULT_LANDING_PATH)
    add(
        "--stored-as",
        default=FILE_NAME_PATTERN,
        help="strftime pattern of the file names",
    )
    add(
        "--declaration",
        help="YAML or JSON list of sources, in place of the months and pattern",
    )


def files(args: Namespace) -> list[LandingFile]:
    if args.declaration:
        return get_configured_files(
            load_source_config(args.declaration), args.landing_path
        )
    return monthly_files(args.landing_path, period_from_args(args), args.stored_as)


def add_load(parser: ArgumentParser) -> None:
    add_landing(parser)
    add_layers(parser)
    help_text = "also refuse files that miss the standard expectations"
    parser.add_argument("--strict", action="store_true", help=help_text)


def expectations(args: Namespace, with_standard: bool) -> list[Expectation]:
    configured = (
        get_configured_expectations(load_source_config(args.declaration))
        if args.declaration
        else []
    )
    return [*(standard_expectations() if with_standard else []), *configured]


def add_folders(parser: ArgumentParser) -> None:
    defaults = Layers.in_folder(DEFAULT_ROOT)
    add = parser.add_argument_group("destinations").add_argument
    add("--silver-path", default=str(defaults.silver))
    add("--monthly-gold-path", default=str(defaults.monthly_gold))
    add("--hourly-gold-path", "--may-gold-path", default=str(defaults.hourly_gold))
    add(
        "--hourly-month", type=month_of, default=DEFAULT_HOURLY_MONTH, metavar="YYYY-MM"
    )


def add_layers(parser: ArgumentParser) -> None:
    add_folders(parser)
    add = parser.add_argument_group("layout").add_argument
    add(
        "--catalog",
        help="use this catalog's tables, such as spark_catalog's, instead of folders",
    )
    add(
        "--table-location",
        help="keep the tables here, each with a copy that undoes its refresh",
    )
    add(
        "--partitioned",
        action="store_true",
        help="keep each month in a partition of its own",
    )
    add(
        "--format",
        default="parquet",
        help="table format, such as parquet, orc or delta",
    )


def layers(args: Namespace) -> Layers:
    layout = {"partitioned": args.partitioned, "table_format": args.format}
    if args.catalog or args.table_location:
        return Layers.in_catalog(args.catalog, location=args.table_location, **layout)
    paths = args.silver_path, args.monthly_gold_path, args.hourly_gold_path
    return Layers.at_paths(*paths, **layout)


def add_destination(parser: ArgumentParser) -> None:
    add_exclusive = parser.add_mutually_exclusive_group(required=True).add_argument
    add_exclusive(
        "--into", metavar="FOLDER", help="publish the tables as folders below this one"
    )
    add_exclusive(
        "--schema", help="publish the tables in this catalog schema, such as gold"
    )
    parser.add_argument(
        "--format", default="parquet", help="such as parquet, orc or delta"
    )


def destination_from_args(args: Namespace) -> DatasetFactory:
    if args.schema:
        return make_table_factory(args.schema, args.format)
    return make_folder_factory(args.into, args.format)


def add_gold_declaration(parser: ArgumentParser) -> None:
    parser.add_argument("tables", help="YAML or JSON that declares the tables")


def add_zones(parser: ArgumentParser) -> None:
    parser.add_argument(
        "zones", help="Parquet table of the zones, with LocationID and zone_name"
    )


def add_history(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="where the history is published")
    parser.add_argument(
        "--inbox", help="first rebuild it from the Parquet messages here"
    )
    help_text = "show the trips that were current then, instead of all versions"
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, metavar="TIME", help=help_text
    )


def add_catalog(parser: ArgumentParser) -> None:
    parser.add_argument("--catalog", help="default: the session's current catalog")


def add_quarantine(parser: ArgumentParser) -> None:
    parser.add_argument("--quarantine-path", help="keep the rejected rows here")


def quarantine(args: Namespace) -> Folder | None:
    return (
        Folder(args.quarantine_path, table_format=args.format)
        if args.quarantine_path
        else None
    )


def add_load_log(parser: ArgumentParser) -> None:
    help_text = "where to remember which files were loaded"
    parser.add_argument("--load-log-path", required=True, help=help_text)


def add_deliveries(parser: ArgumentParser) -> None:
    parser.add_argument(
        "deliveries", help="Parquet table of text rows with their source_file"
    )
    parser.add_argument(
        "--accept", action="store_true", help="needs partitioned layers"
    )


def add_compaction(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--into", help="folder for the result; needed unless Silver is a table"
    )


def add_stream_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )


def stream_run_from_args(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def add_inbox(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder in which the Parquet input arrives")
    parser.add_argument("folder", help="folder to keep current")


def add_buckets(parser: ArgumentParser) -> None:
    help_text = "trip ids that are stored, and rewritten, together; fixed once the table has rows"
    parser.add_argument(
        "--ids-per-bucket", type=int, default=IDS_PER_BUCKET, help=help_text
    )


def add_preview(parser: ArgumentParser) -> None:
    add_exclusive = parser.add_mutually_exclusive_group(required=True).add_argument
    add_exclusive(
        "--month", type=month_of, metavar="YYYY-MM", help="the month of a landing file"
    )
    add_exclusive("--table", metavar="NAME_OR_FOLDER", help="a published table")
    _add_file_location(parser)


def add_one_file(parser: ArgumentParser) -> None:
    parser.add_argument("--month", type=month_of, required=True, metavar="YYYY-MM")
    _add_file_location(parser)


def _add_file_location(parser: ArgumentParser) -> None:
    parser.add_argument("--landing-path", default=DEFAULT_LANDING_PATH)
    parser.add_argument(
        "--stored-as", default=FILE_NAME_PATTERN, help="strftime pattern"
    )


def landing_file_from_args(args: Namespace) -> LandingFile:
    (file,) = monthly_files(args.landing_path, Period.of(args.month), args.stored_as)
    return file


def add_database(parser: ArgumentParser) -> None:
    parser.add_argument("url", help="JDBC URL")
    parser.add_argument(
        "table", help="table, or query in parentheses, with the month's trips"
    )
    parser.add_argument(
        "--pickup-column", default=PICKUP, help="as the database expects it"
    )
    parser.add_argument(
        "--properties", metavar="FILE", help="YAML or JSON with the JDBC login"
    )
    parser.add_argument("--connections", type=int, default=8)


def add_api(parser: ArgumentParser) -> None:
    parser.add_argument(
        "url", help="address of a page, with {page} in place of its number"
    )
    parser.add_argument("--first-page", type=int, default=1)
    parser.add_argument("--last-page", type=int, required=True)
    parser.add_argument(
        "--json-lines", action="store_true", help="a page has one trip per line"
    )
    parser.add_argument(
        "--headers", metavar="FILE", help="YAML or JSON with the HTTP headers"
    )
    parser.add_argument("--connections", type=int, default=8)


def add_query(parser: ArgumentParser) -> None:
    names = sorted(discover_queries())
    parser.add_argument("name", choices=names, metavar="NAME")
    parser.add_argument("data_dir")
    parser.epilog = f"queries: {', '.join(names)}"
