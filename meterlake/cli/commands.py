"""CLI subcommands. Docstrings are used as help text; returned DataFrames are shown or written."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from meterlake.cli import options
from meterlake.operators.presentation import gold_buckets, trips_per_file
from meterlake.operators.silver import valid_trips
from meterlake.plans import corrections, upkeep
from meterlake.plans.dashboard import PANELS, create_views
from meterlake.plans.declared_gold import build_declared_tables
from meterlake.plans.history import HISTORY_SCHEMA, publish_history, trips_as_of
from meterlake.plans.incremental import refresh_changed
from meterlake.plans.refresh import (
    full_refresh,
    count_published_rows,
    refresh_gold,
    refresh_silver,
)
from meterlake.plans.star import StarSchema
from meterlake.quality import reconciliation
from meterlake.quality.expectations import check_expectations
from meterlake.quality.files import audit_folder
from meterlake.registry import discover_queries
from meterlake.schema import LANDING_SCHEMA, ROUTE_COLUMNS, TRIP_SCHEMA
from meterlake.session import session_defaults
from meterlake.sinks.catalog import create_layer_schemas, list_schemas
from meterlake.sinks.folders import Folder
from meterlake.sinks.layers import Layers
from meterlake.sinks.published import read_published
from meterlake.sinks.scratch import PROTECT_TABLES
from meterlake.sources import external, landing
from meterlake.sources.declarations import load_source_config
from meterlake.sources.deliveries import read_deliveries
from meterlake.sources.feed import parse_messages
from meterlake.sources.listing import LISTING_SCHEMA
from meterlake.sources.streams import stream_feed, stream_parquet
from meterlake.streaming.arrivals import folder_readiness, log_readiness, read_readiness
from meterlake.streaming.layers import run_landing_pipeline
from meterlake.streaming.meters import FeedTables, start_feed_streams
from meterlake.streaming.runs import await_streams
from meterlake.workspace import materialize

log = logging.getLogger(__name__)


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the landing, silver and gold schemas, and list the catalog's schemas."""
    create_layer_schemas(spark, args.catalog)
    print("\n".join(list_schemas(spark, args.catalog)))


def pull_database(spark: SparkSession, args: Namespace) -> None:
    """Extract one month of trips from a database into a landing file."""
    extract = external.read_jdbc(
        spark,
        args.url,
        args.table,
        month=args.month,
        pickup_column=args.pickup_column,
        connections=args.connections,
        properties=load_source_config(args.properties) if args.properties else None,
    )
    external.write_landing_file(extract, options.landing_file_from_args(args))


def pull_api(spark: SparkSession, args: Namespace) -> None:
    """Extract one month of trips from a paginated web API into a landing file."""
    extract = external.read_api(
        external.build_page_urls(
            spark, args.url, range(args.first_page, args.last_page + 1)
        ),
        json_lines=args.json_lines,
        connections=args.connections,
        fetch=external.make_fetcher(
            load_source_config(args.headers) if args.headers else None
        ),
    )
    external.write_landing_file(extract, options.landing_file_from_args(args))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the landing folder's present, missing and unexpected files."""
    expected_names = [file.path.rpartition("/")[2] for file in options.files(args)]
    return audit_folder(spark, args.landing_path, expected_names)


def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rows of one landing file or of a published table, exactly as they are stored."""
    if args.table:
        return read_published(spark, args.table)
    (raw_df,) = landing.read_raw_files(spark, [options.landing_file_from_args(args)])
    return raw_df


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each landing file's results for the standard and declared expectations."""
    expectations = options.expectations(args, with_standard=True)
    return check_expectations(spark, options.files(args), expectations).orderBy(
        "passed"
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Silver from the landing files, then both Gold tables from Silver."""
    return full_refresh(
        spark,
        options.files(args),
        options.layers(args),
        hourly_month=args.hourly_month,
        quarantine=options.quarantine(args),
        expectations=options.expectations(args, args.strict),
    )


def silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild only Silver."""
    layers = options.layers(args)
    refresh_silver(
        spark,
        options.files(args),
        layers.silver,
        quarantine=options.quarantine(args),
        expectations=options.expectations(args, args.strict),
    )
    return trips_per_file(layers.read_silver(spark))


def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild only the Gold tables, from published Silver."""
    layers = options.layers(args)
    refresh_gold(spark, layers, hourly_month=args.hourly_month)
    buckets = gold_buckets(
        layers.read_monthly_gold(spark), layers.read_hourly_gold(spark)
    )
    return buckets.orderBy("gold_table", "bucket")


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the Gold tables declared in a config file, in dependency order."""
    trips = valid_trips(
        landing.read_landing(spark, options.files(args), LANDING_SCHEMA)
    )
    built_tables = build_declared_tables(
        trips, load_source_config(args.tables), options.destination_from_args(args)
    )
    log.info("Built %s", ", ".join(built_tables))


def star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the selected months into a fact table with vendor and zone dimensions."""
    trips = valid_trips(
        landing.read_landing(spark, options.files(args), [*TRIP_SCHEMA, *ROUTE_COLUMNS])
    )
    tables = StarSchema.at(options.destination_from_args(args))
    tables.load(trips, spark.read.parquet(args.zones))
    return tables.read_trips(spark)


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload only the months whose landing files have changed; requires partitioned layers."""
    return refresh_changed(
        spark,
        options.files(args),
        options.layers(args),
        Folder(args.load_log_path),
        hourly_month=args.hourly_month,
        expectations=options.expectations(args, args.strict),
    )


def resent(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what resent files would change in Silver or, with --accept, apply them."""
    layers = options.layers(args)
    # Materialize once, because parsing costs more than the repeated downstream reads.
    trips = materialize(valid_trips(read_deliveries(spark, args.deliveries)))
    if args.accept:
        return corrections.replace_months(trips, layers, hourly_month=args.hourly_month)
    return corrections.month_diff(layers.read_silver(spark), trips)


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge otherwise valid trips that arrived in another month's file into Silver; refresh Gold."""
    layers = options.layers(args)
    recovered = corrections.merge_late_trips(spark, options.files(args), layers.silver)
    log.info("Recovered %d trips", recovered.count())
    refresh_gold(spark, layers, hourly_month=args.hourly_month)
    return count_published_rows(spark, layers)


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile all landing rows against the published layers, and fail on a mismatch."""
    return reconciliation.reconcile(spark, options.files(args), options.layers(args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact Silver into a few evenly sized files, sorted by pickup time."""
    source = options.layers(args).silver
    target = Folder(args.into, source.partition_by, args.format) if args.into else None
    upkeep.compact_silver(spark, source, target)


def rollback(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back the last refresh of catalog tables stored at a --table-location."""
    layers = options.layers(args)
    upkeep.roll_back(spark, layers, hourly_month=args.hourly_month)
    return count_published_rows(spark, layers)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new landing data into partitioned Silver and Gold folders."""
    paths = args.silver_path, args.monthly_gold_path, args.hourly_gold_path
    layers = Layers.at_paths(*paths, partitioned=True)
    files = options.files(args)
    stream_run = options.stream_run_from_args(args)
    for loaded_files in run_landing_pipeline(
        spark, files, layers, stream_run, hourly_month=args.hourly_month
    ):
        log.info(
            "New parts: %s", ", ".join(file.name for file in loaded_files) or "none"
        )


def feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the meter feed into the message, current trip, lateness and shift tables."""
    messages = stream_feed(spark, args.inbox)
    tables = FeedTables(args.folder, args.ids_per_bucket)
    await_streams(
        *start_feed_streams(messages, tables, options.stream_run_from_args(args))
    )
    return tables.provisional_gold(spark)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the version history of the meter feed's trips, or show trips as of a given time."""
    folder = Folder(args.folder)
    if args.inbox:
        publish_history(parse_messages(spark.read.parquet(args.inbox)), folder)
    versions = folder.read(spark, HISTORY_SCHEMA)
    return trips_as_of(versions, args.as_of) if args.as_of else versions


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track which landing folders are complete, using a listing of file arrivals."""
    readiness = folder_readiness(
        stream_parquet(spark, args.inbox, LISTING_SCHEMA),
        options.period_from_args(args),
    )
    await_streams(
        log_readiness(readiness, args.folder, options.stream_run_from_args(args))
    )
    return read_readiness(spark, args.folder)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Create the views over the Gold catalog tables and show the dashboard panels."""
    create_views(spark, args.catalog)
    for panel in PANELS:
        panel(spark, args.catalog).show(args.show, truncate=False)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a data folder, without overwriting tables it did not create."""
    with session_defaults(spark, {PROTECT_TABLES: "true"}):
        return discover_queries()[args.name](spark, args.data_dir)


# Maps each subcommand to its option groups.
COMMANDS = {
    setup: [options.add_catalog],
    pull_database: [options.add_database, options.add_one_file],
    pull_api: [options.add_api, options.add_one_file],
    audit: [options.add_landing],
    preview: [options.add_preview],
    check: [options.add_landing],
    refresh: [options.add_load, options.add_quarantine],
    silver: [options.add_load, options.add_quarantine],
    gold: [options.add_layers],
    build: [options.add_gold_declaration, options.add_landing, options.add_destination],
    star: [options.add_zones, options.add_landing, options.add_destination],
    update: [options.add_load, options.add_load_log],
    resent: [options.add_deliveries, options.add_layers],
    recover: [options.add_landing, options.add_layers],
    reconcile: [options.add_landing, options.add_layers],
    compact: [options.add_layers, options.add_compaction],
    rollback: [options.add_layers],
    stream: [options.add_landing, options.add_folders, options.add_stream_run],
    feed: [options.add_inbox, options.add_stream_run, options.add_buckets],
    history: [options.add_history],
    watch: [options.add_inbox, options.add_period, options.add_stream_run],
    dashboard: [options.add_catalog],
    query: [options.add_query],
}
