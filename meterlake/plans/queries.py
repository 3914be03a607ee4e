"""Entry points that run the batch jobs against a data folder (see `meterlake.sources.tables`).

Each run is self-contained: it publishes the tables it needs to a new scratch folder, or to the
`silver` and `gold` catalog schemas, then reads back and returns the result.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake import filesystem
from meterlake.errors import UnavailableFormatError
from meterlake.functions.numbers import is_finite
from meterlake.operators import gold, presentation
from meterlake.operators.silver import as_silver
from meterlake.periods import DEFAULT_HOURLY_MONTH, Period
from meterlake.plans import copies, corrections, dashboard, upkeep
from meterlake.plans.declared_gold import build_declared_tables
from meterlake.plans.history import HISTORY_SCHEMA, publish_history
from meterlake.plans.incremental import refresh_changed
from meterlake.plans.refresh import (
    full_refresh,
    load_silver,
    count_published_rows,
    refresh_folders,
    refresh_gold,
    refresh_silver,
)
from meterlake.plans.star import StarSchema
from meterlake.quality.profiles import count_non_nulls
from meterlake.schema import (
    AMOUNT,
    LANDING_SCHEMA,
    MONTH,
    QUARANTINE_SCHEMA,
    ROUTE_COLUMNS,
    SILVER_SCHEMA,
    TRIP_SCHEMA,
)
from meterlake.session import run_concurrently, create_small_df
from meterlake.sinks.datasets import Dataset
from meterlake.sinks.folders import Folder
from meterlake.sinks.layers import Layers, make_folder_factory
from meterlake.sinks.published import read_published
from meterlake.sinks.scratch import (
    create_scratch_catalog_layers,
    create_scratch_dataset,
    create_scratch_layers,
    create_scratch_table,
)
from meterlake.sources import tables
from meterlake.sources.declarations import load_source_config
from meterlake.sources.feed import parse_messages
from meterlake.sources.landing import ROW_POSITION, read_raw_files, union_all
from meterlake.sources.tables import load_resent_trips, load_trips, get_monthly_files
from meterlake.workspace import materialize, create_scratch_folder

# Fixed ingestion timestamps keep runs reproducible; the jobs themselves default to the current time.
FIRST_LOAD_AT = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)
RELOAD_AT = datetime(2023, 7, 1, 12, tzinfo=timezone.utc)

_FORMAT_RESULT_SCHEMA = {
    "requested_format": "string",
    "table_name": "string",
    "refused": "boolean",
    "error_message": "string",
    "stored_format": "string",
    "row_count": "bigint",
}


def gold_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average amount billed per trip by month, directly from the landing files."""
    return gold.monthly_amount(load_trips(spark, data_dir))


def gold_may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute May's average passenger count by hour of day, directly from its landing file."""
    may_trips = load_trips(spark, data_dir, period=Period.of(DEFAULT_HOURLY_MONTH))
    return gold.hourly_passengers(may_trips, DEFAULT_HOURLY_MONTH)


def _build_silver_layer(spark: SparkSession, data_dir: str, layers: Layers) -> Layers:
    refresh_silver(
        spark, get_monthly_files(data_dir), layers.silver, ingested_at=FIRST_LOAD_AT
    )
    return layers


def _build_silver_and_gold_layers(
    spark: SparkSession, data_dir: str, layers: Layers
) -> Layers:
    refresh_gold(spark, _build_silver_layer(spark, data_dir, layers))
    return layers


def silver_refresh_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the monthly files, overwrite the Silver folder and read it back."""
    return _build_silver_layer(
        spark, data_dir, create_scratch_layers(spark)
    ).read_silver(spark)


def gold_refresh_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both Gold folders from the published Silver folder and read them back."""
    layers = _build_silver_and_gold_layers(
        spark, data_dir, create_scratch_layers(spark)
    )
    monthly_df = layers.read_monthly_gold(spark)
    hourly_df = layers.read_hourly_gold(spark)
    return presentation.gold_buckets(monthly_df, hourly_df)


def full_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from one entry point and return the published row counts."""
    root = create_scratch_folder(spark, "layers")
    paths = [
        filesystem.join(root, name)
        for name in ("silver", "monthly_gold", "hourly_gold")
    ]
    report_df = refresh_folders(
        spark, data_dir, *paths, stored_as=tables.MONTHLY_TABLE_FILE
    )
    return report_df.select("table_name", "row_count")


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a refresh that added the latest month to Silver but stopped before updating Gold."""
    layers = create_scratch_layers(spark)
    files = get_monthly_files(data_dir)
    refresh_silver(spark, files[:-1], layers.silver)
    refresh_gold(spark, layers)
    # Simulate an interrupted run: Silver is updated but Gold is stale.
    refresh_silver(spark, files, layers.silver)
    return full_refresh(spark, files, layers)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest month incrementally, without rewriting earlier partitions."""
    layers = create_scratch_layers(spark, partitioned=True)
    load_log = create_scratch_dataset(spark, "load_log")
    files = get_monthly_files(data_dir)
    refresh_changed(spark, files[:-1], layers, load_log)
    return refresh_changed(spark, files, layers, load_log)


def _create_layers_with_silver_table(spark: SparkSession, name: str) -> Layers:
    return replace(
        create_scratch_layers(spark), silver=create_scratch_table(spark, name)
    )


def refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a refresh that overwrote a Silver table with only the latest month."""
    layers = _build_silver_layer(
        spark, data_dir, _create_layers_with_silver_table(spark, "rolled_back_trips")
    )
    refresh_silver(spark, get_monthly_files(data_dir)[-1:], layers.silver)
    upkeep.roll_back(spark, layers)
    return count_published_rows(spark, layers)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a Silver table in place, sorted by pickup time, and summarize each source."""
    layers = _build_silver_layer(
        spark, data_dir, _create_layers_with_silver_table(spark, "compacted_trips")
    )
    upkeep.compact_silver(spark, layers.silver)
    return presentation.summarize_sources(layers.read_silver(spark))


def silver_refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Silver catalog table and return the trip count per source file."""
    layers = _build_silver_layer(spark, data_dir, create_scratch_catalog_layers(spark))
    return presentation.trips_per_file(layers.read_silver(spark))


def gold_refresh_table_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Gold catalog tables and format the monthly average amounts."""
    layers = _build_silver_and_gold_layers(
        spark, data_dir, create_scratch_catalog_layers(spark)
    )
    return presentation.format_monthly_gold(layers.read_monthly_gold(spark))


def gold_refresh_table_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Gold catalog tables and format May's hourly average passenger counts."""
    layers = _build_silver_and_gold_layers(
        spark, data_dir, create_scratch_catalog_layers(spark)
    )
    return presentation.format_hourly_gold(layers.read_hourly_gold(spark))


def publish_replaces_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw data in a folder and a table with Silver; return non-null counts per column."""
    files = get_monthly_files(data_dir)
    (raw_month_df,) = read_raw_files(spark, files[:1])
    silver_df = load_silver(spark, files, ingested_at=FIRST_LOAD_AT)

    def migrate(label: str, target: Dataset) -> DataFrame:
        target.replace(raw_month_df)
        target.replace(silver_df)
        return count_non_nulls(target.read(spark)).select(
            lit(label).alias("target"), "*"
        )

    targets = {
        "path": create_scratch_layers(spark).silver,
        "table": create_scratch_table(spark, "migrated"),
    }
    return union_all(
        run_concurrently(spark, [partial(migrate, *item) for item in targets.items()])
    )


def refresh_storage_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh four months as Parquet, then all as Delta; report formats and row counts after each."""
    root = create_scratch_folder(spark, "layers")
    files = get_monthly_files(data_dir)
    results = []
    for requested_format, input_files in (("parquet", files[:-1]), ("delta", files)):
        layers = Layers.in_folder(root, table_format=requested_format)
        error_message = None
        try:
            full_refresh(spark, input_files, layers)
        except UnavailableFormatError as error:
            error_message = str(error)
        for name, folder in layers.by_name().items():
            detected_folder = Folder.found_at(spark, folder.path)
            format_and_count = (
                detected_folder.table_format,
                detected_folder.read(spark).count(),
            )
            results.append(
                (
                    requested_format,
                    name,
                    error_message is not None,
                    error_message,
                    *format_and_count,
                )
            )
    return create_small_df(spark, results, _FORMAT_RESULT_SCHEMA)


def published_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three catalog tables, then read each by name and union their rows."""
    layers = _build_silver_and_gold_layers(
        spark, data_dir, create_scratch_catalog_layers(spark)
    )
    table_dfs = [
        read_published(spark, str(table)).withColumn("table_name", lit(name))
        for name, table in layers.by_name().items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    ).select(
        *[
            "table_name",
            *SILVER_SCHEMA,
            "average_total_amount",
            "average_passenger_count",
        ],
        *["trip_count", "negative_amount_count", "null_passenger_count"],
    )


def _publish_monthly_view(spark: SparkSession, data_dir: str) -> None:
    create_scratch_catalog_layers(spark).monthly_gold.replace(
        gold_monthly_amount(spark, data_dir)
    )
    dashboard.MONTHLY_VIEW.create(spark)


def _publish_hourly_view(spark: SparkSession, data_dir: str) -> None:
    create_scratch_catalog_layers(spark).hourly_gold.replace(
        gold_may_hourly_passengers(spark, data_dir)
    )
    dashboard.HOURLY_VIEW.create(spark)


def view_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly Gold, create its presentation view and query it."""
    _publish_monthly_view(spark, data_dir)
    return dashboard.MONTHLY_VIEW.read(spark)


def view_may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly Gold, create its presentation view and query it."""
    _publish_hourly_view(spark, data_dir)
    return dashboard.HOURLY_VIEW.read(spark)


def dashboard_total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the Silver catalog table for the dashboard's total trip count."""
    _build_silver_layer(spark, data_dir, create_scratch_catalog_layers(spark))
    return dashboard.total_trips(spark)


def dashboard_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly view for the dashboard's trip count per month."""
    _publish_monthly_view(spark, data_dir)
    return dashboard.trips_by_month(spark)


def dashboard_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly view for the dashboard's average amount per month."""
    _publish_monthly_view(spark, data_dir)
    return dashboard.amount_by_month(spark)


def dashboard_passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the hourly view for the dashboard's average passenger count per hour of day in May."""
    _publish_hourly_view(spark, data_dir)
    return dashboard.passengers_by_hour(spark)


def silver_mapped_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the declared files of two fleets into one Silver table and summarize each file."""
    layers = create_scratch_layers(spark)
    refresh_silver(spark, tables.get_fleet_files(data_dir), layers.silver)
    return presentation.summarize_sources(layers.read_silver(spark))


def silver_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver rows from text files, logging any file without a month in its name."""
    return as_silver(load_resent_trips(spark, data_dir), RELOAD_AT)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and return the quarantined rows with their rejection reasons."""
    quarantine = create_scratch_dataset(spark, "quarantine")
    silver = create_scratch_layers(spark).silver
    refresh_silver(spark, get_monthly_files(data_dir), silver, quarantine=quarantine)
    return quarantine.read(spark, QUARANTINE_SCHEMA)


def silver_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver, overwrite or add partitions for the resent months, and read it back."""
    layers = _build_silver_layer(
        spark, data_dir, create_scratch_layers(spark, partitioned=True)
    )
    resent_df = load_resent_trips(spark, data_dir)
    corrections.reload_months(resent_df, layers.silver, ingested_at=RELOAD_AT)
    return layers.read_silver(spark)


def gold_month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly Gold, upsert the resent months, and return each month with its `change_kind`."""
    monthly_gold = create_scratch_layers(spark, partitioned=True).monthly_gold
    monthly_gold.replace(gold_monthly_amount(spark, data_dir))
    return corrections.upsert_monthly_gold(
        load_resent_trips(spark, data_dir), monthly_gold
    )


def resent_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that loading the resent files would add or remove."""
    resent_df = materialize(
        load_resent_trips(spark, data_dir).select(*TRIP_SCHEMA, MONTH)
    )
    return corrections.month_diff(load_trips(spark, data_dir), resent_df)


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver, append valid trips that arrived in another month's file, and return them."""
    layers = _build_silver_layer(spark, data_dir, create_scratch_layers(spark))
    return corrections.merge_late_trips(
        spark, get_monthly_files(data_dir), layers.silver
    )


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated Silver and report the impact of duplicates on each month."""
    files = get_monthly_files(data_dir)
    silver_df = load_silver(spark, files, ingested_at=FIRST_LOAD_AT)
    return copies.publish_distinct(
        silver_df, create_scratch_dataset(spark, "distinct_trips"), files
    )


def sampled_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deterministic 10% sample of Silver and estimate monthly average amounts from it."""
    trips = load_trips(spark, data_dir, ROW_POSITION).filter(is_finite(AMOUNT))
    sample = create_scratch_dataset(spark, "sampled_trips")
    return copies.publish_sample(trips, sample, ingested_at=FIRST_LOAD_AT)


def declared_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables declared in `payments.json`: revenue and tips by payment type, day and month."""
    gold_dfs = build_declared_tables(
        load_trips(
            spark,
            data_dir,
            *(name for name in LANDING_SCHEMA if name not in TRIP_SCHEMA),
        ),
        load_source_config(Path(__file__).with_name("payments.json")),
        make_folder_factory(create_scratch_folder(spark, "gold")),
    )
    table_names = "daily_payments", "monthly_payments"
    return union_all(
        gold_dfs[name].select(lit(name).alias("gold_table"), "*")
        for name in table_names
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of meter-feed trips and read it back."""
    history = create_scratch_dataset(spark, "trip_history")
    publish_history(
        parse_messages(tables.read_table(spark, data_dir, "trip_feed")), history
    )
    return history.read(spark, HISTORY_SCHEMA)


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four months of facts, then the fifth, and return them joined to their dimensions."""
    star = StarSchema.at(make_folder_factory(create_scratch_folder(spark, "star")))
    zones = tables.read_table(spark, data_dir, "taxi_zones")
    for period in (Period.of("2023-01", "2023-04"), Period.of("2023-05")):
        star.load(load_trips(spark, data_dir, *ROUTE_COLUMNS, period=period), zones)
    return star.read_trips(spark)
