"""Predefined streaming queries over a data directory (see `meterlake.sources.tables`).

Each query streams the available input with a new checkpoint, then reads back its output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.operators.presentation import gold_buckets
from meterlake.operators.silver import valid_trips
from meterlake.schema import TRIP_SCHEMA
from meterlake.sinks.keyed import KeyedTable
from meterlake.sinks.scratch import create_scratch_dataset, create_scratch_layers
from meterlake.sources.feed import parse_messages
from meterlake.sources.landing import union_all
from meterlake.sources.listing import LISTING_SCHEMA
from meterlake.sources.streams import stream_feed, stream_landing, stream_parquet
from meterlake.sources.tables import get_monthly_files, table_path
from meterlake.streaming import arrivals, demand, lateness, messages, shifts
from meterlake.streaming.layers import run_landing_pipeline, ingest_silver
from meterlake.streaming.meters import FeedTables
from meterlake.streaming.runs import StreamRun, await_streams
from meterlake.workspace import create_scratch_folder

_INPUT_BYTES_PER_PARTITION = 32 << 20


def _create_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_folder(spark, "stream"))


def _create_run_sized_for_input(spark: SparkSession, *paths: str) -> StreamRun:
    """Create a run with state partitions sized for the data at `paths`, assuming it won't grow."""
    input_bytes = sum(filesystem.total_size(spark, path) for path in paths)
    partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_PARTITION
    )
    return replace(_create_run(spark), state_partitions=partitions)


def _create_feed_run(spark: SparkSession, data_dir: str) -> StreamRun:
    return _create_run_sized_for_input(spark, table_path(data_dir, "trip_feed"))


def _create_feed_tables(spark: SparkSession) -> FeedTables:
    return FeedTables(create_scratch_folder(spark, "feed"))


def _stream_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(stream_feed(spark, table_path(data_dir, "trip_feed")))


def _upsert_and_read(
    changes: DataFrame, table: KeyedTable, run: StreamRun
) -> DataFrame:
    await_streams(run.upsert(changes, table))
    return table.read(changes.sparkSession)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first quarter into Silver, then resume from the checkpoint with all months."""
    layers = create_scratch_layers(spark, partitioned=True)
    files = get_monthly_files(data_dir)
    checkpoint = _create_run(spark).checkpoint
    for available_files in (files[:3], files):
        ingest_silver(spark, available_files, layers.silver, checkpoint)
    return layers.read_silver(spark)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the monthly files through Silver into both Gold tables and return the Gold rows."""
    layers = create_scratch_layers(spark, partitioned=True)
    next(
        run_landing_pipeline(
            spark, get_monthly_files(data_dir), layers, _create_run(spark)
        )
    )
    return gold_buckets(layers.read_monthly_gold(spark), layers.read_hourly_gold(spark))


def stream_landing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream file arrivals and report which landing folders have all their monthly files."""
    source = table_path(data_dir, "landing_files")
    readiness = arrivals.folder_readiness(stream_parquet(spark, source, LISTING_SCHEMA))
    path = create_scratch_dataset(spark, "readiness").path
    await_streams(
        arrivals.log_readiness(
            readiness, path, _create_run_sized_for_input(spark, source)
        )
    )
    return arrivals.read_readiness(spark, path)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and amounts per vendor over a one-hour window sliding every 15 minutes."""
    files = get_monthly_files(data_dir)
    trips = valid_trips(union_all(stream_landing(spark, files)))
    table = demand.get_quarter_hour_table(
        create_scratch_dataset(spark, "quarters").path
    )
    run = _create_run_sized_for_input(spark, *(file.path for file in files))
    return demand.sliding_hours(
        _upsert_and_read(demand.aggregate_by_quarter_hour(trips), table, run)
    )


def stream_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route meter messages to Silver or quarantine and return both sets with their status."""
    tables = _create_feed_tables(spark).messages
    run = _create_feed_run(spark, data_dir)
    await_streams(
        messages.route_messages(_stream_parsed_messages(spark, data_dir), tables, run)
    )
    routed = tables.read_silver(spark).union(
        tables.read_quarantine(spark).drop("payload")
    )
    return routed.select("message_id", "trip_id", *TRIP_SCHEMA, "status")


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current trips after applying the feed's reports, corrections and withdrawals."""
    changes = messages.trip_changes(_stream_parsed_messages(spark, data_dir))
    return _upsert_and_read(
        changes,
        _create_feed_tables(spark).current_trips,
        _create_feed_run(spark, data_dir),
    )


def stream_provisional_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Gold from the feed's current trips, weeks before the monthly file arrives."""
    tables = _create_feed_tables(spark)
    changes = messages.trip_changes(_stream_parsed_messages(spark, data_dir))
    await_streams(
        _create_feed_run(spark, data_dir).upsert(changes, tables.current_trips)
    )
    return tables.provisional_gold(spark)


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly lateness metrics for trip reports."""
    hourly_lateness = lateness.report_lateness(_stream_parsed_messages(spark, data_dir))
    return _upsert_and_read(
        hourly_lateness,
        _create_feed_tables(spark).lateness,
        _create_feed_run(spark, data_dir),
    )


def stream_cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's streamed trip reports into shifts."""
    slots = shifts.cab_slots(_stream_parsed_messages(spark, data_dir))
    run = _create_feed_run(spark, data_dir)
    return shifts.shifts_of(
        _upsert_and_read(slots, _create_feed_tables(spark).cab_slots, run)
    )
