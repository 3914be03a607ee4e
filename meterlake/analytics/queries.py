"""Predefined reports on the valid trips in a data folder (see `meterlake.sources.tables`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import breakdowns, fleet_load, sketches, trends, zones
from meterlake.schema import PICKUP_ZONE, ROUTE_COLUMNS, SOURCE_FILE
from meterlake.sinks.scratch import create_scratch_dataset
from meterlake.sources.landing import read_landing
from meterlake.sources.tables import (
    load_trips,
    get_monthly_files_with_table_names,
    read_table,
)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in trip count and average amount."""
    return trends.month_over_month(load_trips(spark, data_dir))


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of trips and revenue with seven-day moving averages."""
    return trends.daily_series(load_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average demand and passenger count for each hour of the week."""
    return trends.weekly_profile(load_trips(spark, data_dir))


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Gold measures by month, hour and vendor, with every subtotal."""
    return breakdowns.measure_cube(load_trips(spark, data_dir))


def passenger_count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of party sizes by month and hour of day."""
    return breakdowns.party_size_shares(load_trips(spark, data_dir))


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles and tail percentiles of amount and duration for each month."""
    return breakdowns.amount_and_duration_percentiles(load_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a proxy for the required fleet size."""
    return fleet_load.daily_peaks(load_trips(spark, data_dir))


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet load and time-weighted average passenger count for each clock hour."""
    return fleet_load.hourly_occupancy(load_trips(spark, data_dir))


def zone_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly Gold measures by pickup zone, enriched with zone names."""
    trips = load_trips(spark, data_dir, PICKUP_ZONE)
    return zones.amount_by_zone(trips, read_table(spark, data_dir, "taxi_zones"))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 routes by trip count."""
    trips = load_trips(spark, data_dir, *ROUTE_COLUMNS)
    return zones.busiest_routes(trips, read_table(spark, data_dir, "taxi_zones"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones with PageRank over the pickup-to-dropoff graph."""
    return zones.rank_zones_by_flow(load_trips(spark, data_dir, *ROUTE_COLUMNS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts, per month and for the whole period."""
    return sketches.estimate_amount_quantiles(load_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each monthly file and estimate distinct trip counts from the sketches."""
    files = get_monthly_files_with_table_names(data_dir)
    summary_dataset = create_scratch_dataset(spark, "trip_summaries")
    summary_dataset.replace(sketches.trip_summaries(read_landing(spark, files)))
    summaries = summary_dataset.read(spark, sketches.TRIP_SUMMARY_SCHEMA)
    estimates = sketches.estimate_distinct_trips(
        summaries, [file.name for file in files]
    )
    return estimates.withColumnRenamed(SOURCE_FILE, "table_name")


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently billed amounts (heavy hitters)."""
    return sketches.find_frequent_amounts(load_trips(spark, data_dir))
