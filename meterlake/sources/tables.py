"""Read the data folder used by the predefined queries: one Parquet file or folder per table.

trips_YYYY_MM.parquet    the landing file yellow_tripdata_YYYY-MM.parquet
green_trips.parquet      a second fleet's file for May 2023
resent_trips.parquet     late-arriving files, as text
trip_feed.parquet        meter messages
landing_files.parquet    an inventory of multiple landing folders
taxi_zones.parquet       the zone name lookup table
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.operators.silver import valid_trips
from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import TRIP_SCHEMA
from meterlake.session import run_concurrently
from meterlake.sources.declarations import get_configured_files, load_source_config
from meterlake.sources.deliveries import read_deliveries
from meterlake.sources.landing import LandingFile, monthly_files, read_landing

MONTHLY_TABLE = "trips_%Y_%m"
MONTHLY_TABLE_FILE = f"{MONTHLY_TABLE}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of the table `name`."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name, reading the Parquet footers concurrently."""
    dfs = run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )
    return dict(zip(names, dfs))


def get_monthly_files(
    data_dir: str, period: Period = DEFAULT_PERIOD
) -> list[LandingFile]:
    """Return a `LandingFile` for each monthly table in `period`."""
    return monthly_files(data_dir, period, stored_as=MONTHLY_TABLE_FILE)


def get_monthly_files_with_table_names(data_dir: str) -> list[LandingFile]:
    """Return the monthly landing files, using each table name as the `source_file`."""
    files = get_monthly_files(data_dir)
    return [replace(file, name=file.month.strftime(MONTHLY_TABLE)) for file in files]


def get_fleet_files(data_dir: str) -> list[LandingFile]:
    """Return the landing files for both fleets, as configured in `fleets.json`."""
    return get_configured_files(
        load_source_config(Path(__file__).with_name("fleets.json")), data_dir
    )


def load_trips(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Load valid trips directly from the monthly tables, including any extra landing columns."""
    files = get_monthly_files(data_dir, period)
    return valid_trips(read_landing(spark, files, [*TRIP_SCHEMA, *extra_columns]))


def load_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips from the late-arriving files."""
    return valid_trips(read_deliveries(spark, table_path(data_dir, "resent_trips")))
