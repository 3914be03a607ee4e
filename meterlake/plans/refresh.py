"""Full refresh: load landing files into Silver, then aggregate published Silver into Gold.

Every step overwrites its destination and depends only on its input, so the refresh is idempotent
and an interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from meterlake.operators.gold import hourly_passengers, monthly_amount
from meterlake.operators.silver import as_silver, rejected_rows, valid_trips
from meterlake.periods import DEFAULT_HOURLY_MONTH, DEFAULT_PERIOD, Period
from meterlake.quality.expectations import Expectation, require_expectations
from meterlake.schema import HOURLY_GOLD_NAME, MONTHLY_GOLD_NAME, SILVER_NAME, Schema
from meterlake.session import run_concurrently, create_small_df
from meterlake.sinks.datasets import Dataset
from meterlake.sinks.layers import Layers
from meterlake.sinks.writing import require_formats
from meterlake.sources.landing import (
    FILE_NAME_PATTERN,
    LandingFile,
    monthly_files,
    normalize,
    read_landing,
    union_all,
)

log = logging.getLogger(__name__)

REFRESH_REPORT_SCHEMA: Schema = {
    "table_name": "string",
    "row_count": "bigint",
    "trips_covered": "bigint",
}


def load_silver(
    spark: SparkSession,
    files: Sequence[LandingFile],
    *,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Build the Silver DataFrame from `files` without writing it."""
    return as_silver(valid_trips(read_landing(spark, files)), ingested_at)


def to_silver(
    raw_df: DataFrame,
    *,
    month: date,
    source_file: str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Transform one month of raw trips from any source into Silver rows."""
    file = LandingFile(source_file, path="", month=month)
    return as_silver(valid_trips(normalize(raw_df, file)), ingested_at)


def refresh_silver(
    spark: SparkSession,
    files: Sequence[LandingFile],
    silver: Dataset,
    *,
    ingested_at: datetime | None = None,
    quarantine: Dataset | None = None,
    expectations: Sequence[Expectation] = (),
) -> None:
    """Overwrite Silver with the valid trips in `files`, and `quarantine` with the rejected rows.

    Raises `LandingError` before any write if a file or a required column is missing, or if a file
    fails the `expectations`.
    """
    landing_df = read_landing(spark, files)
    require_expectations(spark, files, expectations)
    steps = [lambda: silver.replace(as_silver(valid_trips(landing_df), ingested_at))]
    if quarantine is not None:
        steps.append(lambda: quarantine.replace(rejected_rows(landing_df)))
    run_concurrently(spark, steps)


def refresh_gold(
    spark: SparkSession, layers: Layers, *, hourly_month: date = DEFAULT_HOURLY_MONTH
) -> None:
    """Overwrite both Gold tables with aggregates of published Silver."""
    silver_df = layers.read_silver(spark)
    run_concurrently(
        spark,
        [
            lambda: layers.monthly_gold.replace(monthly_amount(silver_df)),
            lambda: layers.hourly_gold.replace(
                hourly_passengers(silver_df, hourly_month)
            ),
        ],
    )


def count_published_rows(spark: SparkSession, layers: Layers) -> DataFrame:
    """Return the row count and number of trips covered for each published table."""

    def summarize_table(name: str, df: DataFrame, trip_count: Column) -> DataFrame:
        return df.select(lit(name), count("*"), zeroifnull(trip_count)).toDF(
            *REFRESH_REPORT_SCHEMA
        )

    return union_all(
        [
            summarize_table(SILVER_NAME, layers.read_silver(spark), count("*")),
            summarize_table(
                MONTHLY_GOLD_NAME, layers.read_monthly_gold(spark), F.sum("trip_count")
            ),
            summarize_table(
                HOURLY_GOLD_NAME, layers.read_hourly_gold(spark), F.sum("trip_count")
            ),
        ]
    )


def full_refresh(
    spark: SparkSession,
    files: Sequence[LandingFile],
    layers: Layers,
    *,
    ingested_at: datetime | None = None,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
    quarantine: Dataset | None = None,
    expectations: Sequence[Expectation] = (),
) -> DataFrame:
    """Refresh Silver and then Gold; log and return the published row counts.

    Fails before writing any table if a storage format is unavailable in the runtime.
    """
    require_formats(spark, *layers.by_name().values())
    refresh_silver(
        spark,
        files,
        layers.silver,
        ingested_at=ingested_at,
        quarantine=quarantine,
        expectations=expectations,
    )
    refresh_gold(spark, layers, hourly_month=hourly_month)

    report = count_published_rows(spark, layers).collect()
    for name, row_count, _ in report:
        log.info("%s now has %d rows at %s", name, row_count, layers.by_name()[name])
    return create_small_df(spark, report, REFRESH_REPORT_SCHEMA)


def refresh_folders(
    spark: SparkSession,
    landing_path: str,
    silver_path: str,
    monthly_gold_path: str,
    hourly_gold_path: str,
    *,
    period: Period = DEFAULT_PERIOD,
    stored_as: str = FILE_NAME_PATTERN,
    table_format: str = "parquet",
) -> DataFrame:
    """Run `full_refresh` for the common case of one landing folder and three output folders."""
    files = monthly_files(landing_path, period, stored_as)
    paths = silver_path, monthly_gold_path, hourly_gold_path
    return full_refresh(
        spark, files, Layers.at_paths(*paths, table_format=table_format)
    )
