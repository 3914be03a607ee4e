"""Predefined queries on the raw monthly tables in a data folder (see `meterlake.sources.tables`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import FILE_MONTH, LANDING_SCHEMA
from meterlake.sources.landing import preview, read_landing
from meterlake.sources.tables import get_monthly_files


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 raw rows from the latest monthly file."""
    return preview(spark, get_monthly_files(data_dir)[-1])


def landing_union_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all monthly files using the full landing schema, adding `source_file` to each row."""
    return read_landing(spark, get_monthly_files(data_dir), LANDING_SCHEMA).drop(
        FILE_MONTH
    )
