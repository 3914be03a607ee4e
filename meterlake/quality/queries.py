"""Built-in data quality queries for a data folder (see `meterlake.sources.tables`)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.gold import monthly_amount
from meterlake.plans.refresh import refresh_silver
from meterlake.quality import billing, files, gaps, profiles
from meterlake.quality.expectations import check_expectations, standard_expectations
from meterlake.quality.reconciliation import reconcile
from meterlake.schema import CHARGE_COLUMNS, SOURCE_FILE
from meterlake.sinks.catalog import list_schemas
from meterlake.sinks.scratch import create_scratch_catalog_layers, create_scratch_layers
from meterlake.sources import tables
from meterlake.sources.landing import read_landing
from meterlake.sources.tables import (
    load_trips,
    get_monthly_files,
    get_monthly_files_with_table_names,
)

log = logging.getLogger(__name__)


def landing_setup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer schemas, then find each landing folder's missing and unexpected files."""
    create_scratch_catalog_layers(spark)
    log.info("Schemas: %s", ", ".join(list_schemas(spark)))
    listing = tables.read_table(spark, data_dir, "landing_files")
    return files.audit_listing(
        listing, [file.name for file in get_monthly_files(data_dir)]
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source table has the required columns."""
    table_names = [file.name for file in get_monthly_files_with_table_names(data_dir)]
    sources = tables.read_tables(
        spark, data_dir, [*table_names, "green_trips", "resent_trips"]
    )
    return files.check_required_columns(spark, sources)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in column names and data types relative to the first month."""
    table_names = [file.name for file in get_monthly_files_with_table_names(data_dir)]
    return files.schema_drift(spark, tables.read_tables(spark, data_dir, table_names))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and ranges of the required columns per monthly file."""
    monthly_files = get_monthly_files_with_table_names(data_dir)
    profile = profiles.column_profile(
        read_landing(spark, monthly_files), [file.name for file in monthly_files]
    )
    return profile.withColumnRenamed(SOURCE_FILE, "table_name")


def landing_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly file against the standard data quality expectations."""
    return check_expectations(
        spark, get_monthly_files(data_dir), standard_expectations()
    )


def stray_pickups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's out-of-month rows by their actual pickup month."""
    return profiles.stray_pickups(read_landing(spark, get_monthly_files(data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver and monthly Gold, then reconcile their counts with the landing files."""
    layers = create_scratch_layers(spark)
    monthly_files = get_monthly_files(data_dir)
    refresh_silver(spark, monthly_files, layers.silver)
    layers.monthly_gold.replace(monthly_amount(layers.read_silver(spark)))
    return reconcile(spark, monthly_files, layers)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative amounts to the charges they reverse."""
    return billing.match_reversals(load_trips(spark, data_dir))


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips whose total differs from the sum of their charges, by month and vendor."""
    return billing.charge_mismatches(load_trips(spark, data_dir, *CHARGE_COLUMNS))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose total amount is an outlier for their month."""
    return billing.outlying_amounts(load_trips(spark, data_dir))


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of amounts."""
    return billing.distribution_drift(load_trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than four hours in which a vendor reported no trips."""
    return gaps.reporting_gaps(load_trips(spark, data_dir))
