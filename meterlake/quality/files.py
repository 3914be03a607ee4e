"""Metadata-only checks on source files: file names, column names and data types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, explode, lit, when

from meterlake.errors import MissingColumnsError
from meterlake.schema import REQUIRED_COLUMNS, Schema, find_missing_columns
from meterlake.session import create_small_df
from meterlake.sources.listing import list_folder

COLUMN_CHECK_SCHEMA: Schema = {
    "table_name": "string",
    "accepted": "boolean",
    "error_message": "string",
    "extra_column_count": "int",
}

DRIFT_REPORT_SCHEMA: Schema = {
    "table_name": "string",
    "column_name": "string",
    "column_position": "int",
    "data_type": "string",
    "type_changed": "boolean",
    "spelling_changed": "boolean",
}


def audit_listing(
    listing: DataFrame, expected_names: Sequence[str], folders: DataFrame | None = None
) -> DataFrame:
    """Report which Parquet files are present, missing or unexpected in each folder.

    Names must match exactly. `folders` defaults to all folders that appear in `listing`.
    Grouping by both folder and file name avoids skew when one folder has many files.
    """
    expected_files = (
        (listing if folders is None else folders)
        .select("folder")
        .distinct()
        .select("folder", explode(lit(list(expected_names))).alias("file_name"))
        .withColumn("is_found", lit(False))
    )
    found_files = listing.filter(col("file_name").endswith(".parquet")).select(
        "folder", "file_name", "size_bytes", lit(True).alias("is_found")
    )
    status = (
        when(bool_and("is_found"), "unexpected")
        .when(bool_or("is_found"), "present")
        .otherwise("missing")
    )
    return (
        found_files.unionByName(expected_files, allowMissingColumns=True)
        .groupBy("folder", "file_name")
        .agg(status.alias("status"), F.max("size_bytes").alias("size_bytes"))
        .orderBy("folder", "file_name")
    )


def audit_folder(
    spark: SparkSession, folder: str, expected_names: Sequence[str]
) -> DataFrame:
    """List and audit a landing folder. If it is empty, all expected files are reported missing."""
    folder_df = create_small_df(spark, [(folder,)], {"folder": "string"})
    return audit_listing(list_folder(spark, folder), expected_names, folder_df)


def check_required_columns(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each source for the required columns and report any error a load would raise."""
    rows = []
    for name, source in sources.items():
        missing_columns = find_missing_columns(source.columns)
        message = str(MissingColumnsError(missing_columns)) if missing_columns else None
        extra_column_count = sum(
            column not in REQUIRED_COLUMNS for column in source.columns
        )
        rows.append((name, not missing_columns, message, extra_column_count))
    return create_small_df(spark, rows, COLUMN_CHECK_SCHEMA)


def schema_drift(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each source's schema with the first, matching column names case-insensitively.

    `type_changed` and `spelling_changed` are null for columns missing from the first source.
    """
    baseline = dict(next(iter(sources.values())).dtypes)
    baseline_names = {column.lower(): column for column in baseline}
    rows = []
    for name, source in sources.items():
        for position, (column, data_type) in enumerate(source.dtypes, start=1):
            match = column if column in baseline else baseline_names.get(column.lower())
            changes = (
                (data_type != baseline[match], column != match)
                if match
                else (None, None)
            )
            rows.append((name, column, position, data_type, *changes))
    return create_small_df(spark, rows, DRIFT_REPORT_SCHEMA)
