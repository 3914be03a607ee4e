"""Parse text deliveries from a single table whose `source_file` column records each row's origin.

Each file's expected month is extracted from its name.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring

from meterlake import filesystem
from meterlake.functions.casts import (
    DECIMAL_PATTERN,
    CAST_PATTERNS,
    TIMESTAMP_SECONDS_PATTERN,
    convert_type,
)
from meterlake.operators.projection import with_column_once
from meterlake.schema import (
    AMOUNT,
    FILE_MONTH,
    PASSENGERS,
    SOURCE_FILE,
    TRIP_SCHEMA,
    require_columns,
)

log = logging.getLogger(__name__)

_FILE_NAME_PREFIX = "yellow_tripdata_"
_DATED_FILE_NAME_REGEX = (
    rf"\A{_FILE_NAME_PREFIX}(?!0000)\d\d\d\d-(?:0[1-9]|1[0-2])\.parquet\z"
)

# Delivered timestamps have second precision, and infinite values are not accepted.
_TYPE_PATTERNS = {
    **CAST_PATTERNS,
    "double": f"(?:{DECIMAL_PATTERN}|NaN)",
    "timestamp_ntz": TIMESTAMP_SECONDS_PATTERN,
}


def _has_valid_file_month() -> Column:
    return col(SOURCE_FILE).rlike(_DATED_FILE_NAME_REGEX)


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Cast rows to the landing types, skipping files with no valid month in their name.

    The returned rows are not yet validated.
    """
    require_columns(deliveries_df.columns)
    spark = deliveries_df.sparkSession
    source_types = dict(deliveries_df.dtypes)
    typed_columns = [
        convert_type(
            spark, col(name), source_types[name], sql_type, _TYPE_PATTERNS
        ).alias(name)
        for name, sql_type in TRIP_SCHEMA.items()
    ]
    month = substring(SOURCE_FILE, len(_FILE_NAME_PREFIX) + 1, len("yyyy-MM")).try_cast(
        "date"
    )
    typed_struct = struct(*typed_columns, month.alias(FILE_MONTH))
    dated_df = deliveries_df.filter(_has_valid_file_month())
    parsed_df = with_column_once(dated_df, "typed", typed_struct).select(
        "typed.*", SOURCE_FILE
    )
    # Values that overflow a double, such as 1e999, also count as unparseable and become null.
    return parsed_df.replace([math.inf, -math.inf], None, [PASSENGERS, AMOUNT])


def undated_files(deliveries_df: DataFrame) -> DataFrame:
    """Return the files skipped for having no valid month in their name, with their `row_count`."""
    row_counts_df = deliveries_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count")
    )
    # Check the name after aggregating, so the regex runs once per file rather than once per row.
    flagged_df = with_column_once(
        row_counts_df, "is_dated", _has_valid_file_month().eqNullSafe(True)
    )
    return flagged_df.filter(~col("is_dated")).drop("is_dated")


def warn_of_undated_files(deliveries_df: DataFrame, named: int = 100) -> None:
    """Log the files that `parse_deliveries` skips, so none is dropped silently.

    The first `named` files are logged individually. If there are more, the totals are also logged.
    """
    undated_df = undated_files(deliveries_df)
    first_files = undated_df.orderBy(SOURCE_FILE).take(named + 1)
    for name, row_count in first_files[:named]:
        log.warning(
            "%s names no real month; its %d rows are not loaded", name, row_count
        )
    if len(first_files) > named:
        summary = (
            "In all, %d files with %d rows name no real month; undated_files lists them"
        )
        log.warning(summary, *undated_df.select(count("*"), F.sum("row_count")).first())


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the Parquet table at `path`, logging files whose name has no valid month."""
    deliveries_df = spark.read.parquet(filesystem.escape_glob(path))
    parsed_df = parse_deliveries(deliveries_df)
    warn_of_undated_files(deliveries_df)
    return parsed_df
