"""Display formatting for published tables: bucket labels, rounded means and percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_substr

from meterlake.functions.times import hour_label, month_label
from meterlake.operators.gold import (
    average_passenger_count,
    average_total_amount,
    trip_count,
)
from meterlake.schema import (
    DROPOFF,
    HOUR,
    HOURLY_GOLD_NAME,
    MONTH,
    MONTHLY_GOLD_NAME,
    PICKUP,
    SOURCE_FILE,
)


def _format_gold(
    gold: DataFrame, bucket_col: str, label: Column, mean_col: str, flag: str
) -> DataFrame:
    display_cols = {
        bucket_col: label,
        mean_col: F.round(mean_col, 2),
        f"{flag}_pct": F.round(100.0 * col(f"{flag}_count") / col("trip_count"), 2),
    }
    return gold.withColumns(display_cols).orderBy(bucket_col)


def format_monthly_gold(monthly_gold: DataFrame) -> DataFrame:
    """Format and sort monthly Gold, adding the percentage of negative amounts."""
    return _format_gold(
        monthly_gold,
        MONTH,
        month_label(MONTH),
        "average_total_amount",
        "negative_amount",
    )


def format_hourly_gold(hourly_gold: DataFrame) -> DataFrame:
    """Format and sort hourly Gold, adding the percentage of missing passenger counts."""
    return _format_gold(
        hourly_gold, HOUR, hour_label(HOUR), "average_passenger_count", "null_passenger"
    )


def gold_buckets(monthly_gold: DataFrame, hourly_gold: DataFrame) -> DataFrame:
    """Union both Gold tables, with the count of negative or missing values as `flagged_count`."""
    monthly = monthly_gold.select(
        lit(MONTHLY_GOLD_NAME),
        month_label(MONTH),
        "average_total_amount",
        "trip_count",
        "negative_amount_count",
    )
    hourly = hourly_gold.select(
        lit(HOURLY_GOLD_NAME),
        hour_label(HOUR),
        "average_passenger_count",
        "trip_count",
        "null_passenger_count",
    )
    return monthly.union(hourly).toDF(
        "gold_table", "bucket", "average_value", "trip_count", "flagged_count"
    )


def trips_per_file(silver: DataFrame) -> DataFrame:
    """Return the trip count per source file, with the month parsed from the file name."""
    return (
        silver.groupBy(SOURCE_FILE)
        .agg(trip_count())
        .withColumn(MONTH, regexp_substr(SOURCE_FILE, lit(r"\d{4}-\d\d")))
        .orderBy(SOURCE_FILE)
    )


def summarize_sources(silver: DataFrame) -> DataFrame:
    """Return the trip count, means and time range for each source file."""
    return silver.groupBy(SOURCE_FILE).agg(
        trip_count(),
        average_total_amount(),
        average_passenger_count(),
        F.min(PICKUP).alias("first_pickup"),
        F.max(DROPOFF).alias("last_dropoff"),
    )
