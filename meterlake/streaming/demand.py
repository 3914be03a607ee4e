"""Trip counts and amounts per vendor over a one-hour window that slides every 15 minutes.

The stream aggregates 15-minute tumbling windows, and four consecutive ones are rolled up into each
hour. Each trip is thus aggregated once, whereas a sliding window in the stream would expand it
into four rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month, year

from meterlake.functions.times import time_bucket_start
from meterlake.operators.gold import negative_amount_count, trip_count
from meterlake.schema import AMOUNT, PICKUP, VENDOR, Schema
from meterlake.sinks.keyed import KeyedTable

QUARTER_HOUR_SCHEMA: Schema = {
    "quarter_start": "timestamp_ntz",
    VENDOR: "bigint",
    "trip_count": "bigint",
    "negative_amount_count": "bigint",
    "amount_sum": "double",
}


def get_quarter_hour_table(path: str) -> KeyedTable:
    """Return the target table for `aggregate_by_quarter_hour`, bucketed by month."""
    month_index = year("quarter_start") * 12 + month("quarter_start")
    return KeyedTable(path, QUARTER_HOUR_SCHEMA, ("quarter_start", VENDOR), month_index)


def aggregate_by_quarter_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and amounts by vendor and 15-minute pickup window."""
    return trips.groupBy(
        time_bucket_start(PICKUP, "15 minutes").alias("quarter_start"), VENDOR
    ).agg(trip_count(), negative_amount_count(), F.sum(AMOUNT).alias("amount_sum"))


def sliding_hours(quarter_hour_aggregates: DataFrame) -> DataFrame:
    """Roll up 15-minute aggregates into one row per vendor and non-empty sliding hour window."""
    window = F.window("quarter_start", "60 minutes", "15 minutes")
    return quarter_hour_aggregates.groupBy(
        window.start.alias("window_start"), window.end.alias("window_end"), VENDOR
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("negative_amount_count").alias("negative_amount_count"),
        (F.sum("amount_sum") / F.sum("trip_count")).alias("average_total_amount"),
    )
