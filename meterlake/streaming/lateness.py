"""Measure how late trip reports arrive, to determine when hourly metrics are reliable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, month

from meterlake.functions.times import seconds_between, time_bucket_start
from meterlake.schema import DROPOFF, Schema
from meterlake.sinks.keyed import KeyedTable
from meterlake.streaming.redeliveries import deduplicate_messages

LATENESS_SCHEMA: Schema = {
    "hour_start": "timestamp_ntz",
    "message_count": "bigint",
    "late_count": "bigint",
    "early_count": "bigint",
    "max_delay_seconds": "double",
}


def lateness_table(path: str) -> KeyedTable:
    """Return the target table for `report_lateness`, bucketed by month of the year."""
    return KeyedTable(path, LATENESS_SCHEMA, ("hour_start",), month("hour_start"))


def report_lateness(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Aggregate the delay from dropoff to receipt of first-revision messages, by dropoff hour."""
    delays = messages.filter((col("revision") == 1) & isnotnull(DROPOFF)).select(
        "message_id",
        time_bucket_start(DROPOFF, "1 hour").alias("hour_start"),
        seconds_between(DROPOFF, "received_at").alias("delay"),
    )
    return (
        deduplicate_messages(delays)
        .groupBy("hour_start")
        .agg(
            count("*").alias("message_count"),
            count_if(col("delay") > late_after_seconds).alias("late_count"),
            count_if(col("delay") < 0).alias("early_count"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
