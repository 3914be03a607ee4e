"""Sessionize each cab's trips into shifts, splitting on long gaps between pickups.

Spark's session windows require a watermark and drop late data, so the stream aggregates by cab and
fixed time slot instead. The slot length equals the maximum gap within a shift, so a slot never
contains two shifts, and shifts can be derived from a cab's ordered slots. A late report updates
one slot, which may merge two shifts. Keying by slot also limits skew from busy cabs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, lag

from meterlake.functions.times import ONE_HOUR, epoch_hour, seconds_between
from meterlake.operators.silver import has_valid_time_order
from meterlake.schema import DROPOFF, PICKUP, Schema
from meterlake.sinks.keyed import KeyedTable
from meterlake.streaming.redeliveries import deduplicate_messages

MAX_SHIFT_GAP_HOURS = 2

CAB_SLOTS_SCHEMA: Schema = {
    "cab_id": "bigint",
    "slot": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "last_dropoff": "timestamp_ntz",
    "report_count": "bigint",
    "occupied_seconds": "bigint",
}


def cab_slots_table(path: str) -> KeyedTable:
    """Return the keyed table for `cab_slots`, bucketed by week."""
    week = floor(col("slot") * MAX_SHIFT_GAP_HOURS / (7 * 24))
    return KeyedTable(path, CAB_SLOTS_SCHEMA, ("cab_id", "slot"), week)


def cab_slots(messages: DataFrame) -> DataFrame:
    """Aggregate deduplicated first-revision trip reports by cab and pickup time slot."""
    reports = messages.filter(
        (col("revision") == 1) & isnotnull("cab_id") & has_valid_time_order()
    )
    return (
        deduplicate_messages(reports.select("message_id", "cab_id", PICKUP, DROPOFF))
        .groupBy(
            "cab_id", floor(epoch_hour(PICKUP) / MAX_SHIFT_GAP_HOURS).alias("slot")
        )
        .agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.max(DROPOFF).alias("last_dropoff"),
            count("*").alias("report_count"),
            F.sum(seconds_between(PICKUP, DROPOFF).cast("bigint")).alias(
                "occupied_seconds"
            ),
        )
    )


def shifts_of(slots: DataFrame) -> DataFrame:
    """Merge slots into one row per cab and shift, including shifts still in progress."""
    cab_window = Window.partitionBy("cab_id").orderBy("slot")
    pickup_gap = col("first_pickup") - lag("last_pickup").over(cab_window)
    return (
        slots.withColumn("starts_shift", pickup_gap > MAX_SHIFT_GAP_HOURS * ONE_HOUR)
        .withColumn("shift", count_if("starts_shift").over(cab_window))
        .groupBy("cab_id", "shift")
        .agg(
            F.min("first_pickup").alias("shift_start"),
            F.max("last_dropoff").alias("shift_end"),
            F.sum("report_count").alias("report_count"),
            F.sum("occupied_seconds").alias("occupied_seconds"),
        )
        .drop("shift")
    )
