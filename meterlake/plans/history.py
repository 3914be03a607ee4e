"""SCD Type 2 history of meter-feed trips, for auditing and reproducing past results.

Messages can be heavily skewed toward one trip. They are therefore sorted only within each
(trip, arrival hour) bucket, and state across hours is computed from one aggregate row per bucket.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from meterlake.functions.times import epoch_hour
from meterlake.schema import TRIP_SCHEMA, Schema
from meterlake.sinks.datasets import Dataset
from meterlake.sources.feed import is_valid_change
from meterlake.workspace import interim_tables

HISTORY_SCHEMA: Schema = {
    "trip_id": "bigint",
    "version_number": "int",
    "message_id": "bigint",
    "revision": "int",
    **TRIP_SCHEMA,
    "is_withdrawn": "boolean",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

_TRIP_HOUR_KEYS = ["trip_id", "hour"]


def _window_specs() -> tuple:
    """Return windows over a bucket's messages by arrival, a trip's buckets, and its prior buckets."""
    bucket_window = Window.partitionBy("trip_id").orderBy("hour")
    arrival_window = Window.partitionBy(*_TRIP_HOUR_KEYS).orderBy(
        "valid_from", "message_id"
    )
    return (
        arrival_window,
        bucket_window,
        bucket_window.rowsBetween(Window.unboundedPreceding, -1),
    )


def _filter_superseding_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with the highest (revision, message_id) received so far for their trip."""
    arrival_window, _, prior_buckets_window = _window_specs()
    version_key = struct("revision", "message_id")
    prior_max_df = messages.groupBy(*_TRIP_HOUR_KEYS).agg(
        F.max(F.max(version_key)).over(prior_buckets_window).alias("best")
    )
    return (
        messages.join(prior_max_df, _TRIP_HOUR_KEYS)
        .withColumn("best", greatest("best", F.max(version_key).over(arrival_window)))
        .filter(version_key == col("best"))
        .drop("best")
    )


def _number_versions(versions: DataFrame) -> DataFrame:
    arrival_window, bucket_window, prior_buckets_window = _window_specs()
    bucket_stats_df = versions.groupBy(*_TRIP_HOUR_KEYS).agg(
        F.sum(count("*")).over(prior_buckets_window).alias("earlier_versions"),
        lead(F.min("valid_from")).over(bucket_window).alias("next_slot_from"),
    )
    version_number = zeroifnull("earlier_versions") + row_number().over(arrival_window)
    valid_to = coalesce(lead("valid_from").over(arrival_window), "next_slot_from")
    return (
        versions.join(bucket_stats_df, _TRIP_HOUR_KEYS)
        .withColumns(
            {"version_number": version_number.cast("int"), "valid_to": valid_to}
        )
        .select(*HISTORY_SCHEMA)
    )


def publish_history(messages: DataFrame, history: Dataset) -> None:
    """Overwrite `history` with one row per parsed message that became its trip's current version.

    A valid change becomes current if its revision, with ties broken by message ID, is higher than
    all those received before it. It is valid from its arrival until the next version (exclusive).
    """
    valid_changes = messages.filter(is_valid_change()).select(
        *["trip_id", "message_id", "revision", *TRIP_SCHEMA],
        (col("status") == "withdrawal").alias("is_withdrawn"),
        col("received_at").alias("valid_from"),
        epoch_hour("received_at").alias("hour"),
    )
    with interim_tables(messages.sparkSession) as materialize:
        history.replace(
            _number_versions(
                materialize(
                    _filter_superseding_messages(materialize(valid_changes.distinct()))
                )
            )
        )


def trips_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of non-withdrawn trips at the wall-clock time `as_of`."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    was_current = (col("valid_from") <= as_of_ts) & coalesce(
        as_of_ts < col("valid_to"), lit(True)
    )
    return history_df.filter(was_current & ~col("is_withdrawn")).drop("is_withdrawn")
