"""Meter feed tables: deduplicated messages and the current state of each trip."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from meterlake.schema import TRIP_SCHEMA, Schema
from meterlake.sinks.folders import Folder
from meterlake.sinks.keyed import DELETED, KeyedTable
from meterlake.sources.feed import ENVELOPE_SCHEMA, is_valid_change
from meterlake.streaming.redeliveries import deduplicate_messages
from meterlake.streaming.runs import StreamRun

SILVER_MESSAGES_SCHEMA: Schema = {**ENVELOPE_SCHEMA, **TRIP_SCHEMA, "status": "string"}
QUARANTINED_MESSAGES_SCHEMA: Schema = {**SILVER_MESSAGES_SCHEMA, "payload": "string"}

IDS_PER_BUCKET = 4096

CURRENT_TRIPS_SCHEMA: Schema = {
    **{
        name: ENVELOPE_SCHEMA[name]
        for name in ("trip_id", "revision", "message_id", "cab_id")
    },
    **TRIP_SCHEMA,
}


@dataclass(frozen=True)
class MessageTables:
    """The Silver table for accepted messages and withdrawals, and the quarantine for the rest."""

    silver_path: str
    quarantine_path: str

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """Read accepted messages and withdrawals."""
        return Folder(self.silver_path).read(spark, SILVER_MESSAGES_SCHEMA)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Read malformed and rejected messages, including their raw payloads."""
        return Folder(self.quarantine_path).read(spark, QUARANTINED_MESSAGES_SCHEMA)


def route_messages(
    messages: DataFrame, tables: MessageTables, run: StreamRun
) -> StreamingQuery:
    """Deduplicate parsed messages and append each to the Silver or quarantine table.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """
    silver = Folder(tables.silver_path, ("batch_id",))
    quarantine = Folder(tables.quarantine_path, ("batch_id",))
    run.claim(messages.sparkSession, silver, quarantine)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id)).persist()
        try:
            silver.replace_partitions(
                batch_df.filter(is_valid_change()).drop("payload")
            )
            quarantine.replace_partitions(batch_df.filter(~is_valid_change()))
        finally:
            batch_df.unpersist()

    # Only quarantined messages need their payloads, so null out the rest to reduce shuffle size.
    pruned = messages.select(
        *SILVER_MESSAGES_SCHEMA,
        when(~is_valid_change(), col("payload")).alias("payload"),
    )
    return run.start(deduplicate_messages(pruned), route_batch)


def current_trips_table(path: str, ids_per_bucket: int = IDS_PER_BUCKET) -> KeyedTable:
    """Return the target table for `trip_changes`, bucketed by ranges of `ids_per_bucket` trip IDs.

    Trips reported at about the same time have nearby IDs, so a batch rewrites only a few buckets,
    and bucket size stays bounded as the table grows. Set `ids_per_bucket` to roughly the number
    of IDs per batch.
    """
    return KeyedTable(
        path, CURRENT_TRIPS_SCHEMA, ("trip_id",), col("trip_id"), ids_per_bucket
    )


def trip_changes(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each trip, by `revision` and then `message_id`.

    If that message is a withdrawal, it is marked as deleted. The tombstone stays in the state, so
    a late-arriving older report cannot restore the trip. Redeliveries do not affect the maximum.
    """
    fields = [name for name in CURRENT_TRIPS_SCHEMA if name != "trip_id"]
    change = struct(*fields, (col("status") == "withdrawal").alias(DELETED))
    latest = (
        messages.filter(is_valid_change())
        .groupBy("trip_id")
        .agg(F.max(change).alias("winner"))
    )
    return latest.select("trip_id", "winner.*")
