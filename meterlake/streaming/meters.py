"""Streaming job that maintains all meter feed tables under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from meterlake import filesystem
from meterlake.operators.gold import monthly_amount
from meterlake.schema import MONTH, PICKUP
from meterlake.sinks.keyed import KeyedTable
from meterlake.sources.feed import parse_messages
from meterlake.streaming import lateness, messages, shifts
from meterlake.streaming.runs import StreamRun


@dataclass(frozen=True)
class FeedTables:
    """The meter feed's output tables, stored under `root`."""

    root: str
    ids_per_bucket: int = messages.IDS_PER_BUCKET

    @property
    def messages(self) -> messages.MessageTables:
        return messages.MessageTables(self._path("messages"), self._path("quarantine"))

    @property
    def current_trips(self) -> KeyedTable:
        return messages.current_trips_table(
            self._path("current_trips"), self.ids_per_bucket
        )

    @property
    def lateness(self) -> KeyedTable:
        return lateness.lateness_table(self._path("lateness"))

    @property
    def cab_slots(self) -> KeyedTable:
        return shifts.cab_slots_table(self._path("cab_slots"))

    def provisional_gold(self, spark: SparkSession) -> DataFrame:
        """Compute monthly Gold from current trips, for use until a month's landing file arrives."""
        trips = self.current_trips.read(spark)
        return monthly_amount(trips.withColumn(MONTH, trunc(PICKUP, "month")))

    def _path(self, name: str) -> str:
        return filesystem.join(self.root, name)


def start_feed_streams(
    feed: DataFrame, tables: FeedTables, run: StreamRun
) -> list[StreamingQuery]:
    """Start the queries that update `tables` from a stream with `sources.feed.FEED_SCHEMA`."""
    parsed = parse_messages(feed)
    return [
        run.part("current_trips").upsert(
            messages.trip_changes(parsed), tables.current_trips
        ),
        messages.route_messages(parsed, tables.messages, run.part("messages")),
        run.part("lateness").upsert(lateness.report_lateness(parsed), tables.lateness),
        run.part("cab_slots").upsert(shifts.cab_slots(parsed), tables.cab_slots),
    ]
