"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake import filesystem
from meterlake.errors import PublishError
from meterlake.session import session_defaults
from meterlake.sinks.folders import DATA_ENTRY_GLOB, Folder
from meterlake.sinks.keyed import KeyedTable
from meterlake.workspace import runs_in_one_process

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State grows with the data, so store it on disk in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_settings(spark: SparkSession, partitions: int | None) -> dict[str, str]:
    """Return state store settings. The partition count is permanent, so clusters must set it."""
    if partitions:
        return {_SHUFFLE_PARTITIONS_KEY: str(partitions), **_ROCKSDB_STATE_SETTINGS}
    if runs_in_one_process(spark):
        return {
            _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
            **_ROCKSDB_STATE_SETTINGS,
        }
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        raise PublishError(
            f"Set {_SHUFFLE_PARTITIONS_KEY}: a stream's state keeps that number for good"
        )
    return _ROCKSDB_STATE_SETTINGS


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state store configuration for a streaming job.

    Without a trigger interval such as `every="1 minute"`, the job processes the available input
    and stops. `state_partitions` applies unless the session sets `spark.sql.shuffle.partitions`.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def part(self, name: str) -> StreamRun:
        """Return a run with its own checkpoint subdirectory for one of the job's streams."""
        return replace(self, checkpoint=filesystem.join(self.checkpoint, name))

    def claim(self, spark: SparkSession, *tables: Folder) -> None:
        """Create this run's output `tables` if they don't exist and validate their layout.

        Reject a new checkpoint on a non-empty table: it would duplicate rows or restore stale ones.
        """
        is_new_checkpoint = not filesystem.holds(spark, self.checkpoint, "*")
        for table in tables:
            if is_new_checkpoint and table.holds(spark, DATA_ENTRY_GLOB):
                raise PublishError(
                    f"{table} holds rows that {self.checkpoint} does not know of"
                )
            table.create_if_absent(spark)
            table.require_layout(spark)

    def start(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        *,
        has_state: bool = True,
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch and its ID to `write_batch`."""
        spark = rows.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        settings = (
            _get_state_settings(spark, self.state_partitions) if has_state else {}
        )
        with session_defaults(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def upsert(self, changes: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Merge the changed rows of a streaming aggregate into `table`."""
        spark = changes.sparkSession
        staging_path = filesystem.join(self.checkpoint, "unchanged_rows")
        self.claim(spark, table.folder)
        table.create_if_absent(spark)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(spark, batch_df, batch_id, staging_path)

        return self.start(changes, merge_batch)


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for all `streams` to terminate. If one fails, stop the others and raise its error."""
    running = list(streams)
    try:
        while running:
            running = [
                stream for stream in running if not stream.awaitTermination(timeout=1)
            ]
    finally:
        for stream in running:
            stream.stop()
