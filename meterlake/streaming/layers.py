"""Incrementally update Silver and Gold as landing files arrive.

The output uses the same layout as a partitioned refresh, so batch jobs can correct it. Each landing
file has its own schema and needs a separate stream, which runs only while there are new part files.
Gold reads Silver's files with a single stream, regardless of the number of months.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from meterlake import filesystem
from meterlake.errors import PublishError
from meterlake.functions.sql_text import string_literal
from meterlake.operators.gold import (
    negative_amount_count,
    null_passenger_count,
    trip_count,
)
from meterlake.operators.silver import as_silver, valid_trips
from meterlake.periods import DEFAULT_HOURLY_MONTH, month_of
from meterlake.plans.corrections import get_distinct_months, require_month_partitions
from meterlake.schema import AMOUNT, HOUR, MONTH, PASSENGERS, SILVER_SCHEMA, Schema
from meterlake.session import run_concurrently
from meterlake.sinks.folders import DATA_ENTRY_GLOB, Folder
from meterlake.sinks.layers import Layers
from meterlake.sources.landing import LandingFile
from meterlake.sources.streams import stream_landing, stream_parquet
from meterlake.streaming.runs import StreamRun, await_streams

# Hidden folder in Silver where batches are staged before being moved into a month partition.
_STAGING_DIR = "_arriving"

# Partial aggregates per Silver file, month and hour.
_FILE_AGGREGATES_SCHEMA: Schema = {
    "file": "string",
    MONTH: "date",
    HOUR: "int",
    "trip_count": "bigint",
    "negative_amount_count": "bigint",
    "null_passenger_count": "bigint",
    "amounts": "double",
    "passengers": "double",
    "batch_id": "bigint",
}


def _append_batch_idempotently(
    trips: DataFrame, batch_id: int, staging: Folder, month_path: str
) -> None:
    """Stage the whole batch, then move its files. A retry moves only the remaining files."""
    spark = trips.sparkSession
    partition = f"batch_id={batch_id}"
    if not (staging.is_published(spark) and staging.holds(spark, partition)):
        staging.overwrite(
            as_silver(trips).drop(MONTH).withColumn("batch_id", lit(batch_id))
        )
    filesystem.move_entries(
        spark, filesystem.join(staging.path, partition), DATA_ENTRY_GLOB, month_path
    )


def ingest_silver(
    spark: SparkSession, files: Sequence[LandingFile], silver: Folder, checkpoint: str
) -> list[LandingFile]:
    """Append the valid trips from all unprocessed part files of `files` to Silver.

    Returns the files that had new data. Missing files are skipped until a later call. An
    interrupted load resumes on the next call without losing or duplicating rows; duplicates in
    the source are preserved.
    """
    require_month_partitions(silver)
    run = StreamRun(checkpoint)
    # Landing data is append-only, so a file already loaded at its current size has no new parts.
    pending = []
    for file in files:
        size = filesystem.exists(spark, file.path) and filesystem.total_size(
            spark, file.path
        )
        marker_path = filesystem.join(checkpoint, file.name, f"loaded-{size}")
        if size and not filesystem.exists(spark, marker_path):
            pending.append((file, marker_path))
    streams = stream_landing(spark, [file for file, _ in pending]) if pending else []
    run.claim(spark, silver)
    if silver.holds(spark, DATA_ENTRY_GLOB) and not silver.holds(spark, _STAGING_DIR):
        raise PublishError(
            f"{silver} was refreshed as a whole; streaming on could double its rows"
        )

    def load_file(file: LandingFile, marker_path: str, df: DataFrame) -> LandingFile:
        staging = Folder(
            filesystem.join(silver.path, _STAGING_DIR, file.name), ("batch_id",)
        )
        month_path = filesystem.join(silver.path, f"{MONTH}={file.month}")
        append_batch = partial(
            _append_batch_idempotently, staging=staging, month_path=month_path
        )
        await_streams(
            run.part(file.name).start(valid_trips(df), append_batch, has_state=False)
        )
        filesystem.touch(spark, marker_path)
        return file

    return run_concurrently(
        spark, [partial(load_file, *args, df) for args, df in zip(pending, streams)]
    )


def _aggregate_by_file(trips: DataFrame) -> DataFrame:
    return trips.groupBy("file", MONTH, HOUR).agg(
        trip_count(),
        negative_amount_count(),
        null_passenger_count(),
        F.sum(AMOUNT).alias("amounts"),
        F.sum(PASSENGERS).alias("passengers"),
    )


def _upsert_gold(aggregates: DataFrame, layers: Layers, hourly_month: date) -> None:
    """Overwrite the Gold partitions for the months covered by the per-file `aggregates`."""
    total_trips = F.sum("trip_count")
    null_count = F.sum("null_passenger_count")
    monthly = aggregates.groupBy(MONTH).agg(
        (F.sum("amounts") / total_trips).alias("average_total_amount"),
        total_trips.alias("trip_count"),
        F.sum("negative_amount_count").alias("negative_amount_count"),
    )
    hourly = (
        aggregates.filter(col(MONTH) == hourly_month)
        .groupBy(HOUR)
        .agg(
            try_divide(F.sum("passengers"), total_trips - null_count).alias(
                "average_passenger_count"
            ),
            total_trips.alias("trip_count"),
            null_count.alias("null_passenger_count"),
        )
    )
    run_concurrently(
        aggregates.sparkSession,
        [
            lambda: layers.monthly_gold.replace_partitions(monthly),
            lambda: layers.hourly_gold.replace_partitions(hourly),
        ],
    )


def maintain_gold(
    spark: SparkSession,
    layers: Layers,
    checkpoint: str,
    *,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
) -> None:
    """Stream new Silver files and upsert the affected months into Gold.

    Each file is read once, and its partial aggregates are stored with the checkpoint. A month is
    recomputed from the aggregates of its current files, so it stays correct after a batch job
    replaces or adds files.
    """
    require_month_partitions(layers.silver, layers.monthly_gold)
    run = StreamRun(checkpoint)
    run.claim(spark, layers.monthly_gold, layers.hourly_gold)
    aggregates_table = Folder(filesystem.join(checkpoint, "file_sums"), ("batch_id",))
    file_name = col("_metadata.file_name").alias("file")

    def upsert_batch(trips: DataFrame, batch_id: int) -> None:
        aggregates_table.replace_partitions(
            _aggregate_by_file(trips).withColumn("batch_id", lit(batch_id))
        )
        aggregates = aggregates_table.read(spark, _FILE_AGGREGATES_SCHEMA)
        is_changed = col(MONTH).isin(
            get_distinct_months(aggregates.filter(col("batch_id") == batch_id))
        )
        # The binaryFile source lists files without opening them unless `content` is selected.
        listing = spark.read.load(
            filesystem.escape_glob(layers.silver.path), "binaryFile"
        )
        current_aggregates = aggregates.filter(is_changed).join(
            listing.filter(is_changed).select(file_name, MONTH),
            ["file", MONTH],
            "left_semi",
        )
        _upsert_gold(current_aggregates, layers, month_of(hourly_month))

    silver = stream_parquet(
        spark, layers.silver.path, SILVER_SCHEMA, ignoreMissingFiles="true"
    )
    new_trips = silver.select(file_name, MONTH, HOUR, AMOUNT, PASSENGERS)
    await_streams(run.start(new_trips, upsert_batch, has_state=False))


def run_landing_pipeline(
    spark: SparkSession,
    files: Sequence[LandingFile],
    layers: Layers,
    run: StreamRun,
    *,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
) -> Iterator[list[LandingFile]]:
    """Load new landing data into partitioned Silver and Gold folders and yield the loaded files.

    If `run` has an interval, keep polling at that interval, which also picks up new months.
    """
    poll_interval = (
        run.every
        and spark.sql(f"SELECT INTERVAL {string_literal(run.every)}").first()[0]
    )
    while True:
        loaded_files = ingest_silver(
            spark, files, layers.silver, run.part("silver").checkpoint
        )
        maintain_gold(
            spark, layers, run.part("gold").checkpoint, hourly_month=hourly_month
        )
        yield loaded_files
        if not run.every:
            return
        time.sleep(poll_interval.total_seconds())
