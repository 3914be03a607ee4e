"""Monitor file arrivals to detect when a landing folder is complete and ready for a refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import Schema
from meterlake.sinks.folders import Folder
from meterlake.sources.landing import FILE_NAME_PATTERN
from meterlake.streaming.runs import StreamRun

READINESS_SCHEMA: Schema = {
    "folder": "string",
    "months_arrived": "int",
    "is_ready": "boolean",
    "ready_at": "timestamp_ntz",
    "first_missing_month": "string",
}


def _month_arrival_time(month: date) -> Column:
    is_expected = col("file_name") == month.strftime(FILE_NAME_PATTERN)
    return F.max(when(is_expected & (col("size_bytes") > 0), col("modified_at")))


def folder_readiness(arrivals: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each listed folder's monthly file count, readiness and first missing month.

    Only non-empty files with exactly the expected name count. The state per folder is one arrival
    time per month, regardless of the number or order of its entries.
    """
    months = {f"{month:%Y-%m}": month for month in period.months}
    arrival_times = array_compact(array(*months))
    is_ready = size(arrival_times) == len(months)
    first_missing = coalesce(*[when(isnull(label), label) for label in months])
    return (
        arrivals.groupBy("folder")
        .agg(
            *[
                _month_arrival_time(month).alias(label)
                for label, month in months.items()
            ]
        )
        .select(
            "folder",
            size(arrival_times).alias("months_arrived"),
            is_ready.alias("is_ready"),
            when(is_ready, array_max(arrival_times)).alias("ready_at"),
            first_missing.alias("first_missing_month"),
        )
    )


def log_readiness(readiness: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append the updated rows of each `folder_readiness` micro-batch to the log at `path`.

    A batch writes only its own partition, so its cost is independent of the total folder count.
    """
    log = Folder(path, ("batch_id",))
    run.claim(readiness.sparkSession, log)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.replace_partitions(batch_df.withColumn("batch_id", lit(batch_id)))

    return run.start(readiness, append_batch)


def read_readiness(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest entry for each folder from the log at `path`."""
    entries = Folder(path).read(spark, {**READINESS_SCHEMA, "batch_id": "bigint"})
    latest = max_by(struct(*READINESS_SCHEMA), "batch_id")
    return entries.groupBy("folder").agg(latest.alias("latest")).select("latest.*")
