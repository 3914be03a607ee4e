"""Incremental refresh that rewrites only the months whose landing files have changed.

A load log stores a fingerprint of each Silver source file and of the data published for its month,
so months modified by another job are also reloaded. The log is written last, so retrying an
interrupted run detects the same changed months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from meterlake import filesystem
from meterlake.operators.gold import hourly_passengers
from meterlake.operators.silver import valid_trips
from meterlake.periods import DEFAULT_HOURLY_MONTH, month_of
from meterlake.plans.corrections import (
    drop_months,
    get_distinct_months,
    replace_months,
    require_month_partitions,
)
from meterlake.plans.refresh import refresh_gold, refresh_silver
from meterlake.quality.expectations import Expectation, require_expectations
from meterlake.schema import HOUR, INGESTED_AT, MONTH, SOURCE_FILE, Schema
from meterlake.session import run_concurrently, create_small_df
from meterlake.sinks.datasets import Dataset
from meterlake.sinks.layers import Layers
from meterlake.sources.landing import (
    LandingFile,
    read_landing,
    require_files,
    union_all,
)

FINGERPRINTS_SCHEMA: Schema = {
    SOURCE_FILE: "string",
    MONTH: "date",
    "part_count": "bigint",
    "size_bytes": "bigint",
    "fingerprint": "bigint",
}
LOAD_LOG_SCHEMA: Schema = {
    **FINGERPRINTS_SCHEMA,
    "published_month": "bigint",
    "hourly_month": "date",
    "published_hours": "bigint",
}


def _fingerprint_file(spark: SparkSession, file: LandingFile) -> DataFrame:
    # Unless `content` is selected, the binaryFile source lists part files without opening them.
    parts_df = spark.read.load(
        filesystem.escape_glob(file.path), "binaryFile", recursiveFileLookup=True
    )
    read_config = repr(
        (file.file_format, sorted(file.columns.items()), sorted(file.options.items()))
    )
    return parts_df.select(
        lit(file.name),
        lit(file.month),
        count("*"),
        F.sum("length"),
        bit_xor(xxhash64("path", "length", "modificationTime", lit(read_config))),
    ).toDF(*FINGERPRINTS_SCHEMA)


def fingerprint_files(spark: SparkSession, files: Sequence[LandingFile]) -> DataFrame:
    """Return one row per file, hashing its read config and each part's path, size and mtime."""
    require_files(spark, files)
    return union_all(
        run_concurrently(
            spark, [partial(_fingerprint_file, spark, file) for file in files]
        )
    )


def _read_load_log(spark: SparkSession, load_log: Dataset, layers: Layers) -> list[Row]:
    """The entries of the log; none if it or one of the layers is not published."""
    if all(
        dataset.is_published(spark)
        for dataset in (load_log, *layers.by_name().values())
    ):
        return load_log.read(spark, LOAD_LOG_SCHEMA).collect()
    return []


def _fingerprint_published_months(
    spark: SparkSession, layers: Layers
) -> dict[date, int]:
    """Fingerprint each month's Silver row count, ingestion time range and Gold trip count."""
    silver_hash = xxhash64(count("*"), F.min(INGESTED_AT), F.max(INGESTED_AT))
    silver_df = layers.read_silver(spark).groupBy(MONTH).agg(silver_hash.alias("part"))
    gold_df = layers.read_monthly_gold(spark).select(MONTH, xxhash64("trip_count"))
    return dict(silver_df.union(gold_df).groupBy(MONTH).agg(bit_xor("part")).collect())


def _fingerprint_hourly_gold(spark: SparkSession, layers: Layers) -> int | None:
    row_hash = xxhash64(HOUR, "trip_count", "null_passenger_count")
    return layers.read_hourly_gold(spark).select(bit_xor(row_hash)).first()[0]


def _fingerprint_published_layers(spark: SparkSession, layers: Layers) -> list:
    """Return the per-month fingerprints and the hourly Gold fingerprint."""
    steps = _fingerprint_published_months, _fingerprint_hourly_gold
    return run_concurrently(spark, [partial(step, spark, layers) for step in steps])


def _find_changed_months(
    file_fingerprints: Sequence[Row],
    month_fingerprints: Mapping[date, int],
    log_entries: Sequence[Row],
) -> set[date]:
    """Return the months whose source files or published data differ from the load log."""

    def get_file_versions(entries: Sequence[Row]) -> set[tuple[date, str, int]]:
        return {
            (entry[MONTH], entry[SOURCE_FILE], entry["fingerprint"])
            for entry in entries
        }

    logged_fingerprints = {
        entry[MONTH]: entry["published_month"] for entry in log_entries
    }
    modified_months = {
        month
        for month in {*logged_fingerprints, *month_fingerprints}
        if logged_fingerprints.get(month) != month_fingerprints.get(month)
    }
    return modified_months | {
        month
        for month, _, _ in get_file_versions(file_fingerprints)
        ^ get_file_versions(log_entries)
    }


def _reload_from_files(
    spark: SparkSession,
    files: Sequence[LandingFile],
    layers: Layers,
    ingested_at: datetime | None,
    hourly_month: date,
) -> set[date]:
    """Overwrite the months that have valid trips in `files`, and return those months."""
    if not files:
        return set()
    trips = valid_trips(read_landing(spark, files))
    gold_df = replace_months(
        trips, layers, ingested_at=ingested_at, hourly_month=hourly_month
    )
    return set(get_distinct_months(gold_df.filter(col("change_kind") != "kept")))


def refresh_changed(
    spark: SparkSession,
    files: Sequence[LandingFile],
    layers: Layers,
    load_log: Dataset,
    *,
    ingested_at: datetime | None = None,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
    expectations: Sequence[Expectation] = (),
) -> DataFrame:
    """Update partitioned `layers` to match a full refresh, reloading only changed months.

    A month has changed if one of its files is new, differs from the log or is no longer declared,
    or if another job has replaced, added or removed its rows. If the log or any layer is missing,
    all months are reloaded. Returns monthly Gold with an added `reloaded` column.
    """
    require_month_partitions(layers.silver, layers.monthly_gold)
    hourly_month = month_of(hourly_month)
    file_fingerprints = fingerprint_files(spark, files).collect()
    log_entries = _read_load_log(spark, load_log, layers)
    month_fingerprints, hourly_fingerprint = (
        _fingerprint_published_layers(spark, layers) if log_entries else ({}, None)
    )
    changed_months = _find_changed_months(
        file_fingerprints, month_fingerprints, log_entries
    )
    files_to_load = [file for file in files if file.month in changed_months]
    if files_to_load:
        require_expectations(spark, files_to_load, expectations)

    if log_entries:
        empty_months = changed_months - _reload_from_files(
            spark, files_to_load, layers, ingested_at, hourly_month
        )
        drop_months(spark, layers, empty_months, hourly_month=hourly_month)
        is_hourly_current = (hourly_month, hourly_fingerprint) == (
            log_entries[0].hourly_month,
            log_entries[0].published_hours,
        )
        if not is_hourly_current and hourly_month not in changed_months:
            layers.hourly_gold.replace(
                hourly_passengers(layers.read_silver(spark), hourly_month)
            )
    else:
        # Truncate the log first so that a retry does not trust stale entries if this run fails.
        if load_log.is_published(spark):
            load_log.replace(create_small_df(spark, [], LOAD_LOG_SCHEMA))
        refresh_silver(spark, files, layers.silver, ingested_at=ingested_at)
        refresh_gold(spark, layers, hourly_month=hourly_month)

    month_fingerprints, hourly_fingerprint = _fingerprint_published_layers(
        spark, layers
    )
    new_entries = [
        (*entry, month_fingerprints.get(entry[MONTH]), hourly_month, hourly_fingerprint)
        for entry in file_fingerprints
    ]
    if set(new_entries) != set(log_entries):
        load_log.replace(create_small_df(spark, new_entries, LOAD_LOG_SCHEMA))
    return layers.read_monthly_gold(spark).withColumn(
        "reloaded", col(MONTH).isin(changed_months)
    )
