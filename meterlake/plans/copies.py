"""Datasets derived from Silver: a deduplicated copy and a sample for exploration."""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    get,
    lit,
    nullif,
    pmod,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from meterlake.functions.numbers import integer_divide
from meterlake.operators.gold import trip_count
from meterlake.operators.silver import as_silver
from meterlake.schema import (
    AMOUNT,
    HOUR,
    INGESTED_AT,
    MONTH,
    SILVER_SCHEMA,
    SOURCE_FILE,
    TRIP_SCHEMA,
    Schema,
)
from meterlake.session import create_small_df
from meterlake.sinks.datasets import Dataset
from meterlake.sources.landing import ROW_POSITION, LandingFile

DUPLICATE_IMPACT_SCHEMA: Schema = {
    MONTH: "date",
    **dict.fromkeys(
        ["trip_count", "distinct_count", "repeated_count", "most_copies"], "bigint"
    ),
    **dict.fromkeys(["average_before", "average_after"], "double"),
}


def distinct_trips(silver: DataFrame, source_files: Collection[str]) -> DataFrame:
    """Deduplicate trips, keeping the earliest load's lineage and counting occurrences in `copies`.

    `source_files` must include every source file present in `silver`.
    """
    file_names = lit(sorted(source_files)).cast("array<string>")
    num_files = max(len(source_files), 1)
    position = nullif(array_position(file_names, col(SOURCE_FILE)), lit(0))
    file_index = (
        coalesce(position, raise_error("Silver has rows of an unnamed file")) - 1
    )
    now_micros = time.time_ns() // 1000
    # Pack the timestamp and file index into one integer: a two-column min would sort all trips.
    return (
        silver.withColumn(
            "load", (unix_micros(INGESTED_AT) - now_micros) * num_files + file_index
        )
        .groupBy(*TRIP_SCHEMA, MONTH, HOUR)
        .agg(F.min("load").alias("load"), F.count("*").alias("copies"))
        .withColumn("file_number", pmod("load", lit(num_files)).cast("int"))
        .withColumn(SOURCE_FILE, get(file_names, "file_number"))
        .withColumn("age", integer_divide(col("file_number") - col("load"), num_files))
        .withColumn(INGESTED_AT, timestamp_micros(now_micros - col("age")))
        .select(*SILVER_SCHEMA, "copies")
    )


def _duplicate_impact(month: date) -> Column:
    """Build an aggregate over deduplicated trips that measures the duplicates in `month`."""
    copies = when((col("copies") > 1) & (col(MONTH) == month), col("copies"))
    return struct(
        F.count(copies),
        F.max(copies),
        F.sum(copies - 1),
        F.sum((copies - 1) * col(AMOUNT)),
    ).alias(str(month))


def publish_distinct(
    silver: DataFrame, target: Dataset, files: Sequence[LandingFile] = ()
) -> DataFrame:
    """Overwrite `target` with deduplicated Silver trips and return the monthly duplicate impact.

    Pass all of Silver's source `files` to avoid an extra scan to discover them.
    """
    spark = silver.sparkSession
    file_months = [(file.name, file.month) for file in files]
    file_months = file_months or silver.select(SOURCE_FILE, MONTH).distinct().collect()
    months = sorted({month for _, month in file_months})
    # Collect duplicate metrics during the write to avoid a second shuffle.
    observation = Observation()
    deduped_df = distinct_trips(silver, {name for name, _ in file_months})
    target.replace(
        deduped_df.observe(
            observation, F.count("*"), *map(_duplicate_impact, months)
        ).drop("copies")
    )

    totals = (
        target.read(spark, SILVER_SCHEMA)
        .groupBy(MONTH)
        .agg(F.count("*"), F.sum(AMOUNT))
        .collect()
    )
    impact_rows = []
    for month, count, amount in totals:
        duplicate_groups, max_copies, extra_count, extra_amount = (
            x or 0 for x in observation.get[str(month)]
        )
        means = (amount + extra_amount) / (count + extra_count), amount / count
        impact_rows.append(
            (
                month,
                count + extra_count,
                count,
                duplicate_groups,
                max(max_copies, 1),
                *means,
            )
        )
    return create_small_df(spark, impact_rows, DUPLICATE_IMPACT_SCHEMA)


def sample_trips(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each trip with probability `fraction`. `trips` must have a `row_position` column.

    Sampling hashes the seed and the row's position in its landing file. Duplicate trips are
    therefore sampled independently, and the result is deterministic across clusters and retries,
    which `DataFrame.sample` does not guarantee.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction lies between 0 and 1, not at {fraction}")
    num_buckets = 2**40
    hash_bucket = pmod(
        xxhash64(ROW_POSITION, lit(seed).cast("bigint")), lit(num_buckets)
    )
    return trips.filter(hash_bucket < int(fraction * num_buckets))


def publish_sample(
    trips: DataFrame,
    target: Dataset,
    *,
    fraction: float = 0.1,
    seed: int = 0,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Overwrite `target` with sampled Silver rows and return the estimated monthly mean amounts."""
    target.replace(as_silver(sample_trips(trips, fraction, seed), ingested_at))
    estimates = (
        target.read(trips.sparkSession, SILVER_SCHEMA)
        .groupBy(MONTH)
        .agg(F.count("*").alias("sample_count"), avg(AMOUNT).alias("estimated_average"))
    )
    totals = trips.groupBy(MONTH).agg(trip_count())
    return totals.join(estimates, MONTH, "left").fillna(0, ["sample_count"])
