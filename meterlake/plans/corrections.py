"""Jobs that correct published layers without a full refresh.

Each job is idempotent and modifies only the affected months.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, lit, struct, trunc, when

from meterlake.errors import PublishError
from meterlake.operators.gold import hourly_passengers, monthly_amount
from meterlake.operators.joins import possible_matches
from meterlake.operators.silver import as_silver, in_file_month, is_valid_trip
from meterlake.periods import DEFAULT_HOURLY_MONTH, month_of
from meterlake.schema import (
    DROPOFF,
    FILE_MONTH,
    HOUR,
    HOURLY_GOLD_SCHEMA,
    MONTH,
    MONTHLY_GOLD_SCHEMA,
    PICKUP,
    SILVER_SCHEMA,
    SOURCE_FILE,
    TRIP_SCHEMA,
    VENDOR,
)
from meterlake.session import run_concurrently, create_small_df
from meterlake.sinks.datasets import Dataset
from meterlake.sinks.layers import Layers
from meterlake.sinks.writing import require_published
from meterlake.sources.landing import LandingFile, read_landing
from meterlake.workspace import checkpoint_eagerly


def get_distinct_months(rows: DataFrame) -> list[date]:
    """Return the distinct values of `pickup_month`."""
    return [row[MONTH] for row in rows.select(MONTH).distinct().collect()]


def require_month_partitions(*datasets: Dataset) -> None:
    """Raise `PublishError` unless every dataset is partitioned by month only."""
    for dataset in datasets:
        if dataset.partition_by != (MONTH,):
            raise PublishError(
                f"To replace months, {dataset} must be partitioned by {MONTH} alone"
            )


def month_diff(current_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return the trips whose row count differs between `current_df` and `resent_df`.

    Only months present in both inputs are compared. A corrected trip produces two rows: its old
    values with `new_count` 0, and its new values with `old_count` 0.
    """
    shared_months = get_distinct_months(
        current_df.filter(col(MONTH).isin(get_distinct_months(resent_df)))
    )

    def filter_and_tag(trips: DataFrame, is_resent: bool) -> DataFrame:
        filtered_df = trips.filter(col(MONTH).isin(shared_months))
        return filtered_df.select(*TRIP_SCHEMA, lit(is_resent).alias("is_resent"))

    # Unlike a join, groupBy pre-aggregates before the shuffle and treats nulls and NaN as equal.
    return (
        filter_and_tag(current_df, False)
        .union(filter_and_tag(resent_df, True))
        .groupBy(*TRIP_SCHEMA)
        .agg(
            count_if(~col("is_resent")).alias("old_count"),
            count_if("is_resent").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )


def reload_months(
    trips: DataFrame, silver: Dataset, *, ingested_at: datetime | None = None
) -> None:
    """Overwrite or create the Silver partitions for the months in `trips`.

    Files in all other partitions are left unchanged.
    """
    require_month_partitions(silver)
    silver.replace_partitions(as_silver(trips, ingested_at))


def upsert_monthly_gold(trips: DataFrame, monthly_gold: Dataset) -> DataFrame:
    """Recompute monthly Gold for the months in `trips`, using only those trips.

    Returns the resulting Gold table, with a `change_kind` of inserted, updated or kept per month.
    """
    require_month_partitions(monthly_gold)
    spark = trips.sparkSession
    existing_months, aggregates = run_concurrently(
        spark,
        [
            lambda: get_distinct_months(monthly_gold.read(spark, MONTHLY_GOLD_SCHEMA)),
            monthly_amount(trips).collect,
        ],
    )
    monthly_gold.replace_partitions(
        create_small_df(spark, aggregates, MONTHLY_GOLD_SCHEMA)
    )

    change_kind = (
        when(~col(MONTH).isin([row[MONTH] for row in aggregates]), "kept")
        .when(col(MONTH).isin(existing_months), "updated")
        .otherwise("inserted")
    )
    return monthly_gold.read(spark, MONTHLY_GOLD_SCHEMA).withColumn(
        "change_kind", change_kind
    )


def replace_months(
    trips: DataFrame,
    layers: Layers,
    *,
    ingested_at: datetime | None = None,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
) -> DataFrame:
    """Replace the months of `trips` in Silver and Gold; return monthly Gold with `change_kind`."""
    require_month_partitions(layers.silver, layers.monthly_gold)
    require_published(trips.sparkSession, *layers.by_name().values())
    reload_months(trips, layers.silver, ingested_at=ingested_at)
    gold = upsert_monthly_gold(trips, layers.monthly_gold)
    if month_of(hourly_month) in get_distinct_months(
        gold.filter(col("change_kind") != "kept")
    ):
        silver = layers.read_silver(trips.sparkSession)
        layers.hourly_gold.replace(hourly_passengers(silver, hourly_month))
    return gold


def drop_months(
    spark: SparkSession,
    layers: Layers,
    months: Collection[date],
    *,
    hourly_month: date = DEFAULT_HOURLY_MONTH,
) -> None:
    """Delete the Silver trips and Gold aggregates for `months`."""
    require_month_partitions(layers.silver, layers.monthly_gold)
    for month in months:
        layers.silver.clear_partition(spark, SILVER_SCHEMA, month)
        layers.monthly_gold.clear_partition(spark, MONTHLY_GOLD_SCHEMA, month)
    if month_of(hourly_month) in months:
        layers.hourly_gold.replace(create_small_df(spark, [], HOURLY_GOLD_SCHEMA))


def find_late_trips(
    landing: DataFrame, silver: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return valid trips for `months` that arrived in another month's file and are not in Silver.

    Trips are deduplicated, and each is attributed to the earliest monthly file that contains it.
    """
    pickup_month = trunc(PICKUP, "month")
    candidates_df = checkpoint_eagerly(
        landing.filter(
            ~in_file_month() & is_valid_trip() & pickup_month.isin(list(months))
        )
        .groupBy(*TRIP_SCHEMA)
        .agg(F.min(struct(FILE_MONTH, SOURCE_FILE))[SOURCE_FILE].alias(SOURCE_FILE))
    )
    # Deduplicate first so that a heavily duplicated trip does not skew the join.
    existing_df = (
        possible_matches(silver, candidates_df, [VENDOR, PICKUP, DROPOFF])
        .select(*TRIP_SCHEMA)
        .distinct()
    )
    join_conditions = [
        col(f"late.{name}").eqNullSafe(col(f"held.{name}")) for name in TRIP_SCHEMA
    ]
    return (
        candidates_df.alias("late")
        .join(existing_df.alias("held"), join_conditions, "left_anti")
        .select(
            *TRIP_SCHEMA,
            pickup_month.alias(MONTH),
            hour(PICKUP).alias(HOUR),
            SOURCE_FILE,
        )
    )


def merge_late_trips(
    spark: SparkSession,
    files: Sequence[LandingFile],
    silver: Dataset,
    *,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append missing late trips for the months covered by `files` to Silver and return them."""
    landing = read_landing(spark, files)
    months = sorted({file.month for file in files})
    # Materialize before appending: re-evaluating the plan afterwards would return no rows.
    late_trips_df = checkpoint_eagerly(
        find_late_trips(landing, silver.read(spark, SILVER_SCHEMA), months)
    )
    silver.append(as_silver(late_trips_df, ingested_at))
    return late_trips_df
