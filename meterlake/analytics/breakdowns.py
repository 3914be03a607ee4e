"""Breakdowns of the Gold measures: subtotals, party sizes and exact percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    grouping,
    lit,
    posexplode,
    try_divide,
    when,
)

from meterlake.functions.numbers import is_finite
from meterlake.functions.times import hour_label, month_label, seconds_between
from meterlake.operators.cumulative import exact_percentiles
from meterlake.operators.gold import (
    negative_amount_count,
    null_passenger_count,
    trip_count,
)
from meterlake.schema import AMOUNT, DROPOFF, HOUR, MONTH, PASSENGERS, PICKUP, VENDOR


def measure_cube(trips: DataFrame) -> DataFrame:
    """Aggregate all Gold measures by month, hour and vendor, with subtotals labelled `all`.

    The cube expands each input row into eight grouping sets, so trips are pre-aggregated at the
    finest grain first.
    """
    pre_aggregated = trips.groupBy(MONTH, HOUR, VENDOR).agg(
        trip_count(),
        negative_amount_count(),
        null_passenger_count(),
        F.sum(AMOUNT).alias("amounts"),
        F.sum(PASSENGERS).alias("passengers"),
    )

    def dimension_label(dimension: str, label: Column) -> Column:
        return when(grouping(dimension) == 1, "all").otherwise(label)

    total_trips = F.sum("trip_count")
    null_count = F.sum("null_passenger_count")
    average_passengers = try_divide(F.sum("passengers"), total_trips - null_count)
    return (
        pre_aggregated.cube(MONTH, HOUR, VENDOR)
        .agg(
            dimension_label(MONTH, month_label(MONTH)).alias("month_label"),
            dimension_label(HOUR, hour_label(HOUR)).alias("hour_label"),
            dimension_label(VENDOR, col(VENDOR).cast("string")).alias("vendor_label"),
            total_trips.alias("trip_count"),
            F.sum("negative_amount_count").alias("negative_amount_count"),
            null_count.alias("null_passenger_count"),
            (F.sum("amounts") / total_trips).alias("average_total_amount"),
            average_passengers.alias("average_passenger_count"),
        )
        .drop(MONTH, HOUR, VENDOR)
    )


def party_size_shares(trips: DataFrame) -> DataFrame:
    """Return each party size's share of trips by month and hour of day.

    Passenger counts that match no bucket, such as -1 or NaN, are counted in `share_other`.
    """
    passengers = col(PASSENGERS)
    buckets = {
        "missing": passengers.isNull(),
        "zero": passengers == 0,
        "one": passengers == 1,
        "two": passengers == 2,
        "more": (passengers > 2) & is_finite(passengers),
    }
    shares = [
        (col(n) / col("trip_count")).alias(f"share_{n}") for n in (*buckets, "other")
    ]
    return (
        trips.groupBy(MONTH, HOUR)
        .agg(
            trip_count(),
            *[count_if(cond).alias(name) for name, cond in buckets.items()],
        )
        .withColumn("other", col("trip_count") - sum(map(col, buckets)))
        .select(MONTH, HOUR, "trip_count", *shares)
    )


def amount_and_duration_percentiles(
    trips: DataFrame, levels: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return exact monthly percentiles of finite amounts and of trip durations."""
    measures = {
        AMOUNT: col(AMOUNT),
        "duration_seconds": seconds_between(PICKUP, DROPOFF),
    }
    unpivoted_measures = posexplode(array(*measures.values())).alias("measure", "value")
    values = trips.select(MONTH, unpivoted_measures).filter(is_finite("value"))
    return exact_percentiles(values, [MONTH, "measure"], "value", levels).select(
        MONTH,
        get(lit(list(measures)), "measure").alias("measure_name"),
        "value_count",
        *[f"p{level}" for level in levels],
    )
