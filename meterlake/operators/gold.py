"""The two Gold aggregates and their measures, for batch or streaming Silver trips.

Means include zeros and negative values, ignore nulls and propagate NaN. All measures are partially
aggregated within each scan task, so only a few rows per task are shuffled, regardless of the
number of trips in a month or hour.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnull

from meterlake.periods import DEFAULT_HOURLY_MONTH, month_of
from meterlake.schema import AMOUNT, HOUR, MONTH, PASSENGERS


def trip_count() -> Column:
    return count("*").alias("trip_count")


def negative_amount_count() -> Column:
    return count_if(col(AMOUNT) < 0).alias("negative_amount_count")


def null_passenger_count() -> Column:
    return count_if(isnull(PASSENGERS)).alias("null_passenger_count")


def average_total_amount() -> Column:
    return avg(AMOUNT).alias("average_total_amount")


def average_passenger_count() -> Column:
    return avg(PASSENGERS).alias("average_passenger_count")


def monthly_amount(trips: DataFrame) -> DataFrame:
    """Return the mean amount billed per trip for each month that has trips."""
    return trips.groupBy(MONTH).agg(
        average_total_amount(), trip_count(), negative_amount_count()
    )


def hourly_passengers(
    trips: DataFrame, month: date = DEFAULT_HOURLY_MONTH
) -> DataFrame:
    """Return the mean passenger count for each hour of day that has pickups in `month`."""
    return (
        trips.filter(col(MONTH) == month_of(month))
        .groupBy(HOUR)
        .agg(average_passenger_count(), trip_count(), null_passenger_count())
    )
