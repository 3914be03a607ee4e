"""Demand and revenue over time.

Trips are first aggregated to one row per month, day or hour. The windows and joins run over
those aggregates, whose size is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    first,
    last_day,
    month,
    rank,
    try_divide,
    weekday,
    year,
    zeroifnull,
)

from meterlake.functions.numbers import is_finite
from meterlake.functions.times import time_bucket_start, in_period
from meterlake.operators.gold import average_total_amount, trip_count
from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import AMOUNT, HOUR, MONTH, PASSENGERS, PICKUP
from meterlake.session import create_small_df


def month_over_month(trips: DataFrame) -> DataFrame:
    """Return monthly trip count and average amount, with changes from the prior calendar month."""
    month_window = Window.orderBy(year(MONTH) * 12 + month(MONTH))

    def pct_change(measure: str) -> Column:
        previous = first(measure).over(month_window.rangeBetween(-1, -1))
        return try_divide(100 * (col(measure) - previous), previous)

    return (
        trips.filter(is_finite(AMOUNT))
        .groupBy(MONTH)
        .agg(trip_count(), average_total_amount())
        .withColumns(
            {
                "trips_per_day": col("trip_count") / F.day(last_day(MONTH)),
                "trip_change_pct": pct_change("trip_count"),
                "amount_change_pct": pct_change("average_total_amount"),
                "cumulative_trips": F.sum("trip_count").over(month_window),
                "volume_rank": rank().over(Window.orderBy(desc("trip_count"))),
            }
        )
    )


def daily_series(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return trip count and revenue for every day of `period`, with seven-day moving averages."""
    date_spine = create_small_df(
        trips.sparkSession, zip(period.days), {"pickup_date": "date"}
    )
    daily_totals = (
        trips.filter(in_period(MONTH, period) & is_finite(AMOUNT))
        .groupBy(time_bucket_start(PICKUP, "1 day").alias("pickup_date"))
        .agg(trip_count(), F.sum(AMOUNT).alias("revenue"))
        .withColumn("pickup_date", col("pickup_date").cast("date"))
    )
    window_7d = Window.orderBy("pickup_date").rowsBetween(-6, 0)
    revenue_7d = F.sum("revenue").over(window_7d)
    trips_7d = F.sum("trip_count").over(window_7d)
    return (
        date_spine.join(daily_totals, "pickup_date", "left")
        .fillna(0)
        .select(
            "*",
            avg("trip_count").over(window_7d).alias("trips_per_day_7d"),
            try_divide(revenue_7d, trips_7d).alias("average_amount_7d"),
        )
    )


def weekly_profile(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return average demand and passengers for all 168 hours of the week; Monday is weekday 1."""
    days_per_weekday = Counter(day.isoweekday() for day in period.days)
    weekday_hour_spine = create_small_df(
        trips.sparkSession,
        [
            (day, hour, count)
            for day, count in days_per_weekday.items()
            for hour in range(24)
        ],
        {"pickup_weekday": "int", HOUR: "int", "days": "int"},
    )
    hourly_totals = (
        trips.filter(in_period(MONTH, period))
        .groupBy(time_bucket_start(PICKUP, "1 hour").alias("start"))
        .agg(
            trip_count(),
            F.count(PASSENGERS).alias("counted"),
            F.sum(PASSENGERS).alias("riders"),
        )
        .withColumns({"pickup_weekday": weekday("start") + 1, HOUR: F.hour("start")})
    )
    total_trips = zeroifnull(F.sum("trip_count"))
    return (
        hourly_totals.unionByName(weekday_hour_spine, allowMissingColumns=True)
        .groupBy("pickup_weekday", HOUR)
        .agg(
            total_trips.alias("trip_count"),
            (total_trips / F.sum("days")).alias("trips_per_day"),
            try_divide(F.sum("riders"), F.sum("counted")).alias(
                "average_passenger_count"
            ),
        )
    )
