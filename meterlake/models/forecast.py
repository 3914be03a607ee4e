"""Hourly demand forecasts per vendor, based on weekly seasonality and the recent demand level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    lit,
    median,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from meterlake.functions.times import (
    epoch_hour,
    hour_start,
    time_bucket_start,
    in_period,
)
from meterlake.periods import Period
from meterlake.schema import MONTH, PICKUP, VENDOR
from meterlake.workspace import checkpoint_eagerly

HOURS_PER_WEEK = 168
RECENT_DAYS = 28
# Added to both daily levels, so that noise in a low-volume vendor is not mistaken for growth.
SMOOTHING_TRIPS = 50


def _hourly_series(trips: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Return zero-filled hourly `actual_trips` over both periods for each vendor in `training`."""
    counts = checkpoint_eagerly(
        trips.filter(in_period(MONTH, training) | in_period(MONTH, horizon))
        .groupBy(VENDOR, time_bucket_start(PICKUP, "1 hour").alias("start"))
        .count()
        .withColumn("hour", epoch_hour("start"))
    )
    all_hours = sequence(lit(training.hours[0]), lit(horizon.hours[-1]))
    return (
        counts.filter(col("hour") < training.hours.stop)
        .select(VENDOR)
        .distinct()
        .withColumn("hour", explode(all_hours))
        .join(counts, [VENDOR, "hour"], "left")
        .select(VENDOR, "hour", zeroifnull("count").alias("actual_trips"))
    )


def forecast_demand(trips: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Return actual and forecast pickups per hour of `horizon` for each vendor seen in `training`.

    The forecast is the vendor's training mean for that hour of the week, adjusted for the growth
    of its last four weeks relative to all of `training`. Growth is measured on medians and applied
    to the hourly median, so an outage or a burst of duplicate rows is not amplified.

    Trips are aggregated by hour first, so the windows process one row per vendor and calendar hour.
    """
    if horizon.start < training.end:
        raise ValueError("The forecast must begin after the training period")
    hour, cutoff = col("hour"), training.hours.stop
    training_count = when(hour < cutoff, col("actual_trips"))
    hour_of_week_window = Window.partitionBy(VENDOR, "hour_of_week")
    seasonal_stats = (
        _hourly_series(trips, training, horizon)
        .withColumns(
            {"hour_of_week": pmod(hour, HOURS_PER_WEEK), "day": floor(hour / 24)}
        )
        # Repartition by vendor so that all windows share a single shuffle.
        .repartition(VENDOR)
        .withColumns(
            {
                "mean_hour": avg(training_count).over(hour_of_week_window),
                "median_hour": median(training_count).over(hour_of_week_window),
                "day_trips": F.sum(training_count).over(
                    Window.partitionBy(VENDOR, "day")
                ),
            }
        )
    )

    def level_since(first_hour: int) -> Column:
        daily_trips = when(hour >= first_hour, col("day_trips"))
        return median(daily_trips).over(Window.partitionBy(VENDOR)) + SMOOTHING_TRIPS

    growth = (
        level_since(cutoff - 24 * RECENT_DAYS) / level_since(training.hours.start) - 1
    )
    forecast = greatest(col("mean_hour") + growth * col("median_hour"), lit(0.0))
    return (
        seasonal_stats.withColumn("forecast_trips", forecast)
        .filter(hour >= horizon.hours.start)
        .select(
            VENDOR,
            hour_start(hour).alias("hour_start"),
            "actual_trips",
            "forecast_trips",
        )
    )
