"""Predictions for one month's trips, from models trained only on earlier months."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, floor, hour, log, weekday, when

from meterlake.functions.numbers import clamp, is_finite
from meterlake.models.effects import fit_additive
from meterlake.models.features import (
    LONGEST_MINUTES,
    SHORTEST_MINUTES,
    filter_plausible_trips,
)
from meterlake.periods import month_of
from meterlake.schema import (
    DISTANCE,
    MONTH,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    ROUTE_COLUMNS,
    VENDOR,
)


def _train_test_split(trips: DataFrame, month: date) -> tuple[DataFrame, DataFrame]:
    month_start = month_of(month)
    return trips.filter(col(MONTH) < month_start), trips.filter(
        col(MONTH) == month_start
    )


def _time_and_vendor_features() -> list[Column]:
    return [hour(PICKUP), weekday(PICKUP), col(VENDOR)]


def predict_durations(trips: DataFrame, month: date) -> DataFrame:
    """Return the actual and predicted duration in minutes for each plausible trip in `month`.

    The model fits pace in minutes per mile, with one mile added to cover starting and stopping.
    Traffic has a multiplicative effect on pace, so effects are fitted on a log scale. This also
    targets the median duration, which keeps the absolute error small.
    """
    train_df, test_df = _train_test_split(
        filter_plausible_trips(trips, DISTANCE), month
    )
    miles = col(DISTANCE) + 1
    # Log-scale buckets, each about 13 percent wide.
    distance_bucket = floor(8 * log(miles))
    log_pace_model = fit_additive(
        train_df,
        log(col("minutes") / miles),
        [distance_bucket, *_time_and_vendor_features()],
        prior_rows=2,
        fallback=1.3,
    )
    predicted_minutes = exp(log_pace_model.prediction()) * miles
    return test_df.select(
        VENDOR,
        PICKUP,
        *ROUTE_COLUMNS,
        DISTANCE,
        col("minutes").alias("actual_minutes"),
        clamp(predicted_minutes, SHORTEST_MINUTES, LONGEST_MINUTES).alias(
            "predicted_minutes"
        ),
    )


def impute_passengers(trips: DataFrame, month: date) -> DataFrame:
    """Predict passenger counts for the trips in `month` and impute null or non-finite values."""
    train_df, test_df = _train_test_split(trips, month)
    passenger_model = fit_additive(
        train_df.filter(is_finite(PASSENGERS)),
        col(PASSENGERS),
        [*_time_and_vendor_features(), col(PICKUP_ZONE)],
        prior_rows=25,
        fallback=1.0,
    )
    observed_count = when(is_finite(PASSENGERS), col(PASSENGERS))
    return (
        test_df.select(VENDOR, PICKUP, PICKUP_ZONE, PASSENGERS)
        .withColumn(
            "predicted_count",
            clamp(passenger_model.prediction(), 0, sys.float_info.max),
        )
        .withColumn("filled_count", coalesce(observed_count, "predicted_count"))
    )
