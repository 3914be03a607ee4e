"""Predefined model queries on a data directory's valid trips (see `meterlake.sources.tables`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import (
    anomalies,
    clipping,
    forecast,
    predictions,
    prices,
    segments,
)
from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import DISTANCE, PICKUP_ZONE, ROUTE_COLUMNS
from meterlake.sources.tables import load_trips

# Hold out the last month for prediction and train on the preceding months.
HOLDOUT_PERIOD = Period.of(DEFAULT_PERIOD.months[-1])
TRAINING_PERIOD = Period(DEFAULT_PERIOD.start, HOLDOUT_PERIOD.start)


def clipped_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean amounts after iteratively removing outliers until none remain."""
    return clipping.sigma_clipped_means(load_trips(spark, data_dir))


def route_adjusted_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean amounts adjusted for changes in the route mix."""
    return prices.route_adjusted_means(load_trips(spark, data_dir, *ROUTE_COLUMNS))


def amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's price per mile and per minute."""
    return prices.fit_price_rates(load_trips(spark, data_dir, DISTANCE))


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict May's trip durations with a model trained on January to April."""
    trips = load_trips(spark, data_dir, DISTANCE, *ROUTE_COLUMNS)
    return predictions.predict_durations(trips, HOLDOUT_PERIOD.start)


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute May's missing passenger counts with a model trained on January to April."""
    return predictions.impute_passengers(
        load_trips(spark, data_dir, PICKUP_ZONE), HOLDOUT_PERIOD.start
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast May's hourly trip counts per vendor with a model trained on January to April."""
    return forecast.forecast_demand(
        load_trips(spark, data_dir), TRAINING_PERIOD, HOLDOUT_PERIOD
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into five segments by duration and amount."""
    return segments.segment_trips(load_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip by how inconsistent its duration, distance and amount are."""
    trips = load_trips(spark, data_dir, DISTANCE)
    return anomalies.score_trips(trips, anomalies.fit_normal_trip_model(trips))
