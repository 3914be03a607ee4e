"""Anomaly scores for valid Silver trips with inconsistent duration, distance and amount.

In log space, normal trips form a single correlated cluster over those three values. A trip's score
is its Mahalanobis distance from that cluster. A long, expensive trip is therefore normal, while a
short trip billed like a long one is anomalous, even though each of its values is common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    covar_pop,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import clamp
from meterlake.models.features import filter_plausible_trips, with_duration_minutes
from meterlake.operators.projection import with_column_once
from meterlake.schema import AMOUNT, DISTANCE, DROPOFF, MONTH, PICKUP, VENDOR

# Distance comes last because it is the only nullable feature.
FEATURES = ("duration", "amount", "distance")

# Trips scoring above this are excluded from the second fit, including 1 in 1,000 normal trips.
TRIM_THRESHOLD = 4.0
# Added to each variance so that the model stays usable when all trips are identical.
MIN_VARIANCE = 1e-4


def _with_features(trips: DataFrame) -> DataFrame:
    def scale(value: Column) -> Column:
        # asinh is log-like but defined at zero and below. NaN is treated as a very large value.
        return when(value.isNotNull(), asinh(clamp(value, -1e9, 1e9)))

    # A reversal negates the original charge, so the sign of the amount is irrelevant to the trip.
    values = col("minutes"), F.abs(AMOUNT), col(DISTANCE)
    return trips.withColumns(dict(zip(FEATURES, map(scale, values))))


@dataclass(frozen=True)
class NormalTripModel:
    """The feature means and covariance matrix of normal trips."""

    centre: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, features: DataFrame) -> NormalTripModel:
        """Estimate the mean and covariance in one pass. Empty input gives a standard normal."""
        num_features = len(FEATURES)
        upper = np.triu_indices(num_features)
        covariances = [covar_pop(FEATURES[i], FEATURES[j]) for i, j in zip(*upper)]
        moments = features.select(*map(avg, FEATURES), *covariances).first()
        if moments[0] is None:
            return cls(np.zeros(num_features), np.eye(num_features))
        covariance = np.zeros((num_features, num_features))
        covariance[upper] = covariance.T[upper] = moments[num_features:]
        return cls(
            np.array(moments[:num_features]),
            covariance + MIN_VARIANCE * np.eye(num_features),
        )

    def _combinations(self, weights: np.ndarray) -> list[Column]:
        """Return a linear combination of the mean-centred features for each row of `weights`.

        Features with zero weight are skipped, so they may be null.
        """
        centred = [
            col(name) - mean for name, mean in zip(FEATURES, self.centre.tolist())
        ]
        return [
            sum(x * w for x, w in zip(centred, row) if w) for row in weights.tolist()
        ]

    def score(self) -> Column:
        """Return the Mahalanobis distance over the trip's non-null features."""
        # Row i is feature i's standardized residual given earlier ones, so dropping the last is exact.
        whitening = np.tril(np.linalg.inv(np.linalg.cholesky(self.covariance)))
        return sqrt(sum(zeroifnull(z * z) for z in self._combinations(whitening)))

    def oddest_feature(self) -> Column:
        """Return the name of the feature with the largest standardized residual given the others."""

        def find_most_anomalous(num_features: int) -> Column:
            precision = np.linalg.inv(self.covariance[:num_features, :num_features])
            residuals = self._combinations(
                precision / np.sqrt(np.diag(precision))[:, None]
            )
            candidates = [
                struct(F.abs(r), lit(n).alias("name"))
                for r, n in zip(residuals, FEATURES)
            ]
            return greatest(*candidates)["name"]

        return when(isnull("distance"), find_most_anomalous(2)).otherwise(
            find_most_anomalous(3)
        )


def fit_normal_trip_model(trips: DataFrame) -> NormalTripModel:
    """Fit on plausible trips, then refit without the outliers found by the first fit."""
    features = _with_features(filter_plausible_trips(trips, DISTANCE, AMOUNT))
    scored = with_column_once(features, "score", NormalTripModel.of(features).score())
    return NormalTripModel.of(scored.filter(col("score") <= TRIM_THRESHOLD))


def score_trips(
    trips: DataFrame, model: NormalTripModel, threshold: float = 8.0
) -> DataFrame:
    """Return each trip's `anomaly_score` and, above `threshold`, its most anomalous feature."""
    return (
        _with_features(with_duration_minutes(trips))
        .withColumn("anomaly_score", model.score())
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
        .select(
            VENDOR,
            PICKUP,
            DROPOFF,
            DISTANCE,
            AMOUNT,
            MONTH,
            "anomaly_score",
            "is_anomaly",
            when(col("is_anomaly"), model.oddest_feature()).alias("oddest_value"),
        )
    )
