"""Least-squares models that explain changes in the monthly mean amount."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, sqrt, var_pop, when

from meterlake.functions.numbers import is_finite
from meterlake.functions.times import in_period
from meterlake.models.features import filter_plausible_trips
from meterlake.operators.gold import trip_count
from meterlake.periods import DEFAULT_PERIOD, Period
from meterlake.schema import AMOUNT, DISTANCE, MONTH, ROUTE_COLUMNS, Schema
from meterlake.session import create_small_df

ROUTE_ADJUSTED_SCHEMA: Schema = {
    MONTH: "date",
    "trip_count": "bigint",
    "raw_average": "double",
    "adjusted_average": "double",
}

# A determinant or singular value below this relative tolerance is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def fit_price_rates(trips: DataFrame) -> DataFrame:
    """Fit each month's base amount, per-mile rate and per-minute rate by ordinary least squares.

    Coefficients are derived from covariances computed in a single pass. They are null if distance
    or duration is constant or the two are collinear, since there is then no unique solution.
    """
    var_miles = var_pop(DISTANCE)
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop(DISTANCE, "minutes")
    cov_amount_miles = covar_pop(AMOUNT, DISTANCE)
    cov_amount_minutes = covar_pop(AMOUNT, "minutes")

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    determinant = when(
        determinant > _SINGULARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    per_mile = (
        var_minutes * cov_amount_miles - cov_miles_minutes * cov_amount_minutes
    ) / determinant
    per_minute = (
        var_miles * cov_amount_minutes - cov_miles_minutes * cov_amount_miles
    ) / determinant
    intercept = avg(AMOUNT) - per_mile * avg(DISTANCE) - per_minute * avg("minutes")
    residual_var = (
        var_pop(AMOUNT) - per_mile * cov_amount_miles - per_minute * cov_amount_minutes
    )
    return (
        filter_plausible_trips(trips, DISTANCE, AMOUNT)
        .groupBy(MONTH)
        .agg(
            trip_count(),
            intercept.alias("base_amount"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(when(residual_var < 0, 0).otherwise(residual_var)).alias("rmse"),
        )
    )


def _month_equations(trips: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return each month's trip count, total, route-demeaned total and route overlap by month."""
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    count = col("trip_count")
    billed = col("billed")
    share = col("route_share")
    monthly_counts = {
        f"trips_in_{index}": F.sum(when(col(MONTH) == month, count).otherwise(0)).over(
            route_window
        )
        for index, month in enumerate(months)
    }
    route_stats = {
        "route_share": count / F.sum(count).over(route_window),
        "route_billed": F.sum(billed).over(route_window),
    }
    return (
        trips.groupBy(MONTH, *ROUTE_COLUMNS)
        .agg(trip_count(), F.sum(AMOUNT).alias("billed"))
        .withColumns(route_stats | monthly_counts)
        .groupBy(MONTH)
        .agg(
            F.sum(count),
            F.sum(billed),
            F.sum(billed - share * col("route_billed")),
            array(*[F.sum(share * col(name)) for name in monthly_counts]),
        )
    )


def route_adjusted_means(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each month's mean amount, adjusted to hold the route mix constant across months.

    Amounts are fitted as a month effect plus a route effect. Given the month effects, a route's
    effect is just its mean residual. Substituting that (the Frisch-Waugh-Lovell theorem) leaves
    one equation per month, regardless of the number of routes, and needs no iteration.
    """
    months = period.months
    valid_df = trips.filter(in_period(MONTH, period) & is_finite(AMOUNT)).dropna(
        subset=ROUTE_COLUMNS
    )
    equations = _month_equations(valid_df, months).collect()
    if not equations:
        return create_small_df(trips.sparkSession, [], ROUTE_ADJUSTED_SCHEMA)

    observed_months, *sums = zip(*equations)
    counts, billed, demeaned_totals, overlap = map(np.array, sums)
    overlap = overlap[:, [months.index(month) for month in observed_months]]
    np.fill_diagonal(overlap, 0)
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.linalg.lstsq(
        normal_matrix, demeaned_totals, rcond=_SINGULARITY_TOLERANCE
    )[0]
    adjusted_means = effects + (billed.sum() - counts @ effects) / counts.sum()
    rows = zip(observed_months, counts, billed / counts, adjusted_means)
    return create_small_df(trips.sparkSession, rows, ROUTE_ADJUSTED_SCHEMA)
