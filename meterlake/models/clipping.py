"""Monthly means that are robust to mistyped fares, using iterative sigma clipping."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, map_from_arrays

from meterlake.functions.numbers import is_finite
from meterlake.schema import AMOUNT, MONTH, Schema
from meterlake.session import create_small_df
from meterlake.workspace import checkpoint_eagerly

CLIPPED_MEANS_SCHEMA: Schema = {
    MONTH: "date",
    "clipped_average": "double",
    "lowest_kept": "double",
    "highest_kept": "double",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "round_count": "int",
}

# Prevents rounding error from clipping an amount that lies exactly on the boundary.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12

_AMOUNTS_PER_TASK = 500_000

_MOMENTS_SQL = """
    SELECT pickup_month, sum(count) AS trips, min(total_amount) AS low, max(total_amount) AS high,
           sum(count * x) / sum(count) AS mean, sum(count * x * x) / sum(count) AS mean_square
    FROM (
        SELECT *, element_at(:ranges, pickup_month) AS range,
               range[0] AS lowest, range[1] AS highest, total_amount / range[3] - range[2] AS x
        FROM {frequencies}
    )
    WHERE total_amount >= lowest AND total_amount <= highest
    GROUP BY pickup_month
"""


@dataclass
class _MonthClippingState:
    """Clipping state for one month. The retained amounts are always those in [`low`, `high`].

    Moments are computed around `centre` and scaled by `unit` to avoid overflow and catastrophic
    cancellation.
    """

    trip_count: int
    low: float
    high: float
    centre: float = 0.0
    kept_count: int = 0
    cuts: int = 0
    is_settled: bool = False

    @property
    def unit(self) -> float:
        max_abs = max(abs(self.low), abs(self.high), abs(self.centre))
        return math.ldexp(0.5, math.frexp(max_abs)[1])

    def advance(self, moments: Row, num_sigmas: float) -> None:
        """Update from the retained amounts' moments, then narrow the bounds or mark convergence."""
        unit, centre = self.unit, self.centre
        variance = moments.mean_square - moments.mean**2
        self.kept_count, self.low, self.high = moments.trips, moments.low, moments.high
        self.centre = min(
            max((centre / unit + moments.mean) * unit, self.low), self.high
        )
        if self.low == self.high:
            self.is_settled = True
            return

        # Removing an extreme outlier leaves the centre and unit stale, so recompute the moments.
        is_imprecise = variance < max(1e-3 * moments.mean_square, 1e-200)
        if is_imprecise and (unit, centre) != (self.unit, self.centre):
            return

        max_deviation = (
            num_sigmas * _BOUNDARY_TOLERANCE_FACTOR * math.sqrt(max(variance, 0)) * unit
        )
        bounds = max(self.low, self.centre - max_deviation), min(
            self.high, self.centre + max_deviation
        )
        self.is_settled = bounds == (self.low, self.high)
        if not self.is_settled:
            self.low, self.high = bounds
            self.cuts += 1


def _compute_moments(
    frequencies: DataFrame, states: dict[date, _MonthClippingState]
) -> list[Row]:
    """Compute the count, range and moments of the retained amounts for each month in `states`."""
    ranges = [[s.low, s.high, s.centre / s.unit, s.unit] for s in states.values()]
    ranges_by_month = map_from_arrays(lit(list(states)), lit(ranges))
    spark = frequencies.sparkSession
    return spark.sql(
        _MOMENTS_SQL, {"ranges": ranges_by_month}, frequencies=frequencies
    ).collect()


def sigma_clipped_means(trips: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean amount for each month.

    Amounts more than `num_sigmas` standard deviations from the mean are removed iteratively until
    convergence. The trips are scanned once; each iteration then aggregates the distinct amounts of
    the months that have not yet converged.
    """
    if num_sigmas < 1:
        raise ValueError("Less than one deviation could remove every amount")
    frequencies = checkpoint_eagerly(
        trips.filter(is_finite(AMOUNT)).groupBy(MONTH, AMOUNT).count()
    )
    month_stats = (
        frequencies.groupBy(MONTH)
        .agg(count("*").alias("amounts"), F.sum("count"), F.min(AMOUNT), F.max(AMOUNT))
        .collect()
    )
    states = {month: _MonthClippingState(*stats) for month, _, *stats in month_stats}
    # There are many short iterations, so coalesce to match the data size and limit task overhead.
    frequencies = frequencies.coalesce(
        1 + sum(row.amounts for row in month_stats) // _AMOUNTS_PER_TASK
    )

    while unconverged := {month: s for month, s in states.items() if not s.is_settled}:
        for moments in _compute_moments(frequencies, unconverged):
            states[moments[MONTH]].advance(moments, num_sigmas)

    rows = [
        (
            month,
            s.centre,
            s.low,
            s.high,
            s.kept_count,
            s.trip_count - s.kept_count,
            s.cuts,
        )
        for month, s in states.items()
    ]
    return create_small_df(trips.sparkSession, rows, CLIPPED_MEANS_SCHEMA)
