"""Feature derivation and plausibility filters for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.times import seconds_between
from meterlake.operators.projection import with_column_once
from meterlake.schema import AMOUNT, DISTANCE, DROPOFF, PICKUP

# Values outside these limits indicate a meter left running, a meter reset or a data entry error.
SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180
MAX_PLAUSIBLE_VALUES = {DISTANCE: 100, AMOUNT: 500}


def with_duration_minutes(trips: DataFrame) -> DataFrame:
    """Add a `minutes` column with each trip's duration in fractional minutes."""
    return with_column_once(trips, "minutes", seconds_between(PICKUP, DROPOFF) / 60)


def filter_plausible_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Add `minutes` and keep trips whose duration and `columns` are within plausible limits."""
    for name in columns:
        trips = trips.filter(
            (col(name) > 0) & (col(name) <= MAX_PLAUSIBLE_VALUES[name])
        )
    return with_duration_minutes(trips).filter(
        col("minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES)
    )
