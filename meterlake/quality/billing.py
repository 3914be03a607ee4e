"""Billing checks: reversals, charge totals, outliers and distribution drift."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import is_finite
from meterlake.operators.cumulative import exact_percentiles, with_running_totals
from meterlake.operators.gold import trip_count
from meterlake.operators.joins import possible_matches
from meterlake.schema import AMOUNT, CHARGE_COLUMNS, DROPOFF, MONTH, PICKUP, VENDOR
from meterlake.workspace import checkpoint_eagerly

# Differences of up to half a cent are floating-point error, not billing discrepancies.
AMOUNT_TOLERANCE = 0.005


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match negative amounts to the charges they reverse, and count unmatched reversals.

    A reversal cancels one trip with the same vendor and timestamps and exactly the opposite amount.
    Both sides are counted per key rather than paired, so duplicates cannot cause a join explosion.
    """
    amount = col(AMOUNT)
    keys = [VENDOR, PICKUP, DROPOFF, "reversed_amount"]
    billed_trips = (
        trips.filter(is_finite(amount))
        .withColumn("reversed_amount", F.abs(amount))
        .select(*keys, AMOUNT)
    )
    reversals = checkpoint_eagerly(billed_trips.filter(amount < 0))
    charges = possible_matches(billed_trips.filter(amount > 0), reversals, keys)
    unmatched_count = greatest(col("reversal_count") - col("charge_count"), lit(0))
    return (
        reversals.union(charges)
        .groupBy(*keys)
        .agg(
            count_if(amount < 0).alias("reversal_count"),
            count_if(amount > 0).alias("charge_count"),
        )
        .filter(col("reversal_count") > 0)
        .withColumn("unmatched_count", unmatched_count)
    )


def charge_mismatches(trips: DataFrame) -> DataFrame:
    """Summarize trips whose total differs from the sum of their charges, by month and vendor.

    Null charges count as zero. Trips with a NaN or infinite value are excluded.
    """
    charge_sum = reduce(
        operator.add, [coalesce(name, lit(0.0)) for name in CHARGE_COLUMNS]
    )
    max_abs_value = greatest(*map(F.abs, (AMOUNT, *CHARGE_COLUMNS)))
    mismatch = when(col("difference") > AMOUNT_TOLERANCE, col("difference"))
    return (
        trips.filter(is_finite(max_abs_value))
        .withColumn("difference", F.abs(col(AMOUNT) - charge_sum))
        .groupBy(MONTH, VENDOR)
        .agg(
            trip_count(),
            count(mismatch).alias("mismatch_count"),
            zeroifnull(F.sum(mismatch)).alias("mismatch_amount"),
        )
    )


def outlying_amounts(trips: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return trips with amounts more than `iqr_multiplier` IQRs outside their month's quartiles."""
    billed_trips = trips.filter(is_finite(AMOUNT))
    margin = iqr_multiplier * (col("p75") - col("p25"))
    fences = exact_percentiles(billed_trips, [MONTH], AMOUNT, [25, 75]).select(
        MONTH,
        (col("p25") - margin).alias("lower_fence"),
        (col("p75") + margin).alias("upper_fence"),
    )
    is_low = col(AMOUNT) < col("lower_fence") - AMOUNT_TOLERANCE
    is_high = col(AMOUNT) > col("upper_fence") + AMOUNT_TOLERANCE
    # The Tukey fences are safe to broadcast: one row per month, regardless of trip volume.
    return (
        billed_trips.join(broadcast(fences), MONTH)
        .filter(is_low | is_high)
        .select(VENDOR, PICKUP, DROPOFF, AMOUNT, MONTH, "lower_fence", "upper_fence")
        .withColumn("side", when(is_low, "low").otherwise("high"))
    )


def distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between amounts in consecutive months.

    This is the maximum absolute difference between the two months' empirical CDFs.
    """
    frequencies = trips.filter(is_finite(AMOUNT)).groupBy(MONTH, AMOUNT).count()
    zero = lit(0).cast("bigint")
    current_row = (MONTH, "count", zero)
    previous_row = (add_months(MONTH, 1), zero, "count")
    stacked_counts = stack(lit(2), *current_row, *previous_row).alias(
        MONTH, "own", "previous"
    )
    aligned_counts = (
        frequencies.select(AMOUNT, stacked_counts)
        .groupBy(MONTH, AMOUNT)
        .agg(F.sum("own").alias("own"), F.sum("previous").alias("previous"))
    )
    current_cdf = try_divide("running_own", "total_own")
    previous_cdf = try_divide("running_previous", "total_previous")
    return (
        with_running_totals(aligned_counts, [MONTH], AMOUNT, ["own", "previous"])
        .groupBy(MONTH)
        .agg(
            F.sum("own").alias("trip_count"),
            F.sum("previous").alias("previous_trip_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("ks_distance"),
        )
        .filter(least("trip_count", "previous_trip_count") > 0)
    )
