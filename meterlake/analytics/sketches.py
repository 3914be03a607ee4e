"""Approximate aggregates from fixed-size sketches, using Spark's Apache DataSketches functions.

Each scan task emits one sketch per group, regardless of cardinality. With very many tasks, even
those would overload the single task that merges a group, so they are first merged in parallel
across `MERGE_BUCKETS` buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from meterlake.functions.numbers import is_finite
from meterlake.functions.times import month_label
from meterlake.operators.gold import trip_count
from meterlake.schema import AMOUNT, DROPOFF, MONTH, PICKUP, SOURCE_FILE, VENDOR, Schema
from meterlake.session import create_small_df

MERGE_BUCKETS = 256

# KLL sketches of this size have a rank error below 0.02 percent at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 16384
# HyperLogLog sketches of 2**16 registers have a standard error of 0.4 percent.
DISTINCT_SKETCH_BITS = 16

TRIP_SUMMARY_SCHEMA: Schema = {
    SOURCE_FILE: "string",
    "row_count": "bigint",
    "sketch": "binary",
}


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def estimate_amount_quantiles(
    trips: DataFrame, levels: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate amounts at the percentile `levels`, per month and overall (labelled `all`).

    The KLL sketch is randomized, so estimates may differ between runs within its error bound.
    """
    sketch_size = lit(QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double("sketch", lit([n / 100 for n in levels]))
    return (
        trips.filter(is_finite(AMOUNT))
        .select(MONTH, AMOUNT, _merge_bucket())
        .groupBy(MONTH, "lane")
        .agg(trip_count(), kll_sketch_agg_double(AMOUNT, sketch_size).alias("sketch"))
        .rollup(month_label(MONTH).alias("month"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "month",
            "trip_count",
            posexplode(estimates).alias("index", "estimated_amount"),
        )
        .select(
            coalesce("month", lit("all")).alias("month_label"),
            get(lit(list(levels)), "index").alias("percent_level"),
            "trip_count",
            "estimated_amount",
        )
    )


def trip_summaries(landing: DataFrame) -> DataFrame:
    """Return each file's count of rows with a complete trip key and an HLL sketch of those keys.

    The trip key is vendor, pickup and dropoff. These are hashed in their normalized types, so
    sketches from files with different physical types can be merged.
    """
    key_columns = [VENDOR, PICKUP, DROPOFF]
    return (
        landing.dropna(subset=key_columns)
        .select(SOURCE_FILE, xxhash64(*key_columns).alias("trip"), _merge_bucket())
        .groupBy(SOURCE_FILE, "lane")
        .agg(trip_count(), hll_sketch_agg("trip", DISTINCT_SKETCH_BITS).alias("sketch"))
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum("trip_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_distinct_trips(
    summaries: DataFrame, file_names: Sequence[str]
) -> DataFrame:
    """Estimate distinct trips per named file and overall (`all`), using only the summaries."""
    labels = create_small_df(
        summaries.sparkSession,
        [(name, label) for name in file_names for label in (name, "all")],
        {SOURCE_FILE: "string", "label": "string"},
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        labels.join(summaries, SOURCE_FILE, "left")
        .groupBy(col("label").alias(SOURCE_FILE))
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            zeroifnull(estimate).alias("estimated_trips"),
        )
    )


def find_frequent_amounts(
    trips: DataFrame, min_share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Find amounts billed for at least `min_share` of trips, such as flat fares and defaults.

    All such amounts are returned, and none with a share below `min_share - tolerance`. A
    frequent-items sketch that tracks k values miscounts by at most 3.5 / k of the trips. k is
    chosen to keep that within half the tolerance, and the cutoff is `min_share - tolerance / 2`.
    """
    max_tracked = lit(math.ceil(3.5 / (tolerance / 2)))
    max_results = lit(math.ceil(1 / (min_share - tolerance)))
    accumulated = call_function("approx_top_k_accumulate", "amount", max_tracked)
    combined = call_function("approx_top_k_combine", "sketch", max_tracked)
    estimates = call_function("approx_top_k_estimate", "sketch", max_results)
    return (
        trips.filter(is_finite(AMOUNT))
        # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
        .select((col(AMOUNT) + 0.0).alias("amount"), _merge_bucket())
        .groupBy("lane")
        .agg(trip_count(), accumulated.alias("sketch"))
        # Combining zero sketches fails, so group by a constant: empty input then has no groups.
        .groupBy(lit(True))
        .agg(F.sum("trip_count").alias("total_trips"), combined.alias("sketch"))
        .select(inline(estimates).alias(AMOUNT, "estimated_count"), "total_trips")
        .filter(
            col("estimated_count") >= (min_share - tolerance / 2) * col("total_trips")
        )
    )
