"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlake.analytics import queries, sketches
from meterlake.schema import AMOUNT
from tests.support import select, collect_tuples


def select_finite_amounts(data_dir):
    return select(
        """SELECT strftime(pickup_month, '%Y-%m') AS label, total_amount
           FROM valid_trips WHERE isfinite(total_amount)""",
        data_dir,
    )


def make_may_trips(spark, amounts):
    df = spark.createDataFrame(pa.table({AMOUNT: amounts})).repartition(8)
    return df.selectExpr(AMOUNT, "DATE '2023-05-01' AS pickup_month")


def assert_quantiles_are_close(estimates, amounts_by_label):
    rows = collect_tuples(estimates)
    assert [row[:2] for row in rows] == [
        (label, percentile)
        for label in sorted(amounts_by_label)
        for percentile in (1, 50, 90, 99)
    ]
    for label, percentile, trip_count, estimate in rows:
        amounts = np.sort(amounts_by_label[label])
        n = len(amounts)
        rank = percentile * n / 100
        tolerance = 1 + n / 1000
        min_rank = max(math.ceil(rank - tolerance), 1)
        max_rank = min(math.floor(rank + tolerance), n)
        assert trip_count == n
        assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def assert_frequent_amounts_are_found(estimates, amounts):
    counts, n = Counter(amounts), len(amounts)
    rows = collect_tuples(estimates)
    assert {row[0] for row in rows} >= {
        a for a, count in counts.items() if count >= 0.002 * n
    }
    for amount, estimated_count, total_trips in rows:
        assert total_trips == n
        assert counts[amount] >= 0.0015 * n
        assert abs(estimated_count - counts[amount]) <= 0.0005 * n


def test_approx_amount_quantiles_are_within_error_bounds(spark, any_dir):
    trips = select_finite_amounts(any_dir)
    amounts = {label: group.total_amount for label, group in trips.groupby("label")}
    if amounts:
        amounts["all"] = trips.total_amount

    assert_quantiles_are_close(queries.approx_amount_quantiles(spark, any_dir), amounts)


def test_quantiles_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    amounts = np.random.default_rng(1).lognormal(3, 2, 1_000_000)
    estimates = sketches.estimate_amount_quantiles(make_may_trips(spark, amounts))

    assert_quantiles_are_close(estimates, {"2023-05": amounts, "all": amounts})


def test_approx_frequent_amounts_are_within_error_bounds(spark, any_dir):
    amounts = select_finite_amounts(any_dir).total_amount.tolist()

    assert_frequent_amounts_are_found(
        queries.approx_frequent_amounts(spark, any_dir), amounts
    )


def test_frequency_thresholds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    repeated_amounts = np.repeat(
        [0.0, -0.0, 7.0, 8.0, 70.0], [1000, 1000, 2000, 1499, 300_000]
    )
    noise = np.random.default_rng(2).uniform(
        100, 200, 1_000_000 - len(repeated_amounts)
    )
    amounts = np.concatenate([repeated_amounts, noise])
    estimates = sketches.find_frequent_amounts(make_may_trips(spark, amounts))

    assert_frequent_amounts_are_found(estimates, amounts.tolist())


def test_approx_distinct_trips_are_within_error_bounds(spark, any_dir):
    exact = select(
        """SELECT coalesce(table_name, 'all') AS label, count(*) AS n,
                  count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)) AS trips
           FROM landing_rows
           WHERE VendorID IS NOT NULL
             AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
           GROUP BY ROLLUP (table_name)""",
        any_dir,
    ).set_index("label")
    estimates = collect_tuples(queries.approx_distinct_trips(spark, any_dir))

    assert len(estimates) == 6
    for label, row_count, estimated_trips in estimates:
        assert row_count == exact.n.get(label, 0)
        assert estimated_trips == pytest.approx(exact.trips.get(label, 0), rel=0.03)
