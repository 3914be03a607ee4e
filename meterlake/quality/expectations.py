"""Data quality thresholds for landing files.

The Silver rules silently drop invalid rows. A file with the wrong month's data, or with only null
amounts, has every required column and would leave its monthly partition empty. Expectations
catch such files before any data is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    zeroifnull,
)

from meterlake.errors import UnmetExpectationsError
from meterlake.functions.numbers import is_finite
from meterlake.operators.silver import (
    has_valid_time_order,
    violates_rule,
    has_required_values,
    in_file_month,
)
from meterlake.schema import AMOUNT, LANDING_SCHEMA, PASSENGERS, SOURCE_FILE
from meterlake.session import create_small_df
from meterlake.sources.landing import LandingFile, read_landing


class Expectation(NamedTuple):
    """At most `allowed_share` of a file's rows may fail `condition`. Null counts as a failure."""

    name: str
    condition: Column
    allowed_share: float


def standard_expectations() -> list[Expectation]:
    """Return the default expectations, with thresholds several times the typical failure rates."""
    is_amount_null = isnull(AMOUNT)
    return [
        Expectation("pickup_in_month", in_file_month(), 0.05),
        Expectation("dropoff_not_before_pickup", has_valid_time_order(), 0.05),
        Expectation("vendor_and_amount_known", has_required_values(), 0.05),
        Expectation("passengers_known", isnotnull(PASSENGERS), 0.1),
        Expectation("amount_not_negative", is_amount_null | (col(AMOUNT) >= 0), 0.05),
        # A single NaN or infinite amount corrupts the monthly average.
        Expectation("amount_finite", is_amount_null | is_finite(AMOUNT), 0.0),
    ]


def check_expectations(
    spark: SparkSession,
    files: Sequence[LandingFile],
    expectations: Sequence[Expectation],
) -> DataFrame:
    """Return one result per file and expectation, using a single scan. Empty files always fail."""
    failure_counts = array(
        *[count_if(violates_rule(exp.condition)) for exp in expectations]
    )
    counts = (
        read_landing(spark, files, LANDING_SCHEMA)
        .groupBy(SOURCE_FILE)
        .agg(count("*").alias("row_count"), failure_counts.alias("failures"))
    )
    checks = create_small_df(
        spark,
        [
            (file.name, index, exp.name, exp.allowed_share)
            for file in files
            for index, exp in enumerate(expectations)
        ],
        {
            SOURCE_FILE: "string",
            "index": "int",
            "expectation": "string",
            "allowed_share": "double",
        },
    )
    failed_count = get("failures", "index")
    failed_share = failed_count / col("row_count")
    return checks.join(counts, SOURCE_FILE, "left").select(
        SOURCE_FILE,
        "expectation",
        zeroifnull("row_count").alias("row_count"),
        zeroifnull(failed_count).alias("failed_count"),
        failed_share.alias("failed_share"),
        "allowed_share",
        (failed_share <= col("allowed_share")).eqNullSafe(True).alias("passed"),
    )


def require_expectations(
    spark: SparkSession,
    files: Sequence[LandingFile],
    expectations: Sequence[Expectation],
) -> None:
    """Raise `UnmetExpectationsError` listing each failed file and expectation, if there are any."""
    if not expectations:
        return
    failures = (
        check_expectations(spark, files, expectations).filter(~col("passed")).collect()
    )
    if failures:
        raise UnmetExpectationsError(
            sorted(f"{r.source_file} ({r.expectation})" for r in failures)
        )
