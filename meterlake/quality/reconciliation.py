"""Row count reconciliation: verify that every landing row was dropped by a rule or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from meterlake.errors import ReconciliationError
from meterlake.operators.silver import (
    has_valid_time_order,
    violates_rule,
    has_required_values,
    in_file_month,
)
from meterlake.schema import FILE_MONTH, MONTH, SOURCE_FILE, Schema
from meterlake.session import create_small_df
from meterlake.sinks.layers import Layers
from meterlake.sources.landing import LandingFile, read_landing

_DROPPED_COUNT_COLUMNS = ("dropped_month", "dropped_order", "dropped_values")
_COUNT_COLUMNS = ("landing_rows", *_DROPPED_COUNT_COLUMNS, "silver_rows", "gold_trips")

RECONCILIATION_SCHEMA: Schema = {
    SOURCE_FILE: "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


def _count_landing_rows(landing: DataFrame) -> DataFrame:
    """Count total and dropped rows per file, attributing each drop to the first failed rule."""
    in_month = in_file_month()
    in_order = has_valid_time_order()
    return landing.groupBy(SOURCE_FILE, col(FILE_MONTH).alias(MONTH)).agg(
        count("*").alias("landing_rows"),
        count_if(violates_rule(in_month)).alias("dropped_month"),
        count_if(in_month & violates_rule(in_order)).alias("dropped_order"),
        count_if(in_month & in_order & ~has_required_values()).alias("dropped_values"),
    )


def reconcile(
    spark: SparkSession, files: Sequence[LandingFile], layers: Layers
) -> DataFrame:
    """Return one row per file with its landing, per-rule dropped, Silver and Gold counts.

    `gold_trips` is the total for the file's month and may include other fleets' files. Raises
    `ReconciliationError` if the counts do not reconcile, or if a layer contains trips from a file
    or month not covered by `files`.
    """
    all_counts = create_small_df(
        spark,
        [(file.name, file.month) for file in files],
        {SOURCE_FILE: "string", MONTH: "date"},
    )
    silver = layers.read_silver(spark)
    gold = layers.read_monthly_gold(spark)
    for layer_counts in (
        _count_landing_rows(read_landing(spark, files)),
        silver.groupBy(SOURCE_FILE, MONTH).agg(count("*").alias("silver_rows")),
        gold.select(MONTH, col("trip_count").alias("gold_trips")),
    ):
        all_counts = all_counts.unionByName(layer_counts, allowMissingColumns=True)

    # Gold has no source file column, so each Gold month gets its own row with a null file name.
    month_window = Window.partitionBy(MONTH)
    file_counts_match = col("landing_rows") == sum(
        map(col, _DROPPED_COUNT_COLUMNS), col("silver_rows")
    )
    month_counts_match = col("gold_trips") == F.sum("silver_rows").over(month_window)
    results = (
        all_counts.groupBy(SOURCE_FILE, MONTH)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS])
        .withColumn("gold_trips", F.sum("gold_trips").over(month_window))
        .withColumn("balances", file_counts_match & month_counts_match)
        .collect()
    )

    if mismatches := [row.asDict() for row in results if not row.balances]:
        raise ReconciliationError(f"The layers do not balance: {mismatches}")
    file_rows = [
        [row[name] for name in RECONCILIATION_SCHEMA]
        for row in results
        if row[SOURCE_FILE]
    ]
    return create_small_df(spark, file_rows, RECONCILIATION_SCHEMA)
