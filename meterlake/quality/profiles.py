"""Data profiling for raw and published datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from meterlake.functions.sql_text import quoted
from meterlake.operators.silver import in_file_month, is_valid_trip
from meterlake.schema import FILE_MONTH, MONTH, PICKUP, SOURCE_FILE, TRIP_SCHEMA
from meterlake.session import create_small_df
from meterlake.sources.landing import union_all


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    range_exprs = {
        "number": lit(None).cast("double"),
        "time": lit(None).cast("timestamp_ntz"),
    }
    if TRIP_SCHEMA[column] == "timestamp_ntz":
        range_exprs["time"] = col(column)
    else:
        range_exprs["number"] = col(column).cast("double")
    return (
        df.groupBy(column, "file_number")
        .count()
        .groupBy("file_number")
        .agg(
            lit(column).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(isnull(column), col("count"))).alias("null_count"),
            count(column).alias("distinct_count"),
            *[
                agg_func(expr).alias(f"{agg_name}_{kind}")
                for kind, expr in range_exprs.items()
                for agg_name, agg_func in (("min", F.min), ("max", F.max))
            ],
        )
    )


def column_profile(landing: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Compute the null count, exact distinct count and min/max of each trip column per file.

    Each column is scanned once, separately, and pre-aggregated before the shuffle. File names are
    encoded as integers, which are cheaper to group by. Empty files get zero counts.
    """
    file_number = array_position(lit(list(file_names)), col(SOURCE_FILE))
    indexed_df = landing.withColumn("file_number", file_number)
    profile = union_all(_profile_column(indexed_df, column) for column in TRIP_SCHEMA)
    file_column_pairs = create_small_df(
        landing.sparkSession,
        [
            (number, name, column)
            for number, name in enumerate(file_names, 1)
            for column in TRIP_SCHEMA
        ],
        {"file_number": "bigint", SOURCE_FILE: "string", "column_name": "string"},
    )
    return (
        file_column_pairs.join(profile, ["file_number", "column_name"], "left")
        .select(SOURCE_FILE, *profile.columns[1:])
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def stray_pickups(landing: DataFrame) -> DataFrame:
    """Count each file's out-of-month rows by their actual pickup month.

    Rows a month or two behind are late-arriving data; rows off by years come from clock errors.
    """
    return (
        landing.filter(~in_file_month())
        .withColumn(MONTH, trunc(PICKUP, "month"))
        .withColumn("months_off", months_between(MONTH, FILE_MONTH).cast("int"))
        .groupBy(SOURCE_FILE, MONTH, "months_off")
        .agg(
            count("*").alias("row_count"),
            count_if(is_valid_trip()).alias("otherwise_valid_count"),
        )
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the name, position, total row count and non-null count for each column of `df`."""
    column_stats = [
        struct(lit(name), lit(position), count("*"), count(quoted(name)))
        for position, name in enumerate(df.columns, start=1)
    ]
    counts = df.select(inline(array(*column_stats)))
    return counts.toDF("column_name", "column_position", "row_count", "filled_count")
