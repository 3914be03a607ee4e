"""Running totals and exact percentiles for groups of any size.

A window partitioned by month would sort a whole month in one task. Instead, each group is
range-partitioned and summed in parallel, and only the partition totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from meterlake.workspace import checkpoint_eagerly


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add `running_<c>` and `total_<c>` for each column `c` in `count_cols`.

    Within each group of `keys`, `running_<c>` is the cumulative sum of `c` up to and including the
    current row, ordered by `order_col`; `total_<c>` is the sum over the whole group.
    """
    # Range bounds come from a sample. Checkpoint so that both consumers below,
    # and any retried task, see the same partitions.
    partitioned = checkpoint_eagerly(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
    )

    # One offset row per group and partition holds the sum of the group's preceding partitions.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
        .select(
            *keys,
            "_slice",
            lit(True).alias("_opens"),
            *[F.sum(c).over(group_window).alias(f"total_{c}") for c in count_cols],
            *[F.sum(c).over(preceding_window).alias(c) for c in count_cols],
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_last("_opens"), order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {f"running_{c}": F.sum(c).over(running_window) for c in count_cols}
    group_totals = {
        f"total_{c}": F.max(f"total_{c}").over(running_window) for c in count_cols
    }
    return (
        partitioned.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(isnull("_opens"))
        .drop("_slice", "_opens")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Sequence[int]
) -> DataFrame:
    """Return, per group, `value_count` and a `p<K>` column for each integer percentile in `levels`.

    `p<K>` is the non-null value at rank ceil(K * n / 100) (nearest rank, no interpolation).
    Equal values are pre-aggregated into counts, so frequent values do not skew the shuffle.
    """

    def percentile(level: int) -> Column:
        reaches_rank = 100 * col("running_count") >= level * col("total_count")
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{level}")

    frequencies = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return (
        with_running_totals(frequencies, keys, value_col, ["count"])
        .groupBy(*keys)
        .agg(F.sum("count").alias("value_count"), *map(percentile, levels))
    )
