"""Silver table maintenance: small-file compaction and refresh rollback."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from meterlake.errors import PublishError
from meterlake.periods import DEFAULT_HOURLY_MONTH
from meterlake.plans.refresh import refresh_gold
from meterlake.schema import MONTH, PICKUP, SILVER_SCHEMA
from meterlake.sinks.catalog import CatalogTable
from meterlake.sinks.datasets import Dataset
from meterlake.sinks.layers import Layers


def compact_silver(
    spark: SparkSession, silver: Dataset, target: Dataset | None = None
) -> None:
    """Compact Silver into a few evenly sized files sorted by pickup time, without changing rows.

    Streaming writes and merges leave many small files. Spark coalesces small months and splits
    large ones based on `spark.sql.adaptive.advisoryPartitionSizeInBytes`, and sorting enables data
    skipping for time filters. A catalog table is rewritten in place, and `roll_back` still undoes
    the preceding refresh. A folder dataset requires a `target`.
    """
    rebalanced_df = silver.read(spark, SILVER_SCHEMA).hint("rebalance", MONTH)
    sorted_df = rebalanced_df.sortWithinPartitions(MONTH, PICKUP)
    if target is None and isinstance(silver, CatalogTable):
        silver.replace(sorted_df, keep_undo=True)
    else:
        (target or silver).replace(sorted_df)


def roll_back(
    spark: SparkSession, layers: Layers, *, hourly_month: date = DEFAULT_HOURLY_MONTH
) -> None:
    """Restore Silver to the version before its last overwrite and rebuild Gold from it.

    Gold is rebuilt rather than restored because the rolled-back refresh may never have updated it.
    """
    if not isinstance(layers.silver, CatalogTable):
        raise PublishError(f"{layers.silver} is a folder and keeps no earlier copy")
    layers.silver.restore_previous(spark)
    refresh_gold(spark, layers, hourly_month=hourly_month)
