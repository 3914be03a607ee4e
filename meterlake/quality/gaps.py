"""Detection of vendor reporting gaps, which can indicate data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from meterlake.functions.times import seconds_between, time_bucket_start
from meterlake.schema import PICKUP, VENDOR


def reporting_gaps(trips: DataFrame, hours: int = 4) -> DataFrame:
    """Find gaps longer than `hours` between each vendor's consecutive pickups.

    Such a gap cannot fit within a time bucket of `hours` hours, so only each bucket's first and
    last pickups matter. Pre-aggregating leaves just a few rows per vendor per day to sort.
    """
    buckets = trips.groupBy(VENDOR, time_bucket_start(PICKUP, f"{hours} hours")).agg(
        F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup")
    )
    vendor_window = Window.partitionBy(VENDOR).orderBy("gap_end")
    return (
        buckets.select(
            VENDOR, lag("last_pickup").over(vendor_window).alias("gap_start"), "gap_end"
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > hours * 3600)
    )
