"""Star schema for reporting tools: a trip fact table with vendor and zone dimensions.

Surrogate keys are hashes of the natural keys. The hash is collision-free for 64-bit integers and
also assigns a key to null, so keys are stable across loads and facts need no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, xxhash64

from meterlake.schema import (
    DROPOFF_ZONE,
    MONTH,
    PICKUP_ZONE,
    ROUTE_COLUMNS,
    TRIP_SCHEMA,
    VENDOR,
    Schema,
)
from meterlake.session import run_concurrently, create_small_df
from meterlake.sinks.datasets import Dataset, DatasetFactory
from meterlake.workspace import interim_tables

ZONE_ID = "LocationID"

_DIMENSION_KEYS = {
    "vendor_key": VENDOR,
    "pickup_zone_key": PICKUP_ZONE,
    "dropoff_zone_key": DROPOFF_ZONE,
}

FACT_SCHEMA: Schema = {
    **dict.fromkeys(_DIMENSION_KEYS, "bigint"),
    **{name: sql_type for name, sql_type in TRIP_SCHEMA.items() if name != VENDOR},
    MONTH: "date",
}


def _surrogate_key(id_col: str) -> Column:
    return xxhash64(col(id_col).cast("bigint"))


def _members(ids: DataFrame, dimension: Dataset, key_col: str) -> DataFrame:
    """Union `ids` with the existing dimension IDs, deduplicate, and add surrogate key `key_col`."""
    (id_col,) = ids.columns
    if dimension.is_published(ids.sparkSession):
        ids = ids.union(dimension.read(ids.sparkSession).select(id_col))
    return ids.distinct().select(_surrogate_key(id_col).alias(key_col), id_col)


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its two dimension tables. `facts` is partitioned by month."""

    facts: Dataset
    vendors: Dataset
    zones: Dataset

    @classmethod
    def at(cls, dataset_factory: DatasetFactory) -> StarSchema:
        """Create a star schema from the factory's `trip_facts`, `vendors` and `zones` datasets."""
        facts = dataset_factory("trip_facts", (MONTH,))
        return cls(facts, dataset_factory("vendors", ()), dataset_factory("zones", ()))

    def load(self, trips: DataFrame, zone_lookup: DataFrame) -> None:
        """Idempotently load valid `trips`, overwriting or adding their monthly partitions.

        Dimension members are never deleted. The zone dimension contains every zone in
        `zone_lookup` with its current attributes, any other zones found in trips, and the null
        zone. Dimensions are written before facts to preserve referential integrity.
        """
        spark = trips.sparkSession
        with interim_tables(spark) as materialize:
            used_ids = materialize(
                trips.select(
                    VENDOR, explode(array(*ROUTE_COLUMNS)).alias(ZONE_ID)
                ).distinct()
            )
            null_zone = create_small_df(spark, [(None,)], {ZONE_ID: "bigint"})
            zone_ids = (
                used_ids.select(ZONE_ID)
                .union(zone_lookup.select(ZONE_ID))
                .union(null_zone)
            )
            zones = _members(zone_ids, self.zones, "zone_key").join(
                zone_lookup, ZONE_ID, "left"
            )
            vendors = _members(used_ids.select(VENDOR), self.vendors, "vendor_key")
            run_concurrently(
                spark,
                [
                    lambda: self.vendors.replace(materialize(vendors)),
                    lambda: self.zones.replace(materialize(zones)),
                ],
            )
        foreign_keys = {
            key_col: _surrogate_key(id_col)
            for key_col, id_col in _DIMENSION_KEYS.items()
        }
        self.facts.replace_partitions(
            trips.withColumns(foreign_keys).select(*FACT_SCHEMA)
        )

    def read_trips(self, spark: SparkSession) -> DataFrame:
        """Join the facts to the dimensions to add vendor IDs, zone IDs and zone names.

        Spark broadcasts a dimension automatically if its files are small enough.
        """
        zones = self.zones.read(spark).select("zone_key", ZONE_ID, "zone_name")
        return (
            self.facts.read(spark, FACT_SCHEMA)
            .join(self.vendors.read(spark), "vendor_key")
            .join(
                zones.toDF("pickup_zone_key", PICKUP_ZONE, "pickup_zone"),
                "pickup_zone_key",
            )
            .join(
                zones.toDF("dropoff_zone_key", DROPOFF_ZONE, "dropoff_zone"),
                "dropoff_zone_key",
            )
            .select(
                *_DIMENSION_KEYS,
                *TRIP_SCHEMA,
                *ROUTE_COLUMNS,
                "pickup_zone",
                "dropoff_zone",
            )
        )
