"""Output datasets for the Silver table and the two Gold tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.schema import (
    HOUR,
    HOURLY_GOLD_SCHEMA,
    HOURLY_GOLD_NAME,
    MONTH,
    MONTHLY_GOLD_SCHEMA,
    MONTHLY_GOLD_NAME,
    SILVER_SCHEMA,
    SILVER_NAME,
)
from meterlake.sinks.catalog import CatalogTable, qualified_name
from meterlake.sinks.datasets import Dataset, DatasetFactory
from meterlake.sinks.folders import Folder


def make_folder_factory(root: str, table_format: str = "parquet") -> DatasetFactory:
    """Return a factory that maps each table name to a folder of that name under `root`."""
    return lambda name, partition_by: Folder(
        filesystem.join(root, name), partition_by, table_format
    )


def make_table_factory(
    schema_name: str, table_format: str = "parquet"
) -> DatasetFactory:
    """Return a factory that maps each table name to a managed table in `schema_name`."""
    return lambda name, partition_by: CatalogTable(
        f"{schema_name}.{name}", partition_by, table_format
    )


@dataclass(frozen=True)
class Layers:
    """The three output datasets of a refresh.

    They are unpartitioned by default, so any reader sees the columns in their declared order.
    With `partitioned`, Silver and monthly Gold are partitioned by month, and hourly Gold by hour.
    Jobs that update individual months or buckets require that layout.
    """

    silver: Dataset
    monthly_gold: Dataset
    hourly_gold: Dataset

    @classmethod
    def at_paths(
        cls,
        silver_path: str,
        monthly_gold_path: str,
        hourly_gold_path: str,
        *,
        partitioned: bool = False,
        table_format: str = "parquet",
    ) -> Layers:
        """Return layers stored as folders at the given paths."""
        by_month, by_hour = ((MONTH,), (HOUR,)) if partitioned else ((), ())
        return cls(
            Folder(silver_path, by_month, table_format),
            Folder(monthly_gold_path, by_month, table_format),
            Folder(hourly_gold_path, by_hour, table_format),
        )

    @classmethod
    def in_folder(
        cls, root: str, *, partitioned: bool = False, table_format: str = "parquet"
    ) -> Layers:
        """Return layers stored as one folder per table, in `silver/` and `gold/` under `root`."""
        return cls.at_paths(
            filesystem.join(root, "silver", SILVER_NAME),
            filesystem.join(root, "gold", MONTHLY_GOLD_NAME),
            filesystem.join(root, "gold", HOURLY_GOLD_NAME),
            partitioned=partitioned,
            table_format=table_format,
        )

    @classmethod
    def in_catalog(
        cls,
        catalog: str | None = None,
        *,
        location: str | None = None,
        partitioned: bool = False,
        table_format: str = "parquet",
    ) -> Layers:
        """Return layers stored as catalog tables in the `silver` and `gold` schemas.

        With a `location`, the tables also retain their previous version for rollback.
        """

        def build_table(layer: str, name: str, partition_column: str) -> CatalogTable:
            return CatalogTable(
                qualified_name(catalog, layer, name),
                (partition_column,) if partitioned else (),
                table_format,
                filesystem.join(location, layer, name) if location else None,
            )

        return cls(
            build_table("silver", SILVER_NAME, MONTH),
            build_table("gold", MONTHLY_GOLD_NAME, MONTH),
            build_table("gold", HOURLY_GOLD_NAME, HOUR),
        )

    def by_name(self) -> dict[str, Dataset]:
        """Return the three datasets keyed by table name."""
        return {
            SILVER_NAME: self.silver,
            MONTHLY_GOLD_NAME: self.monthly_gold,
            HOURLY_GOLD_NAME: self.hourly_gold,
        }

    def read_silver(self, spark: SparkSession) -> DataFrame:
        return self.silver.read(spark, SILVER_SCHEMA)

    def read_monthly_gold(self, spark: SparkSession) -> DataFrame:
        return self.monthly_gold.read(spark, MONTHLY_GOLD_SCHEMA)

    def read_hourly_gold(self, spark: SparkSession) -> DataFrame:
        return self.hourly_gold.read(spark, HOURLY_GOLD_SCHEMA)
