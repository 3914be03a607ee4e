"""Temporary datasets for runs with no configured output. They last until the application exits."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterlake import filesystem
from meterlake.errors import PublishError
from meterlake.sinks.catalog import CatalogTable, create_layer_schemas, create_schema
from meterlake.sinks.folders import Folder
from meterlake.sinks.layers import Layers
from meterlake.workspace import create_scratch_folder

SCRATCH_SCHEMA = "meterlake_scratch"
PROTECT_TABLES = "spark.meterlake.protectTables"

_SCRATCH_TABLES_DIR = "scratch-tables"


def create_scratch_dataset(spark: SparkSession, name: str) -> Folder:
    """Return a dataset in a new scratch folder."""
    return Folder(filesystem.join(create_scratch_folder(spark, "dataset"), name))


def create_scratch_layers(spark: SparkSession, *, partitioned: bool = False) -> Layers:
    """Return Silver and Gold layers in a new scratch folder."""
    return Layers.in_folder(
        create_scratch_folder(spark, "layers"), partitioned=partitioned
    )


def create_scratch_table(
    spark: SparkSession, name: str, *partition_by: str
) -> CatalogTable:
    """Return a catalog table in the dedicated scratch schema, creating the schema if needed."""
    location = create_scratch_folder(spark, _SCRATCH_TABLES_DIR)
    create_schema(spark, SCRATCH_SCHEMA, location)
    return CatalogTable(f"{SCRATCH_SCHEMA}.{name}", partition_by, location=location)


def create_scratch_catalog_layers(spark: SparkSession) -> Layers:
    """Return Silver and Gold tables with their standard names, stored in a scratch folder.

    Publishing replaces any existing tables with those names. If the session enables
    `PROTECT_TABLES`, an existing non-scratch table raises a `PublishError` instead.
    """
    location = create_scratch_folder(spark, _SCRATCH_TABLES_DIR)
    layers = Layers.in_catalog(location=location)
    if spark.conf.get(PROTECT_TABLES, "false") == "true":
        for table in layers.by_name().values():
            is_scratch = f"/meterlake-{_SCRATCH_TABLES_DIR}-" in table.description(
                spark
            ).get("location", "")
            if table.is_published(spark) and not is_scratch:
                raise PublishError(
                    f"This run would replace {table}, which it did not create"
                )
    # Schemas in a metastore outlive the application, so they must not use a temporary location.
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    create_layer_schemas(spark, location=location if is_in_memory_catalog else None)
    return layers
