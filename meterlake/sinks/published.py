"""Read a published table by name or path, for inspection or export."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import HOURLY_GOLD_SCHEMA, MONTHLY_GOLD_SCHEMA, SILVER_SCHEMA
from meterlake.sinks.catalog import CatalogTable
from meterlake.sinks.folders import DATA_ENTRY_GLOB, Folder
from meterlake.sinks.writing import require_published


def read_published(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read the catalog table with the given name, falling back to the folder at that path.

    This is read-only. Raises a `PublishError` naming the dataset if it is not published.
    """
    table = CatalogTable(name_or_path)
    if re.fullmatch(r"\w+(\.\w+){0,2}", name_or_path) and table.is_published(spark):
        df = table.read(spark)
    else:
        folder = Folder.found_at(spark, name_or_path)
        require_published(spark, folder)
        # An empty partitioned folder has no data files to infer a schema from.
        has_files = folder.holds(spark, DATA_ENTRY_GLOB)
        df = folder.read(spark) if has_files else spark.range(0).drop("id")
    # Spark lists partition columns last; restore the declared order for Silver and Gold tables.
    matching_schemas = (
        schema
        for schema in (SILVER_SCHEMA, MONTHLY_GOLD_SCHEMA, HOURLY_GOLD_SCHEMA)
        if schema == dict(df.dtypes)
    )
    return df.select(*next(matching_schemas, "*"))
