"""The dataset interface implemented by folders and catalog tables, so jobs can use either."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import Schema


class Dataset(Protocol):
    """A dataset that jobs publish and read, stored in `table_format`."""

    partition_by: tuple[str, ...]
    table_format: str

    def is_published(self, spark: SparkSession) -> bool:
        """Return whether the dataset exists and can be read."""

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the dataset, selecting the columns of `schema` in order if one is given."""

    def replace(self, rows: DataFrame) -> None:
        """Replace the data and schema once all new rows are written."""

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite or add the partitions present in `rows`, once all of them are written."""

    def clear_partition(
        self, spark: SparkSession, schema: Schema, value: date | int
    ) -> None:
        """Truncate one partition of a dataset that has a single partition column."""


# Builds a dataset from a table name and partition columns, for jobs that name their own outputs.
DatasetFactory = Callable[[str, tuple[str, ...]], Dataset]
