"""Datasets stored as catalog tables, and helpers for the schemas that contain them.

A replace writes all new data before modifying the table, so readers see the old data during a
refresh, and a failed refresh changes nothing. A table with a `location` rotates between three
storage slots there: the active slot, a rollback slot, and a spare slot for the next write.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.errors import PublishError
from meterlake.functions.sql_text import quoted, string_literal
from meterlake.schema import Schema, to_ddl
from meterlake.session import session_defaults, session_settings, create_small_df
from meterlake.sinks.folders import DATA_ENTRY_GLOB, Folder
from meterlake.sinks.writing import (
    WRITE_DEFAULTS,
    is_plain_file_format,
    layout_mismatch_error,
    require_formats,
    require_partitions,
    require_published,
    writer_for,
)

LAYER_SCHEMAS = ("landing", "silver", "gold")

_STORAGE_SLOTS = ("blue", "green", "amber")
# The table property `<prefix><slot>` stores the name of that slot's rollback slot.
_ROLLBACK_PROPERTY_PREFIX = "meterlake.undo."
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def qualified_name(catalog: str | None, *parts: str) -> str:
    """Build an identifier in `catalog`, or in the session's current catalog if none is given."""
    return ".".join((catalog, *parts) if catalog else parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    # The catalog resolves relative paths against its warehouse, not the working directory.
    return f"LOCATION {string_literal(filesystem.qualify_path(spark, path))}"


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a schema if it does not exist, optionally at `location`."""
    location_clause = _location_clause(spark, location) if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {location_clause}")


def create_layer_schemas(
    spark: SparkSession, catalog: str | None = None, location: str | None = None
) -> None:
    """Create the landing, silver and gold schemas if missing, optionally under `location`."""
    for layer in LAYER_SCHEMAS:
        layer_location = filesystem.join(location, layer) if location else None
        create_schema(spark, qualified_name(catalog, layer), layer_location)


def list_schemas(spark: SparkSession, catalog: str | None = None) -> list[str]:
    """Return the catalog's schema names in ascending order."""
    schemas_df = spark.sql(f"SHOW SCHEMAS IN {catalog}" if catalog else "SHOW SCHEMAS")
    return sorted(row[0] for row in schemas_df.collect())


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Renaming a managed table moves its files, but not every catalog follows its partitions."""
    metadata = CatalogTable(name).description(spark)
    if metadata.get("type") == "MANAGED" and metadata.get("partition_columns"):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {'.'.join(new_name.split('.')[-2:])}")
    _recover_partitions(spark, new_name)


def _get_active_and_rollback_slots(metadata: dict[str, Any]) -> tuple[str, str]:
    """Return a table's active and rollback slots, using an empty string for a missing slot."""
    active_slot = metadata.get("location", "").rstrip("/").rpartition("/")[2]
    if active_slot not in _STORAGE_SLOTS:
        return "", ""
    return active_slot, metadata.get("table_properties", {}).get(
        _ROLLBACK_PROPERTY_PREFIX + active_slot, ""
    )


@dataclass(frozen=True)
class CatalogTable:
    """A `Dataset` backed by the catalog table `name`.

    Without a `location` this is a managed table. Formats like Delta are overwritten in place,
    since their transactions make storage slots unnecessary.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    table_format: str = "parquet"
    location: str | None = None

    def __str__(self) -> str:
        return self.name

    def is_published(self, spark: SparkSession) -> bool:
        """Return whether the table, or its backup from an unfinished swap, exists."""
        return any(map(spark.catalog.tableExists, (self.name, self._outgoing)))

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the table, selecting the columns of `schema` in order if one is given."""
        if spark.catalog.tableExists(self.name):
            df = spark.table(self.name)
        else:
            require_published(spark, self)
            df = spark.table(self._outgoing)
        return df if schema is None else df.select(*schema)

    def replace(self, rows: DataFrame, *, keep_undo: bool = False) -> None:
        """Replace the table's data and schema once all new rows are written.

        Set `keep_undo` to preserve the current rollback slot, e.g. when rewriting the same rows,
        so that `restore_previous` skips this replace.
        """
        spark = rows.sparkSession
        schema_name = self.name.rpartition(".")[0]
        if schema_name and not spark.catalog.databaseExists(schema_name):
            raise PublishError(
                f"The schema {schema_name} does not exist; set it up first"
            )
        require_formats(spark, self)
        if not is_plain_file_format(self):
            self._save_as(self.name, rows, self.location)
            return
        self._mend_swap(spark)
        if self.location is None:
            # Create an empty staging table first, so a failed write leaves no orphaned files.
            self._save_as(
                self._incoming, create_small_df(spark, [], dict(rows.dtypes)), None
            )
            CatalogTable(self._incoming).append(rows)
            self._swap(spark)
            return
        metadata = self.description(spark)
        active_slot, rollback_slot = _get_active_and_rollback_slots(metadata)
        spare_slot = next(
            slot for slot in _STORAGE_SLOTS if slot not in (active_slot, rollback_slot)
        )
        self._folder(spare_slot).overwrite(rows)
        self._point_at(
            spare_slot, rollback_slot if keep_undo else active_slot, rows, metadata
        )

    def restore_previous(self, spark: SparkSession) -> None:
        """Roll back to the data and schema from before the last replace, without copying data.

        Calling this a second time reverts the rollback.
        """
        if self.location is None or not is_plain_file_format(self):
            raise PublishError(
                f"{self} keeps no earlier copy; only a table with a location does"
            )
        self._mend_swap(spark)
        metadata = self.description(spark)
        active_slot, rollback_slot = _get_active_and_rollback_slots(metadata)
        if not rollback_slot or not (
            rollback_folder := self._folder(rollback_slot)
        ).is_published(spark):
            raise PublishError(
                f"{self} has no complete earlier copy at {self.location}"
            )
        rollback_folder.require_layout(spark)
        # The schema is inferred from the data files, but an empty slot may not have any.
        schema = (
            None
            if rollback_folder.holds(spark, DATA_ENTRY_GLOB)
            else dict(self.read(spark).dtypes)
        )
        self._point_at(
            rollback_slot, active_slot, rollback_folder.read(spark, schema), metadata
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._insert(rows, overwrite=False)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite or add the partitions present in `rows`, once all of them are written."""
        require_partitions(self)
        spark = rows.sparkSession
        if not self.is_published(spark):
            self.replace(rows)
            return
        self._mend_swap(spark)
        partition_columns = tuple(
            c.name for c in spark.catalog.listColumns(self.name) if c.isPartition
        )
        if partition_columns != self.partition_by:
            raise layout_mismatch_error(self)
        with session_settings(spark, {_OVERWRITE_MODE: "dynamic"}):
            self._insert(rows, overwrite=True)

    def clear_partition(
        self, spark: SparkSession, schema: Schema, value: date | int
    ) -> None:
        """Truncate one partition by overwriting it with an empty result."""
        self._mend_swap(spark)
        (partition_column,) = self.partition_by
        nulls = ", ".join("NULL" for name in schema if name != partition_column)
        partition_spec = f"PARTITION ({partition_column} = '{value}')"
        with session_settings(spark, {_OVERWRITE_MODE: "static"}):
            spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
            )

    def description(self, spark: SparkSession) -> dict[str, Any]:
        """Return the table's catalog metadata, or an empty dict if the table does not exist."""
        if not spark.catalog.tableExists(self.name):
            return {}
        (metadata_row,) = spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()
        return json.loads(metadata_row[0])

    @property
    def _incoming(self) -> str:
        return f"{self.name}__incoming"

    @property
    def _outgoing(self) -> str:
        return f"{self.name}__outgoing"

    def _folder(self, slot: str) -> Folder:
        return Folder(
            filesystem.join(self.location, slot), self.partition_by, self.table_format
        )

    def _point_at(
        self, slot: str, rollback_slot: str, rows: DataFrame, metadata: dict[str, Any]
    ) -> None:
        """Point the table at `slot`, which already contains `rows`. Only metadata changes."""
        spark = rows.sparkSession
        location_clause = _location_clause(spark, self._folder(slot).path)
        properties = (
            f"TBLPROPERTIES ('{_ROLLBACK_PROPERTY_PREFIX}{slot}' = '{rollback_slot}')"
        )
        is_unpartitioned = not self.partition_by and not metadata.get(
            "partition_columns"
        )
        storage_matches = (metadata.get("provider"), metadata.get("type")) == (
            self.table_format,
            "EXTERNAL",
        )
        if (
            is_unpartitioned
            and storage_matches
            and spark.table(self.name).dtypes == rows.dtypes
        ):
            spark.sql(f"ALTER TABLE {self.name} SET {properties}")
            spark.sql(f"ALTER TABLE {self.name} SET {location_clause}")
            spark.catalog.refreshTable(self.name)
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        definition = f"({to_ddl(dict(rows.dtypes))}) USING {self.table_format} {partition_clause}"
        spark.sql(f"DROP TABLE IF EXISTS {self._incoming}")
        spark.sql(
            f"CREATE TABLE {self._incoming} {definition} {location_clause} {properties}"
        )
        if self.partition_by:
            spark.catalog.recoverPartitions(self._incoming)
        self._swap(spark)

    def _swap(self, spark: SparkSession) -> None:
        """Swap in the staging table, keeping the old table as a backup until that succeeds."""
        try:
            if spark.catalog.tableExists(self.name):
                _rename_table(spark, self.name, self._outgoing)
            _rename_table(spark, self._incoming, self.name)
        finally:
            self._mend_swap(spark)
        spark.catalog.refreshTable(self.name)

    def _mend_swap(self, spark: SparkSession) -> None:
        """Resolve a pending swap: drop the backup if the swap succeeded, otherwise restore it."""
        if not spark.catalog.tableExists(self._outgoing):
            return
        if spark.catalog.tableExists(self.name):
            _recover_partitions(spark, self.name)
            spark.sql(f"DROP TABLE {self._outgoing}")
        else:
            _rename_table(spark, self._outgoing, self.name)

    def _save_as(self, name: str, rows: DataFrame, path: str | None) -> None:
        # As a writer option, the mode would be persisted with the table and affect later inserts.
        overwrite_conf = {_OVERWRITE_MODE: "static"} if self.partition_by else {}
        with (
            session_settings(rows.sparkSession, overwrite_conf),
            writer_for(self, rows, "overwrite") as writer,
        ):
            if path is not None:
                writer.option("path", filesystem.qualify_path(rows.sparkSession, path))
            writer.saveAsTable(name, overwriteSchema=True)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        self._mend_swap(rows.sparkSession)
        # insertInto matches columns by position.
        columns = self.read(rows.sparkSession).columns
        with session_defaults(rows.sparkSession, WRITE_DEFAULTS):
            rows.select(*map(quoted, columns)).write.insertInto(self.name, overwrite)
