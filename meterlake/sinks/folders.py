"""Path-based datasets.

For plain file formats, existing data stays intact while new data is staged alongside it, even if
that write fails. Only the final file swap is not atomic; reads are rejected until it completes.
If that is unacceptable, publish to a catalog table with a location, or use
`table_format="delta"` on a cluster with Delta Lake.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.schema import Schema, to_ddl
from meterlake.session import create_small_df
from meterlake.sinks.writing import (
    PLAIN_FILE_FORMATS,
    is_plain_file_format,
    layout_mismatch_error,
    require_no_input_overwrite,
    require_formats,
    require_partitions,
    require_published,
    writer_for,
)

# Matches data files and partition directories, but not the hidden entries Spark's readers skip.
DATA_ENTRY_GLOB = "[!_.]*"

_SUCCESS_MARKER = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class Folder:
    """A `Dataset` stored at `path`."""

    path: str
    partition_by: tuple[str, ...] = ()
    table_format: str = "parquet"

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> Folder:
        """Return a `Folder` for reading `path`, detecting its format and defaulting to Parquet."""
        if filesystem.holds(spark, path, "_delta_log"):
            return cls(path, table_format="delta")
        partition_glob = ""
        while filesystem.holds(spark, path, f"{partition_glob}*=*"):
            partition_glob += "*=*/"
        for file_format in PLAIN_FILE_FORMATS:
            if filesystem.holds(spark, path, f"{partition_glob}part-*.{file_format}*"):
                return cls(path, table_format=file_format)
        return cls(path)

    def __str__(self) -> str:
        return self.path

    def is_published(self, spark: SparkSession) -> bool:
        """Return whether the folder exists and its last replace completed."""
        if filesystem.exists(spark, filesystem.join(self.path, _SUCCESS_MARKER)):
            return True
        if is_plain_file_format(self) and filesystem.writes_success_markers(spark):
            return False
        return filesystem.exists(spark, self.path) and not self.holds(
            spark, "_temporary"
        )

    def holds(self, spark: SparkSession, pattern: str) -> bool:
        """Return whether any file or partition in the folder matches the glob `pattern`."""
        return filesystem.holds(spark, self.path, pattern)

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the dataset, raising an error if its last replace did not complete.

        Passing a `schema` restores the position of partition columns and allows reading an empty
        folder.
        """
        require_formats(spark, self)
        reader = spark.read.format(self.table_format)
        if is_plain_file_format(self):
            require_published(spark, self)
            if schema is not None:
                reader = reader.schema(to_ddl(schema))
        df = reader.load(filesystem.escape_glob(self.path))
        return df if schema is None else df.select(*schema)

    def create_if_absent(self, spark: SparkSession) -> None:
        """Publish an empty folder if it does not exist (plain file formats only)."""
        if is_plain_file_format(self) and not filesystem.exists(spark, self.path):
            filesystem.touch(spark, filesystem.join(self.path, _SUCCESS_MARKER))

    def replace(self, rows: DataFrame) -> None:
        """Replace the data and schema once all new rows are written."""
        spark = rows.sparkSession
        if not is_plain_file_format(self) or not filesystem.exists(spark, self.path):
            self.overwrite(rows)
            return
        require_no_input_overwrite(rows, self.path)
        parent_path = filesystem.qualify_path(spark, self.path).rpartition("/")[0]
        with filesystem.temporary_folder(spark, parent_path, "_staged") as staging_path:
            Folder(staging_path, self.partition_by, self.table_format).overwrite(rows)
            # An empty partitioned write clears the folder without creating a file.
            # The success marker is moved in last.
            empty_df = create_small_df(spark, [], {"value": "int", "partition": "int"})
            Folder(self.path, ("partition",)).overwrite(
                empty_df, **_NO_SUCCESS_MARKER_OPTIONS
            )
            for pattern in (DATA_ENTRY_GLOB, _SUCCESS_MARKER):
                filesystem.move_entries(spark, staging_path, pattern, self.path)
        spark.catalog.refreshByPath(self.path)

    def overwrite(self, rows: DataFrame, **options: str) -> None:
        """Overwrite the folder in place. Unlike `replace`, this deletes plain files up front."""
        # Force static mode; a cluster that defaults to dynamic would keep stale partitions.
        with writer_for(self, rows, "overwrite") as writer:
            writer.save(
                self.path,
                overwriteSchema=True,
                partitionOverwriteMode="static",
                **options,
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._prepare_for_update(rows.sparkSession)
        with writer_for(self, rows, "append") as writer:
            writer.save(self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite or add the partitions present in `rows`, once all of them are written."""
        require_partitions(self)
        self._prepare_for_update(rows.sparkSession)
        with writer_for(self, rows, "overwrite") as writer:
            writer.save(self.path, partitionOverwriteMode="dynamic")

    def clear_partition(
        self, spark: SparkSession, schema: Schema, value: date | int
    ) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        (partition_column,) = self.partition_by
        if is_plain_file_format(self):
            data_schema = {
                name: sql_type
                for name, sql_type in schema.items()
                if name != partition_column
            }
            path = filesystem.join(self.path, f"{partition_column}={value}")
            Folder(path, table_format=self.table_format).replace(
                create_small_df(spark, [], data_schema)
            )
        else:
            with writer_for(
                self, create_small_df(spark, [], schema), "overwrite"
            ) as writer:
                writer.save(self.path, replaceWhere=f"{partition_column} = '{value}'")

    def require_layout(self, spark: SparkSession) -> None:
        """Raise if the stored layout differs from `partition_by`, as Spark would miss rows."""
        partition_globs = [f"{name}=*/" for name in self.partition_by]
        shallow_file_globs = [
            "".join(partition_globs[:depth]) + "part-*"
            for depth in range(len(partition_globs))
        ]
        extra_partition_glob = "".join(partition_globs) + "*=*"
        if any(
            self.holds(spark, pattern)
            for pattern in [*shallow_file_globs, extra_partition_glob]
        ):
            raise layout_mismatch_error(self)

    def _prepare_for_update(self, spark: SparkSession) -> None:
        if is_plain_file_format(self):
            self.create_if_absent(spark)
            require_published(spark, self)
            self.require_layout(spark)
