"""A Parquet table that supports streaming upserts and deletes by key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlake import filesystem
from meterlake.errors import PublishError
from meterlake.functions.numbers import integer_divide
from meterlake.schema import Schema
from meterlake.session import create_small_df
from meterlake.sinks.folders import Folder

# Optional boolean tombstone column in a batch of changes: true deletes the row with that key.
DELETED = "is_deleted"


def _collect_bucket_ids(df: DataFrame) -> set[int]:
    return {row.bucket for row in df.select("bucket").distinct().collect()}


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with the non-null primary key `keys`, range-partitioned into buckets.

    `placement` maps each key to an integer, and each range of `bucket_width` integers is a bucket.
    A merge rewrites only the affected buckets, so keys that change together should map to nearby
    integers. `placement` and `bucket_width` must not change for the lifetime of the table.
    """

    path: str
    schema: Schema
    keys: tuple[str, ...]
    placement: Column
    bucket_width: int = 1

    @property
    def folder(self) -> Folder:
        return Folder(self.path, ("bucket",))

    @property
    def _stored_schema(self) -> Schema:
        return {**self.schema, "bucket": "bigint"}

    @property
    def _width_marker(self) -> str:
        return f"_bucket_width_{self.bucket_width}"

    def create_if_absent(self, spark: SparkSession) -> None:
        """Publish an empty table if none exists; raise if existing buckets have another width."""
        has_buckets = self.folder.holds(spark, "bucket=*")
        if has_buckets and not self.folder.holds(spark, self._width_marker):
            raise PublishError(
                f"{self.path} does not have buckets of width {self.bucket_width}"
            )
        self.folder.create_if_absent(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows."""
        return self.folder.read(spark, self.schema)

    def merge(
        self, spark: SparkSession, changes_df: DataFrame, batch_id: int, staging: str
    ) -> None:
        """Apply the upserts and deletes in `changes_df`, which must have at most one row per key.

        Swapping a bucket's files is not atomic, so the unchanged rows of affected buckets are first
        copied to the `staging` folder. A batch retried after a crash reads them from there, which
        makes the merge idempotent.
        """
        changes_df = changes_df.withColumn(
            "bucket", integer_divide(self.placement, self.bucket_width)
        )
        has_delete_flag = DELETED in changes_df.columns
        upserts_df = changes_df.filter(~col(DELETED)) if has_delete_flag else changes_df
        staging_folder = Folder(staging, ("batch_id",))
        is_staged = staging_folder.is_published(spark) and staging_folder.holds(
            spark, f"batch_id={batch_id}"
        )

        if not is_staged and not self.folder.holds(spark, "bucket=*"):
            filesystem.touch(spark, filesystem.join(self.path, self._width_marker))
            self._write(create_small_df(spark, [], self._stored_schema), upserts_df)
            return

        changes_df.persist()
        try:
            affected_buckets = _collect_bucket_ids(changes_df)
            if not is_staged:
                existing_df = self.folder.read(spark, self._stored_schema)
                affected_df = existing_df.filter(col("bucket").isin(affected_buckets))
                unchanged_df = affected_df.join(
                    changes_df, list(self.keys), "left_anti"
                )
                staging_folder.overwrite(
                    unchanged_df.withColumn("batch_id", lit(batch_id))
                )
            merged_df = self._write(
                staging_folder.read(spark, self._stored_schema), upserts_df
            )
            if has_delete_flag:
                for empty_bucket in affected_buckets - _collect_bucket_ids(merged_df):
                    self.folder.clear_partition(
                        spark, self._stored_schema, empty_bucket
                    )
        finally:
            changes_df.unpersist()

    def _write(self, unchanged_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        # The union runs in its left operand's session. Unlike the streaming session, that one uses
        # adaptive query execution, which coalesces small buckets' files and splits large buckets.
        merged_df = unchanged_df.union(upserts_df.select(*self._stored_schema))
        self.folder.replace_partitions(merged_df.hint("rebalance", "bucket"))
        return merged_df
