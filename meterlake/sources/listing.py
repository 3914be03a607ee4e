"""List landing folders using the schema of a storage inventory table."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.schema import Schema, to_ddl
from meterlake.session import create_small_df
from meterlake.workspace import create_scratch_folder

LISTING_SCHEMA: Schema = {
    "file_path": "string",
    "folder": "string",
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}


def _build_listing_row(
    spark: SparkSession, folder: str, entry: filesystem.FileStatus
) -> tuple:
    name, size = entry.name, entry.size_bytes
    if entry.is_folder and name.endswith(".parquet"):
        size = filesystem.total_size(spark, filesystem.join(folder, name))
    elif entry.is_folder:
        name, size = f"{name}/", 0
    modified_at = datetime(1970, 1, 1) + timedelta(milliseconds=entry.modified_millis)
    return filesystem.join(folder, name), folder, name, size, modified_at


def list_folder(spark: SparkSession, folder: str, page_rows: int = 50_000) -> DataFrame:
    """List `folder` non-recursively, one row per entry; subfolder names end in a slash.

    A subfolder named `*.parquet` is a multi-part dataset. It loads like a single file, so it is
    listed as one, with the total size of its part files. Timestamps are UTC. Entries are written
    to a shared scratch table in pages of `page_rows`, so neither memory use nor the query plan
    grows with the folder.
    """
    inventory_path = create_scratch_folder(spark, "listing")
    rows = (
        _build_listing_row(spark, folder, entry)
        for entry in filesystem.list_entries(spark, folder)
    )
    while page := list(islice(rows, page_rows)):
        create_small_df(spark, page, LISTING_SCHEMA).coalesce(1).write.parquet(
            inventory_path, "append"
        )
    return spark.read.schema(to_ddl(LISTING_SCHEMA)).parquet(
        filesystem.escape_glob(inventory_path)
    )
