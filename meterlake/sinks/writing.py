"""Writer settings and safety checks shared by folders and catalog tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterlake import filesystem
from meterlake.errors import PublishError, UnavailableFormatError
from meterlake.session import session_defaults
from meterlake.sinks.datasets import Dataset

WRITE_DEFAULTS = {
    # Use standard Parquet timestamps; Spark's legacy INT96 slows Silver writes by about 20%.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks that write to at most this many partitions skip the pre-write sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Fits all common amounts, while timestamp columns fall back from dictionary encoding early.
    "parquet.dictionary.page.size": str(256 * 1024),
}

_BUILT_IN_FORMATS = ("parquet", "orc", "json", "csv")
PLAIN_FILE_FORMATS = (*_BUILT_IN_FORMATS, "avro")

# Maven packages that provide formats not bundled with Spark.
_FORMAT_PACKAGES = {
    "delta": "io.delta:delta-spark",
    "avro": "org.apache.spark:spark-avro",
}


def is_plain_file_format(dataset: Dataset) -> bool:
    """Return whether the dataset uses plain files, with no Delta-style transaction log."""
    return dataset.table_format in PLAIN_FILE_FORMATS


def has_format(spark: SparkSession, table_format: str) -> bool:
    """Return whether the runtime provides this data source, without reading or writing data."""
    if table_format in _BUILT_IN_FORMATS:
        return True
    try:
        spark.read.format(table_format).load()
    except (PySparkException, Py4JJavaError) as error:
        # An installed data source also raises, but because the path is missing.
        return not re.search("Failed to find (the )?data source", str(error))
    return True


def require_formats(spark: SparkSession, *datasets: Dataset) -> None:
    """Raise if any dataset's format is unavailable in this runtime; there is no fallback."""
    for table_format in sorted({dataset.table_format for dataset in datasets}):
        if not has_format(spark, table_format):
            package = _FORMAT_PACKAGES.get(table_format, "its connector")
            raise UnavailableFormatError(
                f"The storage format {table_format} is unavailable in this Spark runtime; "
                f"install {package}, for example with spark-submit --packages"
            )


@contextmanager
def writer_for(
    dataset: Dataset, rows: DataFrame, mode: str
) -> Iterator[DataFrameWriter]:
    """Yield a writer with the dataset's format and partitioning, for use in the `with` block."""
    require_formats(rows.sparkSession, dataset)
    writer = rows.write.format(dataset.table_format).mode(mode)
    with session_defaults(rows.sparkSession, WRITE_DEFAULTS):
        yield (
            writer.partitionBy(*dataset.partition_by)
            if dataset.partition_by
            else writer
        )


def require_published(spark: SparkSession, *datasets: Dataset) -> None:
    """Raise if any dataset is missing or incomplete."""
    for dataset in datasets:
        if not dataset.is_published(spark):
            raise PublishError(
                f"{dataset} is not published, or its last refresh did not finish"
            )


def require_partitions(dataset: Dataset) -> None:
    """Raise if the dataset is unpartitioned, as a partition overwrite would replace all data."""
    if not dataset.partition_by:
        raise PublishError(
            f"{dataset} has no partitions; it can only be replaced as a whole"
        )


def layout_mismatch_error(dataset: Dataset) -> PublishError:
    """Build the error for a dataset whose stored and declared partition layouts differ."""
    columns = ", ".join(dataset.partition_by)
    reason = f"is not partitioned by {columns}" if columns else "is partitioned"
    return PublishError(
        f"{dataset} {reason}; name its true layout, or refresh it in this one"
    )


def require_no_input_overwrite(rows: DataFrame, destination: str) -> None:
    """Raise if `destination` contains input files of `rows`, usually due to a mistyped path."""

    def normalize_uri(uri: str) -> str:
        parts = urlsplit(uri)
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"

    spark = rows.sparkSession
    if not filesystem.exists(spark, destination):
        return
    destination_uri = normalize_uri(filesystem.to_uri(spark, destination))
    if any(
        normalize_uri(file).startswith(destination_uri) for file in rows.inputFiles()
    ):
        raise PublishError(
            f"Replacing {destination} would destroy the files being read"
        )
