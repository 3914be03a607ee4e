"""Streaming sources for files and folders, picking up each new part file as it arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake import filesystem
from meterlake.schema import Schema, to_ddl
from meterlake.sources.feed import FEED_SCHEMA
from meterlake.sources.landing import LandingFile, normalize, read_raw_files

_STREAM_OPTIONS = {
    # By default Spark skips files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches, so committed progress survives a later failure.
    "maxBytesPerTrigger": str(256 * 2**30),
}


def _read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str,
    **options: str,
) -> DataFrame:
    source = filesystem.escape_glob(path)
    if not filesystem.is_folder(spark, path):
        # Spark streams only folders and glob patterns, so match a single file with a glob.
        source = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    return spark.readStream.load(
        source, file_format, schema, **(_STREAM_OPTIONS | options)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read a Parquet file or a possibly empty folder as a stream."""
    return _read_stream(spark, path, to_ddl(schema), "parquet", **options)


def stream_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream unparsed meter messages from the Parquet files at `path`.

    Parsing JSON costs far more than shuffling it, and a micro-batch may be a single unsplittable
    file, so each batch is first repartitioned across all shuffle partitions.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    num_partitions = int(shuffle_partitions or spark.sparkContext.defaultParallelism)
    return stream_parquet(spark, path, FEED_SCHEMA).repartition(num_partitions)


def stream_landing(
    spark: SparkSession, files: Sequence[LandingFile]
) -> list[DataFrame]:
    """Return one normalized stream per file, read with its own schema and without row validation.

    All files are checked for their required columns before any stream is returned.
    """
    return [
        normalize(
            _read_stream(
                spark, file.path, raw_df.schema, file.file_format, **file.options
            ),
            file,
        )
        for file, raw_df in zip(files, read_raw_files(spark, files))
    ]
