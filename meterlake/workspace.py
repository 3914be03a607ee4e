"""Materialize intermediate results so they survive executor loss.

Results are stored in the shared folder configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.session import session_defaults

Materializer = Callable[..., DataFrame]

_STEP_DEFAULTS = {
    # A step's shuffle files aren't read after its output is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's machine and JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    parent = f"file:{tempfile.gettempdir()}"
    sc.setCheckpointDir(filesystem.create_temporary_folder(spark, parent, "meterlake"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return filesystem.create_temporary_folder(
        spark, get_shared_folder(spark), f"meterlake-{label}"
    )


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint `df` eagerly. Use for aggregates that several downstream steps read in full."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    with session_defaults(spark, _STEP_DEFAULTS):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning, predicate pushdown and accurate size estimates.
    """
    return _write_and_read_back(
        df, filesystem.join(create_scratch_folder(df.sparkSession, "step"), "rows")
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    The function takes a DataFrame followed by optional partition column names.
    """
    table_ids = count()
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "meterlake-steps"
    ) as folder:
        yield lambda df, *cols: _write_and_read_back(
            df, filesystem.join(folder, str(next(table_ids))), *cols
        )
