"""Hadoop FileSystem helpers for any storage accessible to the Spark session.

These are metadata operations only; data is always read and written by Spark.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    name: str
    is_folder: bool
    size_bytes: int
    modified_millis: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *parts: str) -> str:
    """Join path segments onto `folder`, which may have a trailing slash."""
    return "/".join((folder.rstrip("/"), *parts))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as required by catalogs."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI, matching Spark's input file names."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches the glob `pattern`."""
    fs, glob_path = _resolve(spark, join(escape_glob(folder), pattern))
    return bool(fs.globStatus(glob_path))


def list_entries(spark: SparkSession, folder: str) -> Iterator[FileStatus]:
    """Yield the files and folders directly inside `folder`, including hidden and empty ones.

    On storage with paginated listings, pages are fetched lazily.
    """
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        yield FileStatus(
            name, status.isDirectory(), status.getLen(), status.getModificationTime()
        )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move_entries(spark: SparkSession, folder: str, pattern: str, into: str) -> None:
    """Move the entries of `folder` that match the glob `pattern` into another folder."""
    fs, glob_path = _resolve(spark, join(escape_glob(folder), pattern))
    _, target = _resolve(spark, into)
    for status in fs.globStatus(glob_path) or []:
        entry = status.getPath()
        fs.mkdirs(target)
        if not fs.rename(
            entry, spark._jvm.org.apache.hadoop.fs.Path(target, entry.getName())
        ):
            raise OSError(f"Cannot move {entry} into {into}")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = create_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def writes_success_markers(spark: SparkSession) -> bool:
    """Return whether Spark is configured to write a `_SUCCESS` marker on job commit."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_conf.getBoolean(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
