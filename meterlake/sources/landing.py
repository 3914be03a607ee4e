"""Read monthly landing files, handling schema drift in column names and types.

Spark cannot read these files in one scan because it cannot merge bigint and double columns. Each
file is therefore read with its own schema and normalized before the union. A landing "file" may be
a folder of any number of part files, so the query plan grows with months, not with data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from meterlake import filesystem
from meterlake.errors import MissingFilesError
from meterlake.functions.casts import convert_type
from meterlake.functions.numbers import ColumnOrName
from meterlake.functions.sql_text import quoted
from meterlake.periods import DEFAULT_PERIOD, Period, month_of
from meterlake.schema import (
    FILE_MONTH,
    LANDING_SCHEMA,
    SOURCE_FILE,
    TRIP_SCHEMA,
    require_columns,
)
from meterlake.session import run_concurrently

# The `strftime` pattern for monthly file names.
FILE_NAME_PATTERN = "yellow_tripdata_%Y-%m.parquet"

# Optional derived column: a hash of the row's position in its Parquet file. It distinguishes
# duplicate rows and does not depend on how the file is split into tasks.
ROW_POSITION = "row_position"


@dataclass(frozen=True)
class LandingFile:
    """A source file containing one month of trips for one fleet.

    `name` is recorded in Silver as `source_file`. `columns` maps standard column names to this
    file's source column names. `options` are passed to the Spark reader for `file_format`.
    """

    name: str
    path: str
    month: date
    columns: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "month", month_of(self.month))


def monthly_files(
    landing_path: str,
    period: Period = DEFAULT_PERIOD,
    stored_as: str = FILE_NAME_PATTERN,
) -> list[LandingFile]:
    """Return the monthly files expected in a landing folder, using the name pattern `stored_as`."""
    return [
        LandingFile(
            name=month.strftime(FILE_NAME_PATTERN),
            path=filesystem.join(landing_path, month.strftime(stored_as)),
            month=month,
        )
        for month in period.months
    ]


def require_files(spark: SparkSession, files: Sequence[LandingFile]) -> None:
    """Check that all `files` exist, raising a single error that lists any missing ones."""
    if not files:
        raise ValueError("No landing files are declared")
    if missing := [
        file.name for file in files if not filesystem.exists(spark, file.path)
    ]:
        raise MissingFilesError(missing)


def _read_raw_file(spark: SparkSession, file: LandingFile) -> DataFrame:
    return spark.read.load(
        filesystem.escape_glob(file.path), file.file_format, **file.options
    )


def read_raw_files(
    spark: SparkSession, files: Sequence[LandingFile]
) -> list[DataFrame]:
    """Return one raw DataFrame per file, reading the file footers concurrently."""
    require_files(spark, files)
    return run_concurrently(
        spark, [partial(_read_raw_file, spark, file) for file in files]
    )


def normalize(
    raw_df: DataFrame, file: LandingFile, columns: Iterable[str] = TRIP_SCHEMA
) -> DataFrame:
    """Select `columns`, cast them to their standard types, and add `source_file` and `file_month`.

    Required column names must match exactly after applying the file's column mapping. Optional
    columns are matched case-insensitively and are null if missing. No rows are dropped.
    """
    source_types = dict(raw_df.dtypes)
    column_map = {name: name for name in source_types} | dict(file.columns)
    column_map = {
        name: source for name, source in column_map.items() if source in source_types
    }
    require_columns(column_map, file.name)

    lowercase_column_map = {name.lower(): source for name, source in column_map.items()}

    def normalize_column(name: str) -> ColumnOrName:
        if name == ROW_POSITION:
            position_columns = "_metadata.file_name", "_metadata.row_index"
            return xxhash64(xxhash64(lit(file.name)), *position_columns).alias(name)
        source = column_map.get(name) or lowercase_column_map.get(name.lower())
        if source is None:
            return lit(None).cast(LANDING_SCHEMA[name]).alias(name)
        types = source_types[source], LANDING_SCHEMA[name]
        if source == name and types[0] == types[1]:
            return name
        return convert_type(raw_df.sparkSession, col(quoted(source)), *types).alias(
            name
        )

    return raw_df.select(
        *map(normalize_column, columns),
        lit(file.name).alias(SOURCE_FILE),
        lit(file.month).alias(FILE_MONTH),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def read_landing(
    spark: SparkSession,
    files: Sequence[LandingFile],
    columns: Iterable[str] = TRIP_SCHEMA,
) -> DataFrame:
    """Read and union `files` with a common schema, without validating rows.

    Missing files and columns are detected from file metadata, before any rows are read.
    """
    require_files(spark, files)
    column_names = list(columns)

    def read_normalized(file: LandingFile) -> DataFrame:
        return normalize(_read_raw_file(spark, file), file, column_names)

    return union_all(
        run_concurrently(spark, [partial(read_normalized, file) for file in files])
    )


def preview(spark: SparkSession, file: LandingFile, row_count: int = 20) -> DataFrame:
    """Return up to `row_count` rows with the file's source schema, to inspect before loading."""
    (raw_df,) = read_raw_files(spark, [file])
    return raw_df.limit(row_count)
