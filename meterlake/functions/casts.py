"""Safe casts from source data types to the Silver types.

Invalid values become null instead of raising an error, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, trim, unix_micros, when

from meterlake.functions.times import MICROSECOND, start_of_day
from meterlake.periods import EPOCH

_UTC_ZONES = frozenset({"UTC", "Etc/UTC", "GMT", "Z", "+00:00"})

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
TIMESTAMP_SECONDS_PATTERN = r"\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d"

# The regex a string must match to be cast to each type. Spark's casts alone would also accept "1d"
# as a number and "2023" as a timestamp, and would ignore a timestamp's time zone.
CAST_PATTERNS = {
    "bigint": r"[+-]?+\d++",
    "double": rf"(?:{DECIMAL_PATTERN}|NaN|-?Infinity)",
    "timestamp_ntz": rf"{TIMESTAMP_SECONDS_PATTERN}(?:\.\d++)?",
}


def cast_if_matches(text: Column, pattern: str, target_type: str) -> Column:
    """Cast `text` to `target_type` if it fully matches `pattern`; otherwise return null."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(target_type))


def to_utc_timestamp_ntz(spark: SparkSession, timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to UTC `timestamp_ntz` in any session time zone.

    In a UTC session this is a plain cast, which preserves predicate pushdown.
    """
    if spark.conf.get("spark.sql.session.timeZone") in _UTC_ZONES:
        return timestamp.cast("timestamp_ntz")
    return start_of_day(EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def convert_type(
    spark: SparkSession,
    value: Column,
    source_type: str,
    target_type: str,
    cast_patterns: Mapping[str, str] = CAST_PATTERNS,
) -> Column:
    """Cast `value` from `source_type` to `target_type`, trimming spaces from strings first."""
    if source_type == target_type:
        return value
    if source_type == "string":
        return cast_if_matches(trim(value), cast_patterns[target_type], target_type)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return to_utc_timestamp_ntz(spark, value)
    return value.try_cast(target_type)
